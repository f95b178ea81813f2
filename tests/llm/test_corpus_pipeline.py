"""The corpus pipeline as a whole: what its stages keep, and going on after a stopped run."""

import os
import tempfile

import corpus_pipeline
import pytest

from tests.conftest import data_root


def test_a_stopped_run_goes_on_after_the_last_finished_stage(spark, monkeypatch):
    folder, work = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    called, stopped = [], {"at": 3}

    def watched(number, stage):
        def run(spark, docs, tables_dir):
            called.append(number)
            if number == stopped["at"]:
                raise RuntimeError("made up: the cluster went away")
            return stage(spark, docs, tables_dir)

        return run

    stages = [(name, watched(number, stage)) for number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(RuntimeError, match="made up"):
        corpus_pipeline.run(spark, folder, work)
    stopped["at"] = None
    result = corpus_pipeline.run(spark, folder, work)
    assert called == [1, 2, 3, 3, 4, 5]

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert result.columns[: len(docs.columns)] == docs.columns and result.count() > 0
    tables = [spark.read.parquet(f"{work}/{number}-{name.replace(' ', '-')}/*") for number, (name, _) in enumerate(stages, 1)]
    assert all(table.columns == docs.columns for table in tables[:4])
    kept = [{r[0] for r in table.select("doc_id").collect()} for table in [docs, *tables]]
    assert all(later <= earlier for earlier, later in zip(kept, kept[1:])) and kept[4] == kept[5]
    assert tables[3].count() == tables[4].count()
