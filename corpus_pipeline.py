"""From a raw table of documents to a training corpus, in stages.

Each stage takes the documents that the one before it kept, as a Parquet table, and returns those
that go on. All stages but the last keep the columns of ``documents``; the last adds each row's
shard and its place there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerotrace.llm import decontaminate, mixing, near_copies, quality, sharding
from aerotrace.sources.storage import finished_or_written, fresh_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near copies."""
    return near_copies.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources reach their weights."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the mix out to shards of nearly equal size."""
    return sharding.into_shards(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """All stages over the documents in ``tables_dir``.

    Each stage's table is written under ``work_dir``, on storage that all executors share (default:
    a new folder under the checkpoint root). A run with the ``work_dir`` of one that was stopped
    goes on after the last stage that finished; take a new one when the documents have changed.
    """
    folder = work_dir or fresh_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = finished_or_written(spark, f"{folder}/{number}-{name.replace(' ', '-')}", partial(stage, spark, docs, tables_dir))
    return docs
