"""Writing pipelines: reruns are no-ops, report files have their headers and order."""

import csv
from collections import Counter
import glob
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from aerotrace.operators import landings, snapshots
from aerotrace.plans import pipelines
from aerotrace.schemas import FACT_COLUMNS, FACT_SCHEMA, FEED_RECORD_SCHEMA, SNAPSHOT_LOG_SCHEMA
from aerotrace.sources.catalog import publish_table
from aerotrace.streaming.feed import start_ingest
from aerotrace.streaming.sources import table_stream
from tests.conftest import data_root


def _copy_facts(spark, work):
    src = os.path.join(data_root(), "sf0.01", "flight_facts.parquet")
    dst = os.path.join(work, "facts")
    os.makedirs(dst)
    shutil.copy(src, os.path.join(dst, "part-0.parquet"))
    return dst


def _csv(path):
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        return list(csv.reader(fh))


def test_daily_batch_is_safe_to_rerun(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    facts_path = _copy_facts(spark, work)
    log_path = os.path.join(data_root(), "sf0.01", "snapshot_log.parquet")
    before = spark.read.parquet(facts_path).count()
    pipelines.run_daily_batch(spark, log_path, facts_path, f"{work}/reports")
    after_first = spark.read.schema(FACT_SCHEMA).parquet(facts_path)
    n1 = after_first.count()
    assert n1 > before
    assert after_first.where("flight_id is not null").groupBy("flight_id").count().where("count > 1").count() == \
        spark.read.parquet(os.path.join(data_root(), "sf0.01", "flight_facts.parquet")).where(
            "flight_id is not null").groupBy("flight_id").count().where("count > 1").count()
    first = {n: _csv(f"{work}/reports/{f}") for n, f in pipelines.REPORT_FILES.items()}
    pipelines.run_daily_batch(spark, log_path, facts_path, f"{work}/reports")
    assert spark.read.parquet(facts_path).count() == n1
    second = {n: _csv(f"{work}/reports/{f}") for n, f in pipelines.REPORT_FILES.items()}
    assert first == second
    assert first["delayed_status_distribution"][0] == ["Delayed Status", "Count"]
    assert first["top_5_airlines"][0] == ["Airline", "Flight Count"]
    assert first["top_10_late_ratio_airlines"][0] == ["Airline", "Delay Ratio"]
    assert len(first["top_5_airlines"]) == 6 and len(first["top_10_late_ratio_airlines"]) == 11
    counts = [int(r[1]) for r in first["top_5_airlines"][1:]]
    assert counts == sorted(counts, reverse=True)


def _multiset(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def test_log_keeps_records_that_the_topic_dropped_and_adds_none_twice(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = spark.read.parquet(os.path.join(data_root(), "sf0.01", "feed_messages.parquet"))
    middle = records.approxQuantile("message_offset", [0.5], 0.0)[0]
    early, late = records.where(F.col("message_offset") <= middle), records.where(F.col("message_offset") > middle)
    pipelines.append_records(spark, early, f"{work}/log")
    pipelines.append_records(spark, records, f"{work}/log")
    whole = _multiset(spark.read.parquet(f"{work}/log"))
    pipelines.append_records(spark, late, f"{work}/log")
    pipelines.append_records(spark, early.limit(0), f"{work}/log")
    assert _multiset(spark.read.parquet(f"{work}/log")) == whole
    pipelines.append_records(spark, records, f"{work}/at_once")
    assert _multiset(spark.read.parquet(f"{work}/at_once")) == whole and whole


def test_streaming_ingest_and_batch_share_a_log(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(data_root(), "sf0.01")
    stream = table_stream(spark, folder, "feed_messages", FEED_RECORD_SCHEMA)
    start_ingest(stream, f"{work}/log", f"{work}/checkpoint", trigger="availableNow").awaitTermination()
    streamed = spark.read.parquet(f"{work}/log").count()
    pipelines.append_records(spark, spark.read.parquet(f"{folder}/feed_messages.parquet"), f"{work}/log")
    assert spark.read.parquet(f"{work}/log").count() == streamed > 0


def test_a_failed_step_stops_the_later_ones(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = spark.read.parquet(os.path.join(data_root(), "sf0.001", "feed_messages.parquet"))

    def fail(*_):
        raise OSError("no room")

    monkeypatch.setattr(pipelines, "load_new_facts", fail)
    with pytest.raises(OSError):
        pipelines.run_feed_to_reports(spark, records, f"{work}/log", f"{work}/facts", f"{work}/reports")
    assert os.path.isdir(f"{work}/log") and not os.path.exists(f"{work}/reports")


@pytest.fixture
def table(spark):
    """A name for a catalog table, dropped after the test."""
    name = f"made_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_compacting_keeps_facts_and_live_states_and_is_done_once(spark, table):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.parquet(os.path.join(data_root(), "odd", "snapshot_log.parquet"))
    publish_table(spark, table, log.withColumn("observed_date", F.to_date("observed_at")), work, "observed_date")
    results = lambda rows: [_multiset(landings.arrival_delays(rows)), _multiset(landings.new_facts(rows, spark.createDataFrame([], FACT_SCHEMA))),
                            _multiset(snapshots.latest_state(rows).select("flight_id", "observed_at"))]
    before = results(spark.table(table))
    pipelines.compact_log(spark, table, work)
    once = _multiset(spark.table(table))
    assert results(spark.table(table)) == before and sum(once.values()) < log.count()
    assert spark.table(table).where("observed_date = '2025-03-10'").count() > 0
    pipelines.compact_log(spark, table, work)
    assert _multiset(spark.table(table)) == once


def test_a_failed_rewrite_leaves_the_old_table(spark, table):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_table(spark, table, spark.range(10), work)
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        publish_table(spark, table, broken, work)
    assert spark.table(table).count() == 10
    publish_table(spark, table, spark.table(table).where("id > 3"), work)
    assert sorted(r[0] for r in spark.table(table).collect()) == list(range(4, 10))


def test_facts_are_restated_and_reclassified_in_place(spark, table):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(data_root(), "odd")
    facts = spark.read.schema(FACT_SCHEMA).parquet(f"{folder}/flight_facts.parquet")
    log = spark.read.parquet(f"{folder}/snapshot_log.parquet")
    # made up: a stored landing three hours later than the log's first one, twice
    moved = landings.new_facts(log, facts).limit(1).withColumn("actual_landed_time", F.expr("actual_landed_time + interval 3 hours"))
    publish_table(spark, table, facts.unionByName(moved).unionByName(moved), work)
    changed = pipelines.restate_facts(spark, table, log, work).where("previous_landed_time is not null")
    assert changed.where("previous_landed_time <= actual_landed_time").count() == 0 and changed.count() >= 2
    assert spark.table(table).count() == facts.count() + 2 and spark.table(table).columns == FACT_COLUMNS
    again = pipelines.restate_facts(spark, table, log, work)
    assert again.where("previous_landed_time is not null").count() == 0
    pipelines.reclassify_facts(spark, table, work)
    assert spark.table(table).where("delayed_status = 'slightly_late'").count() == 0
    assert spark.table(table).count() == facts.count() + 2


def test_unplannable_flights_are_set_aside(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(data_root(), "odd")
    schedule, airports = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("flight_schedule", "airports"))
    good = pipelines.quarantine_schedule(spark, schedule, airports, f"{work}/quarantine")
    bad = spark.read.parquet(f"{work}/quarantine")
    assert good.count() + bad.select("flight_id").distinct().count() == schedule.count()
    assert bad.where("issue is null").count() == 0 and bad.count() > 0 and good.columns == schedule.columns


def test_rewrites_keep_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(os.path.join(data_root(), "odd", "snapshot_log.parquet"))
    pipelines.normalize_log(spark, log, f"{work}/typed")
    assert spark.read.parquet(f"{work}/typed").count() == log.count()
    pipelines.dedup_log(spark, log, f"{work}/dedup")
    assert spark.read.parquet(f"{work}/dedup").count() == log.distinct().count()


def test_quarantine_and_replay(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = spark.read.parquet(os.path.join(data_root(), "sf0.01", "feed_messages.parquet"))
    passing = pipelines.quarantine_feed(spark, records, f"{work}/quarantine")
    q = spark.read.parquet(f"{work}/quarantine")
    distinct = records.dropDuplicates(["topic_partition", "message_offset"]).count()
    assert q.count() + passing.count() == distinct
    assert q.where("reason is null").count() == 0
    log = spark.read.parquet(os.path.join(data_root(), "sf0.001", "snapshot_log.parquet"))
    pipelines.replay_envelopes(spark, log, path=f"{work}/topic")
    assert spark.read.parquet(f"{work}/topic").count() > 0
