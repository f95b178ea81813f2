"""Streaming jobs: final results equal their reference SQL, also across a restart."""

import datetime
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from aerotrace.plans import streams
from aerotrace.schemas import FACT_SCHEMA, FEED_RECORD_SCHEMA, SNAPSHOT_LOG_SCHEMA
from aerotrace.streaming import facts as stream_facts
from aerotrace.streaming import feed as stream_feed
from aerotrace.streaming import alerts, live
from aerotrace.streaming.changelog import DeltaLog, KeyedChangelog
from aerotrace.streaming.sources import folder_stream, table_stream
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, register_views, tables_dir

CASES = [
    (streams.feed_relay_stream, streams.FEED_RELAY_STREAM_SQL, None),
    (streams.live_latest_state_stream, streams.LIVE_LATEST_STATE_STREAM_SQL, ["flight_id", "observed_at"]),
    (streams.stream_fact_load, streams.STREAM_FACT_LOAD_SQL, None),
    (streams.stream_delay_class_counts, streams.STREAM_DELAY_CLASS_COUNTS_SQL, None),
    (streams.stream_landings_per_hour, streams.STREAM_LANDINGS_PER_HOUR_SQL, "skip"),
    (streams.stream_active_flights_window, streams.STREAM_ACTIVE_FLIGHTS_WINDOW_SQL, None),
    (streams.stream_late_message_quarantine, streams.STREAM_LATE_MESSAGE_QUARANTINE_SQL, None),
    (streams.stream_overdue_flights, streams.STREAM_OVERDUE_FLIGHTS_SQL, None),
    (streams.feed_to_live_map, streams.FEED_TO_LIVE_MAP_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,odd_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, duck, folder, job, sql, odd_cols):
    path = os.path.join(data_root(), folder)
    register_views(duck, path)
    df = job(spark, path)
    cols = df.columns
    if folder == "odd" and odd_cols:
        if odd_cols == "skip":
            pytest.skip("depends on which of two tied rows is taken")
        # Ties between differing rows make "any one row" ambiguous; compare the fixed columns.
        cols = odd_cols
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols))


def _split(spark, table_path, parts, folder):
    """Write a table as ``parts`` files into ``folder`` and return their paths in order."""
    spark.read.parquet(table_path).repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _stage(files, dest):
    os.makedirs(dest, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(dest, os.path.basename(f)))


def test_fact_load_and_state_survive_restart_and_reordering(spark, duck):
    """Snapshots arrive in a shuffled order over two runs; the final facts and counts still
    equal the batch load."""
    path = os.path.join(data_root(), "sf0.01")
    register_views(duck, path)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shuffled = spark.read.parquet(f"{path}/snapshot_log.parquet").orderBy(F.rand(7))
    shuffled.repartition(5).write.parquet(f"{work}/parts")
    files = sorted(os.path.join(f"{work}/parts", f) for f in os.listdir(f"{work}/parts") if f.endswith(".parquet"))
    existing = spark.read.parquet(f"{path}/flight_facts.parquet").where("flight_id is not null").select("flight_id").distinct()
    facts = KeyedChangelog(spark, f"{work}/facts", "flight_id", FACT_SCHEMA)
    counts = DeltaLog(spark, f"{work}/counts", StructType([StructField("airline", StringType()), StructField("delayed_status", StringType())]))
    state = KeyedChangelog(spark, f"{work}/state", "flight_id", streams.LIVE_STATE_SCHEMA)
    for chunk in (files[:2], files[2:]):
        _stage(chunk, f"{work}/inbox")
        src = folder_stream(spark, f"{work}/inbox", SNAPSHOT_LOG_SCHEMA, 1)
        stream_facts.start_fact_load(src, existing, facts, counts, f"{work}/ck_facts", trigger="availableNow").awaitTermination()
        src = folder_stream(spark, f"{work}/inbox", SNAPSHOT_LOG_SCHEMA, 1)
        live.start_latest_state(src, state, f"{work}/ck_state", trigger="availableNow").awaitTermination()
    cols = ["flight_id", "actual_landed_time", "delayed_status"]
    assert_same_rows(rows_of_spark(facts.current(), cols), rows_of_duck(duck, streams.STREAM_FACT_LOAD_SQL, cols))
    got = counts.totals("flights")
    assert_same_rows(rows_of_spark(got, got.columns), rows_of_duck(duck, streams.STREAM_DELAY_CLASS_COUNTS_SQL, got.columns))
    cols = ["flight_id", "observed_at"]
    assert_same_rows(rows_of_spark(state.current(), cols), rows_of_duck(duck, streams.LIVE_LATEST_STATE_STREAM_SQL, cols))


def test_late_quarantine_carries_newest_poll_across_batches(spark, duck):
    """The topic arrives in three micro-batches in broker-time order; records late against polls
    of earlier batches must still be caught."""
    from aerotrace.plans.streams import LATE_SCHEMA
    from aerotrace.streaming import windows

    path = os.path.join(data_root(), "sf0.01")
    register_views(duck, path)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = spark.read.parquet(f"{path}/feed_messages.parquet")
    # A small test table, so an unpartitioned window may order it whole.
    ordered = records.withColumn("_third", F.ntile(3).over(Window.orderBy("received_at", "topic_partition", "message_offset")))
    for i in (1, 2, 3):
        ordered.where(F.col("_third") == i).drop("_third").coalesce(1).write.parquet(f"{work}/parts/{i}")
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    for i in (1, 2, 3):
        part = next(f for f in os.listdir(f"{work}/parts/{i}") if f.endswith(".parquet"))
        os.link(f"{work}/parts/{i}/{part}", f"{inbox}/{i}-{part}")
    # every record of the first third is delivered once more at the end
    part = next(f for f in os.listdir(f"{work}/parts/1") if f.endswith(".parquet"))
    shutil.copy(f"{work}/parts/1/{part}", f"{inbox}/4-{part}")
    late = KeyedChangelog(spark, f"{work}/late", ["topic_partition", "message_offset"], LATE_SCHEMA)
    on_time = KeyedChangelog(spark, f"{work}/on_time", ["topic_partition", "message_offset"], FEED_RECORD_SCHEMA)
    newest = KeyedChangelog(spark, f"{work}/newest", "key", StructType([
        StructField("newest", TimestampNTZType()), StructField("key", IntegerType())]))
    q = windows.start_late_message_quarantine(folder_stream(spark, inbox, FEED_RECORD_SCHEMA, 1), late, on_time, newest,
                                              f"{work}/ck", 60.0, trigger="availableNow")
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = late.current()
    assert late.history().count() == got.count()
    assert on_time.history().count() + got.count() == records.select("topic_partition", "message_offset").distinct().count()
    cols = ["topic_partition", "message_offset", "observed_at", "received_at", "lateness_minutes"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_duck(duck, streams.STREAM_LATE_MESSAGE_QUARANTINE_SQL, cols))


def test_late_quarantine_exchanges_no_payloads_and_keeps_odd_records(spark, tmp_path):
    """Records made up for the test: copies, missing keys, times and payloads. Late ones are found from
    narrow rows, and the others are stored without a further exchange."""
    from aerotrace.streaming import windows

    plans = {}

    class Watched(KeyedChangelog):
        def write_batch(self, rows, batch_id):
            plans[os.path.basename(self.path)] = rows._jdf.queryExecution().executedPlan().toString()
            super().write_batch(rows, batch_id)

    at = lambda minutes: datetime.datetime(2025, 3, 1, 10) + datetime.timedelta(minutes=minutes)
    poll = lambda minutes: f'{{"observed_at": "{at(minutes).isoformat()}", "flights": []}}'.encode()
    rows = [
        (0, 0, at(0), poll(0)), (0, 1, at(1), poll(-60)), (0, 2, at(2), poll(-61)), (0, 2, at(2), poll(-61)),
        (0, 3, at(3), None), (0, 4, at(4), b"oops"), (0, 5, at(5), b'{"flights": []}'),
        (0, None, at(6), poll(-90)), (None, 6, at(7), poll(-90)), (1, 0, None, poll(-70)), (1, 1, at(70), poll(70)), (1, 2, at(71), poll(0)),
    ]
    spark.createDataFrame(rows, FEED_RECORD_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox")
    late = Watched(spark, f"{tmp_path}/late", ["topic_partition", "message_offset"], streams.LATE_SCHEMA)
    on_time = Watched(spark, f"{tmp_path}/on_time", ["topic_partition", "message_offset"], FEED_RECORD_SCHEMA)
    newest = Watched(spark, f"{tmp_path}/newest", "key", StructType([
        StructField("newest", TimestampNTZType()), StructField("key", IntegerType())]))
    windows.start_late_message_quarantine(folder_stream(spark, f"{tmp_path}/inbox", FEED_RECORD_SCHEMA), late, on_time, newest,
                                          f"{tmp_path}/ck", 60.0, trigger="availableNow").awaitTermination()
    found = {(r.topic_partition, r.message_offset): r.lateness_minutes for r in late.history().collect()}
    assert found == {(0, 2): 61.0, (None, 6): 90.0, (1, 0): 140.0, (1, 2): 70.0}
    kept = [(r.topic_partition, r.message_offset) for r in on_time.history().collect()]
    assert sorted(kept, key=str) == sorted([(0, 0), (0, 1), (0, 3), (0, 4), (0, 5), (0, None), (None, 6), (1, 1)], key=str)
    assert "ExistingRDD" not in plans["late"] + plans["newest"]
    assert "ExistingRDD" in plans["on_time"] and "Exchange hashpartitioning" not in plans["on_time"]


def test_replayed_batch_overwrites_its_own_output(spark):
    """A micro-batch re-run after a failure writes the same batch id again: the table and the
    counters must not double."""
    from aerotrace.streaming.facts import _upsert_with_deltas

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = StructType([StructField("flight_id", LongType()),
                         StructField("airline", StringType()), StructField("delayed_status", StringType())])
    table = KeyedChangelog(spark, f"{work}/t", "flight_id", schema).create()
    counts = DeltaLog(spark, f"{work}/c", StructType([StructField("airline", StringType()),
                                                       StructField("delayed_status", StringType())])).create()
    run = _upsert_with_deltas(table, [(counts, lambda df: df.select("airline", "delayed_status"))], "flight_id")
    # Facts made up for the test: flight 2 is revised in batch 1 and a new unclassified flight appears.
    first = spark.createDataFrame([(1, "A", "on_time"), (2, "A", "too_late")], schema)
    revised = spark.createDataFrame([(2, "A", "on_time"), (3, None, None)], schema)
    run(first, 0)
    run(revised, 1)
    run(revised, 1)  # replay of batch 1
    got = {(r.airline, r.delayed_status): r["count"] for r in counts.totals().collect()}
    assert got == {("A", "on_time"): 2, (None, None): 1}
    assert sorted((r.flight_id, r.delayed_status) for r in table.current().collect() if r.delayed_status) == [
        (1, "on_time"), (2, "on_time")]


def test_a_table_stored_as_a_folder_streams_the_same_rows(spark, tmp_path):
    """Large tables are folders of part files; a stream reads them like a single file."""
    one = spark.read.schema(FEED_RECORD_SCHEMA).parquet(f"{tables_dir('sf0.001')}/feed_messages.parquet")
    one.repartition(3).write.parquet(f"{tmp_path}/feed_messages.parquet")
    counts = []
    for k, folder in enumerate((tables_dir("sf0.001"), str(tmp_path))):
        stream = table_stream(spark, folder, "feed_messages", FEED_RECORD_SCHEMA)
        query = stream.writeStream.format("memory").queryName(f"folder_rows_{k}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"folder_rows_{k}").count())
    assert counts == [one.count()] * 2 and counts[0] > 0


def test_ingest_counts_the_rows_of_every_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = f"{work}/inbox"
    _stage(_split(spark, f"{tables_dir('sf0.001')}/feed_messages.parquet", 2, f"{work}/parts"), inbox)
    q = stream_feed.start_ingest(folder_stream(spark, inbox, FEED_RECORD_SCHEMA, 1), f"{work}/log", f"{work}/ck", trigger="availableNow")
    q.awaitTermination()
    counted = [p.observedMetrics[stream_feed.INGEST_METRICS]["rows"] for p in q.recentProgress if p.observedMetrics]
    assert len(counted) >= 2 and sum(counted) == spark.read.parquet(f"{work}/log").count()


def test_overdue_flights_alert_once_and_again_when_revised(spark):
    """Snapshots made up for the test arrive in four batches, with a restart after the second."""
    due = "2025-03-01T10:00:00"
    at = lambda minutes: datetime.datetime(2025, 3, 1, 10) + datetime.timedelta(minutes=minutes)
    batches = [
        [(1, "active", due, at(40)), (2, "active", due, at(29)), (3, "landed", due, at(90)), (None, "active", due, at(90))],
        [(1, "active", due, at(50)), (1, "active", due, at(40)), (2, "active", "junk", at(90))],
        [(1, "active", due, at(35)), (2, "active", due + "Z", at(30)), (1, "landed", due, at(60))],
        [(1, "active", due, at(35)), (1, "active", "2025-03-01 09:00:00", at(35))],
    ]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = ["flight_id", "flight_status", "scheduled_arrival_time", "observed_at"]
    raised = KeyedChangelog(spark, f"{work}/alerts", "flight_id", streams.ALERT_SCHEMA)
    for i, rows in enumerate(batches):
        made = spark.createDataFrame(rows, "flight_id long, flight_status string, scheduled_arrival_time string, observed_at timestamp_ntz")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_LOG_SCHEMA.fields if f.name not in columns]
        made.select(*columns, *missing).select(*SNAPSHOT_LOG_SCHEMA.names).coalesce(1).write.parquet(f"{work}/parts/{i}")
        part = next(f for f in os.listdir(f"{work}/parts/{i}") if f.endswith(".parquet"))
        os.makedirs(f"{work}/inbox", exist_ok=True)
        os.link(f"{work}/parts/{i}/{part}", f"{work}/inbox/{i}-{part}")
        if i % 2:
            source = folder_stream(spark, f"{work}/inbox", SNAPSHOT_LOG_SCHEMA, 1)
            alerts.start_overdue_alerts(source, raised, f"{work}/ck", trigger="availableNow").awaitTermination()
    sent = [(r.flight_id, r.first_overdue_at, r.overdue_minutes) for r in raised.history().orderBy("batch_id", "flight_id").collect()]
    assert sent == [(1, at(40), 40.0), (1, at(35), 35.0), (2, at(30), 30.0), (1, at(35), 95.0)]


def test_live_map_is_the_same_in_any_order_and_after_a_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split(spark, f"{tables_dir('odd')}/feed_messages.parquet", 4, f"{work}/parts")
    markers = KeyedChangelog(spark, f"{work}/markers", "flight_id", streams.MARKER_SCHEMA)
    for arrived in (parts[3:], parts[:3]):
        _stage(arrived, f"{work}/inbox")
        live.start_live_map(folder_stream(spark, f"{work}/inbox", FEED_RECORD_SCHEMA, 1), markers, f"{work}/ck", trigger="availableNow").awaitTermination()
    assert markers.history().select("batch_id").distinct().count() > 1
    expected = streams.feed_to_live_map(spark, tables_dir("odd"))
    assert_same_rows(rows_of_spark(markers.current(), expected.columns), rows_of_spark(expected, expected.columns))
