"""Streaming jobs run to completion over a table folder.

Each job streams one table with an ``availableNow`` trigger into a fresh folder under the
session's checkpoint root (checkpoint and sink side by side), waits for the stream to drain,
and returns what the sink holds. Long-running deployments call the ``start_*`` functions of
:mod:`aerotrace.streaming` with their own sources, sinks and triggers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aerotrace.plans.facts import NEW_FACTS_CTE
from aerotrace.plans.feed import ELEMENTS_CTE, GOOD_RECORDS_CTE
from aerotrace.plans.sqltext import FIRST_LANDING_CTE, iso_ts
from aerotrace.schemas import FACT_SCHEMA, FEED_RECORD_SCHEMA, LOCATION_TYPE, SNAPSHOT_LOG_SCHEMA, TYPED_SNAPSHOT_SCHEMA
from aerotrace.sources import tables
from aerotrace.sources.storage import cut_lineage, fresh_work_dir
from aerotrace.streaming import facts as stream_facts
from aerotrace.streaming import feed as stream_feed
from aerotrace.streaming import alerts, live, windows
from aerotrace.streaming.changelog import DeltaLog, KeyedChangelog
from aerotrace.streaming.sources import table_stream

LIVE_STATE_SCHEMA = StructType([
    StructField("flight_id", LongType()),
    StructField("observed_at", TimestampNTZType()),
    StructField("airline", StringType()),
    StructField("flight_status", StringType()),
    StructField("departure_city", StringType()),
    StructField("arrival_city", StringType()),
    StructField("current_location", LOCATION_TYPE),
    StructField("current_speed_km_h", DoubleType()),
    StructField("current_altitude_m", DoubleType()),
    StructField("direction", DoubleType()),
    StructField("distance_travelled_km", DoubleType()),
])


def _feed(spark, tables_dir):
    return table_stream(spark, tables_dir, "feed_messages", FEED_RECORD_SCHEMA)


def _log(spark, tables_dir):
    return table_stream(spark, tables_dir, "snapshot_log", SNAPSHOT_LOG_SCHEMA)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_relay_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every passing feed payload unchanged; returns the relayed messages."""
    work = fresh_work_dir(spark, "feed_relay_stream")
    _drain(stream_feed.start_relay(_feed(spark, tables_dir), f"{work}/checkpoint", path=f"{work}/topic",
                                   trigger="availableNow"))
    return spark.read.schema("value binary").parquet(f"{work}/topic")


def feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the feed into the snapshot log as a stream; returns the log it appended."""
    work = fresh_work_dir(spark, "feed_ingest_stream")
    _drain(stream_feed.start_ingest(_feed(spark, tables_dir), f"{work}/snapshot_log", f"{work}/checkpoint",
                                    trigger="availableNow"))
    return spark.read.schema(TYPED_SNAPSHOT_SCHEMA).parquet(f"{work}/snapshot_log")


def live_latest_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest state of every flight maintained by a stream over the snapshot log."""
    work = fresh_work_dir(spark, "live_latest_state_stream")
    target = KeyedChangelog(spark, f"{work}/state", "flight_id", LIVE_STATE_SCHEMA)
    _drain(live.start_latest_state(_log(spark, tables_dir), target, f"{work}/checkpoint", trigger="availableNow"))
    return target.current()


def _fact_load(spark, tables_dir, job):
    work = fresh_work_dir(spark, job)
    existing = cut_lineage(
        tables.flight_facts(spark, tables_dir).where(F.col("flight_id").isNotNull()).select("flight_id").distinct()
    )
    facts = KeyedChangelog(spark, f"{work}/facts", "flight_id", FACT_SCHEMA)
    counts = DeltaLog(spark, f"{work}/class_counts",
                      StructType([StructField("airline", StringType()), StructField("delayed_status", StringType())]))
    _drain(stream_facts.start_fact_load(_log(spark, tables_dir), existing, facts, counts, f"{work}/checkpoint",
                                        trigger="availableNow"))
    return facts, counts


def stream_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of newly landed flights upserted by a stream over the snapshot log."""
    facts, _ = _fact_load(spark, tables_dir, "stream_fact_load")
    return facts.current()


def stream_delay_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of streamed facts per airline and delay class."""
    _, counts = _fact_load(spark, tables_dir, "stream_delay_class_counts")
    return counts.totals("flights")


def stream_landings_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First landings per arrival airport and hour, kept by a stream over the snapshot log."""
    work = fresh_work_dir(spark, "stream_landings_per_hour")
    firsts = KeyedChangelog(spark, f"{work}/firsts", "flight_id", StructType([
        StructField("flight_id", LongType()), StructField("arrival_airport", StringType()),
        StructField("hour_start", TimestampNTZType())]))
    counts = DeltaLog(spark, f"{work}/counts", StructType([
        StructField("arrival_airport", StringType()), StructField("hour_start", TimestampNTZType())]))
    _drain(stream_facts.start_landings_per_hour(_log(spark, tables_dir), firsts, counts, f"{work}/checkpoint",
                                                trigger="availableNow"))
    return counts.totals("landings")


def stream_active_flights_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active flights per ten-minute window of poll time, kept by a stream."""
    work = fresh_work_dir(spark, "stream_active_flights_window")
    target = KeyedChangelog(spark, f"{work}/windows", "window_start", StructType([
        StructField("window_start", TimestampNTZType()), StructField("active_flights", LongType())]))
    _drain(windows.start_active_flights_window(_log(spark, tables_dir), target, f"{work}/checkpoint", 10,
                                               trigger="availableNow"))
    return target.current()


LATE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("message_offset", LongType()),
    StructField("observed_at", TimestampNTZType()), StructField("received_at", TimestampNTZType()),
    StructField("lateness_minutes", DoubleType()),
])


def stream_late_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records diverted for arriving over an hour behind the newest poll received."""
    work = fresh_work_dir(spark, "stream_late_message_quarantine")
    late = KeyedChangelog(spark, f"{work}/late", ["topic_partition", "message_offset"], LATE_SCHEMA)
    on_time = KeyedChangelog(spark, f"{work}/on_time", ["topic_partition", "message_offset"], FEED_RECORD_SCHEMA)
    newest = KeyedChangelog(spark, f"{work}/newest", "key", StructType([
        StructField("newest", TimestampNTZType()), StructField("key", IntegerType())]))
    _drain(windows.start_late_message_quarantine(_feed(spark, tables_dir), late, on_time, newest,
                                                 f"{work}/checkpoint", 60.0, trigger="availableNow"))
    return late.current()


ALERT_SCHEMA = StructType([
    StructField("flight_id", LongType()), StructField("first_overdue_at", TimestampNTZType()),
    StructField("scheduled_arrival_time", TimestampNTZType()), StructField("overdue_minutes", DoubleType()),
])


def stream_overdue_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per flight still reported active 30 minutes after its scheduled arrival."""
    work = fresh_work_dir(spark, "stream_overdue_flights")
    raised = KeyedChangelog(spark, f"{work}/alerts", "flight_id", ALERT_SCHEMA)
    _drain(alerts.start_overdue_alerts(_log(spark, tables_dir), raised, f"{work}/checkpoint", trigger="availableNow"))
    return raised.current()


MARKER_SCHEMA = StructType(
    [StructField("flight_id", LongType()), StructField("observed_at", TimestampNTZType())]
    + [StructField(c, StringType() if c in ("airline", "departure_city", "arrival_city") else DoubleType()) for c in live.MARKER_COLUMNS]
)


def feed_to_live_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw feed to the live map: one current marker per flight, kept by a stream."""
    work = fresh_work_dir(spark, "feed_to_live_map")
    markers = KeyedChangelog(spark, f"{work}/markers", "flight_id", MARKER_SCHEMA)
    _drain(live.start_live_map(_feed(spark, tables_dir), markers, f"{work}/checkpoint", trigger="availableNow"))
    return markers.current()


# Reference SQL: the final state each stream must reach once the whole table has streamed.

FEED_RELAY_STREAM_SQL = f"WITH {GOOD_RECORDS_CTE} SELECT value FROM good"

LIVE_LATEST_STATE_STREAM_SQL = """
SELECT flight_id, observed_at, airline, flight_status, departure_city, arrival_city, current_location,
       current_speed_km_h, current_altitude_m, direction, distance_travelled_km FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY observed_at DESC) AS rn
  FROM snapshot_log WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL
) WHERE rn = 1"""

STREAM_FACT_LOAD_SQL = f"WITH {NEW_FACTS_CTE} SELECT * FROM new_facts"

STREAM_DELAY_CLASS_COUNTS_SQL = (
    f"WITH {NEW_FACTS_CTE} SELECT airline, delayed_status, count(*) AS flights FROM new_facts GROUP BY 1, 2"
)

STREAM_LANDINGS_PER_HOUR_SQL = f"""
WITH {FIRST_LANDING_CTE}
SELECT arrival_airport, date_trunc('hour', landed_at) AS hour_start, count(*) AS landings
FROM first_landing GROUP BY 1, 2"""

STREAM_ACTIVE_FLIGHTS_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, observed_at) AS window_start, count(DISTINCT flight_id) AS active_flights
FROM snapshot_log WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL AND flight_status = 'active'
GROUP BY 1"""

STREAM_LATE_MESSAGE_QUARANTINE_SQL = f"""
WITH {GOOD_RECORDS_CTE},
t AS (SELECT topic_partition, message_offset, received_at,
             {iso_ts("json_extract_string(txt, '$.observed_at')")} AS observed_at FROM good),
o AS (SELECT *, max(observed_at) OVER (ORDER BY received_at, topic_partition, message_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM t WHERE observed_at IS NOT NULL)
SELECT topic_partition, message_offset, observed_at, received_at,
       (epoch_us(newest) - epoch_us(observed_at)) / 60000000.0 AS lateness_minutes
FROM o WHERE epoch_us(newest) - epoch_us(observed_at) > 3600000000"""


STREAM_OVERDUE_FLIGHTS_SQL = f"""
WITH o AS (SELECT flight_id, observed_at, {iso_ts('scheduled_arrival_time')} AS due FROM snapshot_log
           WHERE flight_id IS NOT NULL AND flight_status = 'active'),
a AS (SELECT flight_id, min(struct_pack(seen := observed_at, due := due)) AS first FROM o
      WHERE epoch_us(observed_at) - epoch_us(due) >= 1800000000 GROUP BY 1)
SELECT flight_id, first.seen AS first_overdue_at, first.due AS scheduled_arrival_time,
       (epoch_us(first.seen) - epoch_us(first.due)) / 60000000.0 AS overdue_minutes FROM a"""


FEED_TO_LIVE_MAP_SQL = f"""
WITH {GOOD_RECORDS_CTE}, {ELEMENTS_CTE}
SELECT flight_id, observed_at, current_location.latitude AS latitude, current_location.longitude AS longitude, direction - 90 AS rotation_deg,
       airline, departure_city, arrival_city, current_speed_km_h, current_altitude_m
FROM f WHERE flight_id IS NOT NULL AND current_location.latitude IS NOT NULL AND current_location.longitude IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY flight_id ORDER BY observed_at DESC, received_at DESC, topic_partition DESC, message_offset DESC, element DESC) = 1"""
