"""Windowed streaming counts and the late-message side table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotrace.operators import feed
from aerotrace.sources.storage import WorkTables
from aerotrace.streaming.changelog import KeyedChangelog
from aerotrace.streaming.feed import _start


def active_flights_per_window(snapshots: DataFrame, minutes: int = 10) -> DataFrame:
    """Distinct flights reported active per tumbling window of poll time (aligned to midnight).

    Exact distinct counts: (window, flight) pairs are deduplicated with keyed state, then
    counted per window. No watermark, so late rows still count; state grows with windows.
    """
    rows = snapshots.where(
        F.col("flight_id").isNotNull() & F.col("observed_at").isNotNull() & (F.col("flight_status") == F.lit("active"))
    ).select(F.window("observed_at", f"{minutes} minutes").start.alias("window_start"), "flight_id")
    return rows.dropDuplicates(["window_start", "flight_id"]).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("active_flights")
    )


def start_active_flights_window(snapshots: DataFrame, target: KeyedChangelog, checkpoint: str, minutes: int = 10,
                                trigger=None) -> StreamingQuery:
    target.create()
    writer = (
        active_flights_per_window(snapshots, minutes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: target.write_batch(batch, batch_id))
    )
    return _start(writer, trigger)


def start_late_message_quarantine(records: DataFrame, late: KeyedChangelog, on_time: KeyedChangelog,
                                  newest: KeyedChangelog, checkpoint: str, max_lag_minutes: float = 60.0,
                                  trigger=None) -> StreamingQuery:
    """Divert records more than ``max_lag_minutes`` behind the newest poll already received to
    ``late``; the others go on to ``on_time`` (both keyed by record).

    Copies of a record are dropped before the batches, with state kept across them, so a copy that
    comes later changes neither table. Within a micro-batch records are taken in (received_at, partition, offset) order; the
    newest poll instant of earlier batches is carried in ``newest`` (one row, key 0) and
    enters the batch as a record ordered before all others, so the test spans batches.
    """
    for t in (late, on_time, newest):
        t.create()

    def run(batch: DataFrame, batch_id: int) -> None:
        work = WorkTables(batch.sparkSession, "late_messages")
        # payloads are parsed once; what follows reads only these narrow rows
        timed = work.write(feed.message_latency(batch).select(*feed.RECORD_KEY, "received_at", "observed_at"))
        carried = newest.current(before_batch=batch_id).select("newest").where(F.col("newest").isNotNull())
        seed = carried.select(
            F.lit(-1).cast("int").alias("topic_partition"),
            F.lit(-1).cast("long").alias("message_offset"),
            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"),
            F.col("newest").alias("observed_at"),
        )
        flagged = work.write(feed.late_records(seed.unionByName(timed), max_lag_minutes).where(F.col("message_offset") >= 0))
        late.write_batch(flagged, batch_id)
        on_time.write_batch(batch.join(flagged.select(*feed.RECORD_KEY), feed.RECORD_KEY, "left_anti"), batch_id)
        seen = timed.select(F.col("observed_at").alias("newest")).unionByName(carried)
        newest.write_batch(seen.agg(F.max("newest").alias("newest")).withColumn("key", F.lit(0)), batch_id)
        work.drop(timed, flagged)

    writer = feed.distinct_records(records).writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return _start(writer, trigger)
