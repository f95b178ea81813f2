"""Live state of every flight, kept current as snapshots stream in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotrace.operators.feed import RECORD_KEY, decode_snapshots
from aerotrace.operators.snapshots import LIVE_STATE_COLUMNS, keyed
from aerotrace.streaming.changelog import KeyedChangelog
from aerotrace.streaming.feed import _start


def latest_state_updates(snapshots: DataFrame, columns=LIVE_STATE_COLUMNS) -> DataFrame:
    """Streaming aggregate: per flight_id the row with the greatest observed_at seen so far.

    The state holds one row per flight, flights are never evicted, and an older row arriving
    late never replaces a newer one (``max`` of a struct led by observed_at). In update mode
    each micro-batch emits the flights it touched.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != "observed_at"]).alias("_r")
    best = F.max(F.struct(F.col("observed_at").alias("_o"), payload)).alias("_b")
    return (
        keyed(snapshots)
        .groupBy("flight_id")
        .agg(best)
        .select("flight_id", F.col("_b._o").alias("observed_at"), "_b._r.*")
        .select("flight_id", *columns)
    )


def start_latest_state(snapshots: DataFrame, target: KeyedChangelog, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep ``target`` (keyed by flight_id) equal to the latest state of every flight."""
    target.create()
    updates = latest_state_updates(snapshots)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: target.write_batch(batch, batch_id))
    )
    return _start(writer, trigger)


MARKER_COLUMNS = ["latitude", "longitude", "rotation_deg", "airline", "departure_city", "arrival_city", "current_speed_km_h", "current_altitude_m"]


def marker_updates(records: DataFrame) -> DataFrame:
    """Streaming aggregate over feed records: the current map marker of every flight.

    A marker stands where the flight's latest poll with a position saw it. Rows without an id or a
    position neither move nor clear it. Polls at one instant are told apart by their record's
    arrival and place in the topic, so neither the order of reading nor a record read twice matters,
    and no state is needed but one row per flight.
    """
    order = ["observed_at", "received_at", *RECORD_KEY, "element"]
    rows = decode_snapshots(records, "received_at", *RECORD_KEY, "element").withColumns({
        "latitude": F.col("current_location.latitude"), "longitude": F.col("current_location.longitude"),
        "rotation_deg": F.col("direction") - 90.0,
    })
    seen = rows.where(F.col("flight_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    latest = seen.groupBy("flight_id").agg(F.max(F.struct(*order, F.struct(*MARKER_COLUMNS).alias("marker"))).alias("latest"))
    return latest.select("flight_id", "latest.observed_at", "latest.marker.*")


def start_live_map(records: DataFrame, target: KeyedChangelog, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep ``target`` (keyed by flight_id) equal to the markers of all feed records read so far."""
    target.create()
    writer = (
        marker_updates(records).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: target.write_batch(batch, batch_id))
    )
    return _start(writer, trigger)
