"""Streaming fact load and the running aggregates derived from first landings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotrace.operators.landings import FIRST_LANDING_FACT_PAYLOAD, fact_rows, first_landing
from aerotrace.operators.tracking import hour_start
from aerotrace.schemas import FACT_COLUMNS
from aerotrace.streaming.changelog import DeltaLog, KeyedChangelog
from aerotrace.streaming.feed import _start


def _upsert_with_deltas(target: KeyedChangelog, deltas, key: str, exclude: DataFrame = None):
    """foreachBatch body: write the batch's new values and, for each (DeltaLog, columns
    function) in ``deltas``, the -1/+1 changes between previous and new values. Keys found in
    ``exclude`` are never written."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if exclude is not None:
            batch = batch.join(exclude, key, "left_anti")
        touched = batch.select(key).distinct()
        previous = target.current(before_batch=batch_id).join(touched, key, "left_semi")
        for log, groups in deltas:
            log.write_batch(groups(previous), groups(batch), batch_id)
        target.write_batch(batch, batch_id)

    return run


def start_fact_load(snapshots: DataFrame, existing_ids: DataFrame, facts: KeyedChangelog, class_counts: DeltaLog,
                    checkpoint: str, trigger=None) -> StreamingQuery:
    """Upsert the first landing of every flight not in ``existing_ids`` (the fact table's ids as
    stored when the stream started) into ``facts``, revising a fact when an earlier landing
    arrives late, and keep ``class_counts`` (airline, delayed_status) in step."""
    facts.create()
    class_counts.create()
    updates = fact_rows(first_landing(snapshots, FIRST_LANDING_FACT_PAYLOAD)).select(*FACT_COLUMNS)
    run = _upsert_with_deltas(
        facts, [(class_counts, lambda df: df.select("airline", "delayed_status"))], "flight_id",
        exclude=existing_ids.select("flight_id"),
    )
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(run)
    return _start(writer, trigger)


def start_landings_per_hour(snapshots: DataFrame, firsts: KeyedChangelog, counts: DeltaLog, checkpoint: str,
                            trigger=None) -> StreamingQuery:
    """Count first landings per (arrival_airport, hour): each flight counts once, in the hour of
    its earliest landing seen so far, and moves when an earlier landing arrives late."""
    firsts.create()
    counts.create()
    updates = first_landing(snapshots, ["arrival_airport", "observed_at", "scheduled_arrival_time"]).select(
        "flight_id", "arrival_airport", hour_start("landed_at").alias("hour_start")
    )
    run = _upsert_with_deltas(firsts, [(counts, lambda df: df.select("arrival_airport", "hour_start"))], "flight_id")
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(run)
    return _start(writer, trigger)
