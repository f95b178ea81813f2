"""Alerts that are raised once, and again only when they change."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerotrace.functions.times import MICROS_PER_MINUTE, add_micros, micros_between, ntz_literal, parse_iso_ntz
from aerotrace.streaming.changelog import KeyedChangelog
from aerotrace.streaming.feed import _start

OVERDUE_MINUTES = 30
_EPOCH = "1970-01-01 00:00:00"


def _revised(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The flight's earliest overdue sighting, if this batch moved it."""
    earliest = min(row for batch in batches for row in zip(batch["seen"], batch["due"]))
    if not state.exists or earliest < state.get:
        state.update(tuple(int(x) for x in earliest))
        yield pd.DataFrame({"flight_id": [key[0]], "seen": [earliest[0]], "due": [earliest[1]]})


def overdue_alerts(snapshots: DataFrame, minutes: int = OVERDUE_MINUTES) -> DataFrame:
    """One row for every flight that a stream of snapshots reports active ``minutes`` or more after
    its scheduled arrival, from its earliest such snapshot (ties: the earliest scheduled arrival).

    A flight's row comes again only when a late snapshot moves the alert to an earlier time.
    Nothing is dropped for lateness, so the state keeps two numbers for each overdue flight. Only
    overdue rows leave Spark's own expressions.
    """
    micros = lambda ts: micros_between(ts, ntz_literal(_EPOCH))
    overdue = (
        snapshots.where((F.col("flight_status") == F.lit("active")) & F.col("flight_id").isNotNull())
        .select("flight_id", micros("observed_at").alias("seen"), micros(parse_iso_ntz("scheduled_arrival_time")).alias("due"))
        .where(F.col("seen") - F.col("due") >= F.lit(minutes * MICROS_PER_MINUTE))
    )
    alerts = overdue.groupBy("flight_id").applyInPandasWithState(
        _revised, "flight_id long, seen long, due long", "seen long, due long", "update", GroupStateTimeout.NoTimeout
    )
    return alerts.select(
        "flight_id",
        add_micros(ntz_literal(_EPOCH), "seen").alias("first_overdue_at"),
        add_micros(ntz_literal(_EPOCH), "due").alias("scheduled_arrival_time"),
        ((F.col("seen") - F.col("due")) / F.lit(float(MICROS_PER_MINUTE))).alias("overdue_minutes"),
    )


def start_overdue_alerts(snapshots: DataFrame, alerts: KeyedChangelog, checkpoint: str, minutes: int = OVERDUE_MINUTES,
                         trigger=None) -> StreamingQuery:
    """Write every new or revised alert to ``alerts``, keyed by flight."""
    alerts.create()
    writer = (
        overdue_alerts(snapshots, minutes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: alerts.write_batch(batch, batch_id))
    )
    return _start(writer, trigger)
