"""From snapshot rows to landed-flight facts: landing rows, first landing, delay, new flights only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.delays import LATE_MINUTES, SLIGHT_MINUTES, delay_class
from aerotrace.functions.times import minutes_between, parse_iso_ntz
from aerotrace.schemas import FACT_COLUMNS, ISO_TIME_FIELDS


def landing_rows(snapshots: DataFrame) -> DataFrame:
    """Rows with a non-null flight_id whose ``actual_landed_time`` parses (flight_status is not
    tested). ``landed_at`` holds the parsed landing instant; the text column is kept as is."""
    return snapshots.where(F.col("flight_id").isNotNull()).withColumn(
        "landed_at", parse_iso_ntz("actual_landed_time")
    ).where(F.col("landed_at").isNotNull())


def earliest(order_cols):
    """An aggregate ``_best``: the columns ``order_cols`` of the row that is smallest by them (each
    ascending, nulls last); and the columns that take them out of it.

    As ``min`` of a struct it is combined on the map side before the shuffle, so a key holding
    a large share of the rows costs one row per map task in the exchange instead of landing
    whole in one task, as a ranking window would.
    """
    ordering = [x for i, c in enumerate(order_cols) for x in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_o{i}"))]
    return F.min(F.struct(*ordering)).alias("_best"), [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order_cols)]


def latest_per_key(df: DataFrame, key, order_col: str, payload_cols) -> DataFrame:
    """Per ``key`` a row with the greatest non-null ``order_col`` (rows with a null one are
    ignored); map-side combined like :func:`earliest`."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = F.struct(*[F.col(c) for c in payload_cols]).alias("_row")
    best = F.max(F.struct(F.col(order_col).alias("_o"), payload)).alias("_best")
    return (
        df.where(F.col(order_col).isNotNull())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "_best._row.*")
    )


def first_landing(snapshots: DataFrame, payload_cols=None) -> DataFrame:
    """One row per landed flight: the row with the earliest parsed landing. Later polls restamp the
    landing, so the first stamp is the real one. Ties go to the earliest ``observed_at``, then the
    earliest scheduled arrival, then the smallest other values from left to right, nulls last.

    Output is ``flight_id``, ``landed_at`` and ``payload_cols`` (default: all columns), with ISO
    times parsed. On a stream this is an aggregate for update mode."""
    rows = landing_rows(snapshots)
    payload = [c for c in payload_cols or rows.columns if c not in ("flight_id", "landed_at")]
    rows = rows.withColumns({c: parse_iso_ntz(c) for c in payload if c in ISO_TIME_FIELDS})
    leading = [c for c in ("observed_at", "scheduled_arrival_time") if c in payload]
    best, columns = earliest(["landed_at", *leading, *[c for c in payload if c not in leading]])
    return rows.groupBy("flight_id").agg(best).select("flight_id", *columns)


def fact_rows(first_landings: DataFrame, slight=SLIGHT_MINUTES, late=LATE_MINUTES) -> DataFrame:
    """The 12 fact columns from :func:`first_landing` rows, with the delay class."""
    return first_landings.select(
        "flight_id",
        "airline",
        "flight_status",
        "departure_city",
        "departure_airport",
        "arrival_city",
        "arrival_airport",
        "scheduled_departure_time",
        "actual_departure_time",
        "scheduled_arrival_time",
        F.col("landed_at").alias("actual_landed_time"),
    ).withColumn(
        "delayed_status",
        delay_class("actual_landed_time", "scheduled_arrival_time", slight, late),
    )


FIRST_LANDING_FACT_PAYLOAD = [
    "airline",
    "flight_status",
    "departure_city",
    "departure_airport",
    "arrival_city",
    "arrival_airport",
    "scheduled_departure_time",
    "actual_departure_time",
    "scheduled_arrival_time",
    "observed_at",
]


def new_flights_only(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop facts whose flight_id is already stored, so a rerun adds nothing (first load wins)."""
    stored = existing.where(F.col("flight_id").isNotNull()).select("flight_id")
    return facts.join(stored, "flight_id", "left_anti")


def new_facts(snapshots: DataFrame, existing_facts: DataFrame, slight=SLIGHT_MINUTES, late=LATE_MINUTES) -> DataFrame:
    """Facts to append: first landing of every flight not yet stored, with its delay class."""
    firsts = first_landing(snapshots, FIRST_LANDING_FACT_PAYLOAD)
    return new_flights_only(fact_rows(firsts, slight, late), existing_facts).select(*FACT_COLUMNS)


def arrival_delays(snapshots: DataFrame, slight=SLIGHT_MINUTES, late=LATE_MINUTES) -> DataFrame:
    """Arrival delay in minutes and delay class of every flight landed per the log."""
    firsts = first_landing(snapshots, ["airline", "scheduled_arrival_time", "observed_at"])
    return firsts.select(
        "flight_id",
        "airline",
        "scheduled_arrival_time",
        F.col("landed_at").alias("actual_landed_time"),
    ).select(
        "*",
        minutes_between("actual_landed_time", "scheduled_arrival_time").alias("delay_minutes"),
        delay_class("actual_landed_time", "scheduled_arrival_time", slight, late).alias("delayed_status"),
    )


def reclassify(facts: DataFrame, slight=SLIGHT_MINUTES, late=LATE_MINUTES) -> DataFrame:
    """Every stored fact with ``delayed_status`` recomputed from its times; the stored label
    moves to ``previous_status``."""
    return facts.select(
        *[c for c in FACT_COLUMNS if c != "delayed_status"],
        delay_class("actual_landed_time", "scheduled_arrival_time", slight, late).alias("delayed_status"),
        F.col("delayed_status").alias("previous_status"),
    )


def restate(facts: DataFrame, snapshots: DataFrame, slight=SLIGHT_MINUTES, late=LATE_MINUTES) -> DataFrame:
    """Every stored fact, repeated rows included, with the landing moved to the log's first one
    where that is earlier and the delay class recomputed for it. ``previous_landed_time`` holds the
    replaced landing, and is null for unchanged rows. Landings never move later, so a second run
    over the same log changes nothing."""
    firsts = landing_rows(snapshots.select("flight_id", "actual_landed_time")).groupBy("flight_id").agg(F.min("landed_at").alias("_first"))
    earlier = F.col("_first") < F.col("actual_landed_time")
    changed = {
        "actual_landed_time": F.when(earlier, F.col("_first")).otherwise(F.col("actual_landed_time")),
        "delayed_status": F.when(earlier, delay_class("_first", "scheduled_arrival_time", slight, late)).otherwise(F.col("delayed_status")),
    }
    return facts.join(firsts, "flight_id", "left").select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in FACT_COLUMNS],
        F.when(earlier, F.col("actual_landed_time")).alias("previous_landed_time"),
    )
