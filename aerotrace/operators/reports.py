"""Aggregate reports over the fact table.

Each report is a partial aggregate, an exchange on the group key and a final aggregate;
top-k tails plan as ``TakeOrderedAndProject`` so only k rows per task reach the final sort.
Groups are exact strings (case and spaces count); null is a group of its own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.delays import DELAY_LABELS
from aerotrace.functions.times import minutes_between

REPORT_HEADERS = {
    "delayed_status_distribution": ["Delayed Status", "Count"],
    "top_5_airlines": ["Airline", "Flight Count"],
    "top_10_late_ratio_airlines": ["Airline", "Delay Ratio"],
}


def delay_status_distribution(facts: DataFrame) -> DataFrame:
    """Rows per stored delay class (legacy labels are groups too), largest first."""
    return (
        facts.groupBy("delayed_status")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(F.desc("flight_count"), F.asc_nulls_last("delayed_status"))
    )


def top_airlines(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` airlines with most fact rows, unclassified flights included."""
    return (
        facts.groupBy("airline")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(F.desc("flight_count"), F.asc_nulls_last("airline"))
        .limit(n)
    )


def late_ratio(status_col: str = "delayed_status"):
    """too_late rows over rows with any non-null label; null when there are none."""
    s = F.col(status_col)
    return F.try_divide(
        F.count_if(s == F.lit("too_late")).cast("double"), F.count(s).cast("double")
    )


def top_late_ratio_airlines(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` airlines with the highest share of too_late among classified rows."""
    return (
        facts.groupBy("airline")
        .agg(late_ratio().alias("delay_ratio"))
        .orderBy(F.desc_nulls_last("delay_ratio"), F.asc_nulls_last("airline"))
        .limit(n)
    )


def _ranked(df: DataFrame, report: str, label: str, count_col, ratio_col, order) -> DataFrame:
    # The input is already cut to k rows, so the unpartitioned ranking window is tiny.
    w = Window.orderBy(*order)
    return df.select(
        F.lit(report).alias("report"),
        F.row_number().over(w).alias("rank"),
        F.col(label).alias("label"),
        count_col.cast("long").alias("flight_count"),
        ratio_col.cast("double").alias("delay_ratio"),
    )


def daily_reports(facts: DataFrame) -> DataFrame:
    """The three daily reports stacked as (report, rank, label, flight_count, delay_ratio)."""
    dist = delay_status_distribution(facts)
    top5 = top_airlines(facts, 5)
    late = top_late_ratio_airlines(facts, 10)
    return (
        _ranked(dist, "delayed_status_distribution", "delayed_status", F.col("flight_count"), F.lit(None),
                [F.desc("flight_count"), F.asc_nulls_last("delayed_status")])
        .unionByName(_ranked(top5, "top_5_airlines", "airline", F.col("flight_count"), F.lit(None),
                             [F.desc("flight_count"), F.asc_nulls_last("airline")]))
        .unionByName(_ranked(late, "top_10_late_ratio_airlines", "airline", F.lit(None), F.col("delay_ratio"),
                             [F.desc_nulls_last("delay_ratio"), F.asc_nulls_last("airline")]))
    )


def report_frame(reports: DataFrame, name: str) -> DataFrame:
    """One report of :func:`daily_reports` as (rank, label, value) for its CSV file."""
    value = "delay_ratio" if name == "top_10_late_ratio_airlines" else "flight_count"
    return reports.where(F.col("report") == name).select("rank", "label", value)


def _landing_date(facts: DataFrame) -> DataFrame:
    return facts.withColumn("landing_date", F.to_date("actual_landed_time"))


def airline_punctuality_daily(facts: DataFrame) -> DataFrame:
    """Per airline and landing day: rows by stored class, other labels, on-time share."""
    s = F.col("delayed_status")
    on, sl, tl = (F.count_if(s == F.lit(x)) for x in DELAY_LABELS)
    return (
        _landing_date(facts)
        .groupBy("airline", "landing_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            on.alias("on_time"),
            sl.alias("slightly_delayed"),
            tl.alias("too_late"),
        )
        .withColumn("other", F.col("flights") - F.col("on_time") - F.col("slightly_delayed") - F.col("too_late"))
        .withColumn(
            "on_time_share",
            F.try_divide(
                F.col("on_time").cast("double"),
                (F.col("on_time") + F.col("slightly_delayed") + F.col("too_late")).cast("double"),
            ),
        )
    )


def airline_rolling_on_time(facts: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day on-time share per airline, one row per airline and landing day.

    Rows are first reduced to one per airline and day, so the window runs over day counts,
    never over the raw rows of a large airline.
    """
    s = F.col("delayed_status")
    daily = (
        _landing_date(facts)
        .groupBy("airline", "landing_date")
        .agg(
            F.count_if(s.isin(*DELAY_LABELS)).alias("classified"),
            F.count_if(s == F.lit("on_time")).alias("on_time"),
        )
        .withColumn("day_no", F.unix_date("landing_date"))
    )
    w = Window.partitionBy("airline").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline",
        "landing_date",
        F.sum("classified").over(w).alias("classified_7d"),
        F.sum("on_time").over(w).alias("on_time_7d"),
    ).withColumn(
        "on_time_share_7d",
        F.try_divide(F.col("on_time_7d").cast("double"), F.col("classified_7d").cast("double")),
    )


def airline_delay_rank_by_month(facts: DataFrame) -> DataFrame:
    """Monthly league table: too_late share per airline with dense ranks (null ratio, null rank)."""
    monthly = (
        facts.withColumn("month", F.trunc(F.to_date("actual_landed_time"), "month"))
        .groupBy("month", "airline")
        .agg(late_ratio().alias("delay_ratio"))
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("delay_ratio"))
    return monthly.withColumn(
        "rank", F.when(F.col("delay_ratio").isNotNull(), F.dense_rank().over(w)).cast("int")
    )


def cumulative_landings_by_day(facts: DataFrame) -> DataFrame:
    """Landings per airline per day and the running total to date."""
    daily = _landing_date(facts).groupBy("airline", "landing_date").agg(F.count(F.lit(1)).alias("landings"))
    w = Window.partitionBy("airline").orderBy("landing_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_landings", F.sum("landings").over(w))


def route_punctuality(facts: DataFrame) -> DataFrame:
    """Per (departure_airport, arrival_airport): rows, mean arrival delay, too_late share."""
    d = minutes_between("actual_landed_time", "scheduled_arrival_time")
    return facts.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(d).alias("mean_delay_minutes"),
        late_ratio().alias("too_late_share"),
    )


def fact_integrity_counts(facts: DataFrame) -> DataFrame:
    """Rows breaking each fact-table rule, five rows, zero counts included."""
    from aerotrace.functions.delays import delay_class

    fid = F.col("flight_id")
    s = F.col("delayed_status")
    both_times = F.col("scheduled_arrival_time").isNotNull() & F.col("actual_landed_time").isNotNull()
    derived = delay_class("actual_landed_time", "scheduled_arrival_time")
    mismatch = s.isin(*DELAY_LABELS) & (F.col("scheduled_arrival_time").isNull() | (derived != s))
    # One pass: per flight_id the row count and rule counts (map-side combined, the null id is
    # one group), then a global sum; ids seen in several rows add all their rows as duplicates.
    per_id = facts.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s.isNotNull() & ~s.isin(*DELAY_LABELS)).alias("unknown"),
        F.count_if(s.isNull() & both_times).alias("missing"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("mismatch"),
    )
    both = per_id.agg(
        F.coalesce(F.sum(F.when(fid.isNull(), F.col("n"))), F.lit(0)).alias("null_flight_id"),
        F.coalesce(F.sum(F.when(fid.isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("duplicate_flight_id"),
        F.coalesce(F.sum("unknown"), F.lit(0)).alias("unknown_label"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_label"),
        F.coalesce(F.sum("mismatch"), F.lit(0)).alias("label_mismatch"),
    )
    issues = ["null_flight_id", "duplicate_flight_id", "unknown_label", "missing_label", "label_mismatch"]
    stack = "stack(5, " + ", ".join(f"'{i}', cast({i} as bigint)" for i in issues) + ") as (issue, row_count)"
    return both.selectExpr(stack)


def delay_propagation(facts: DataFrame) -> DataFrame:
    """Per airport (exact name) and hour: landings there with their mean arrival delay, and the
    departures from it in the following hour with their mean departure delay (actual minus
    scheduled departure), to see late arrivals carry into later departures.

    Hours are those with at least one landing; both sides are reduced to one row per airport
    and hour before they are joined.
    """
    from aerotrace.operators.tracking import hour_start

    arrivals = (
        facts.where(F.col("arrival_airport").isNotNull() & F.col("actual_landed_time").isNotNull())
        .groupBy(F.col("arrival_airport").alias("airport"), hour_start("actual_landed_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.avg(minutes_between("actual_landed_time", "scheduled_arrival_time")).alias("mean_arrival_delay_minutes"),
        )
    )
    departures = (
        facts.where(F.col("departure_airport").isNotNull() & F.col("actual_departure_time").isNotNull())
        .groupBy(
            F.col("departure_airport").alias("airport"),
            (hour_start("actual_departure_time") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        )
        .agg(
            F.count(F.lit(1)).alias("next_hour_departures"),
            F.avg(minutes_between("actual_departure_time", "scheduled_departure_time")).alias(
                "next_hour_mean_departure_delay_minutes"
            ),
        )
    )
    return arrivals.join(departures, ["airport", "hour_start"], "left").select(
        "airport",
        "hour_start",
        "arrivals",
        "mean_arrival_delay_minutes",
        F.coalesce(F.col("next_hour_departures"), F.lit(0)).cast("long").alias("next_hour_departures"),
        "next_hour_mean_departure_delay_minutes",
    )
