"""Jobs over the fact table and the landings of the snapshot log: the daily load and reports,
punctuality analytics, delay distributions and fact-table checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.operators import landings, quantiles, reports, sequences
from aerotrace.functions.times import micros_between, minutes_between
from aerotrace.plans.sqltext import FIRST_LANDING_CTE, delay_class, iso_ts, minutes
from aerotrace.schemas import FACT_COLUMNS
from aerotrace.sources import tables


def delay_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per stored delay class, largest first."""
    return reports.delay_status_distribution(tables.flight_facts(spark, tables_dir))


DELAY_STATUS_DISTRIBUTION_SQL = """
SELECT delayed_status, count(*) AS flight_count FROM flight_facts
GROUP BY delayed_status ORDER BY flight_count DESC, delayed_status NULLS LAST"""


def top_airlines(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The airlines with the most fact rows."""
    return reports.top_airlines(tables.flight_facts(spark, tables_dir), n)


TOP_AIRLINES_SQL = """
SELECT airline, count(*) AS flight_count FROM flight_facts
GROUP BY airline ORDER BY flight_count DESC, airline NULLS LAST LIMIT 5"""


def top_late_ratio_airlines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The airlines with the highest share of too_late landings."""
    return reports.top_late_ratio_airlines(tables.flight_facts(spark, tables_dir), n)


TOP_LATE_RATIO_AIRLINES_SQL = """
SELECT airline,
       CAST(count(*) FILTER (WHERE delayed_status = 'too_late') AS DOUBLE)
         / NULLIF(count(delayed_status), 0) AS delay_ratio
FROM flight_facts GROUP BY airline
ORDER BY delay_ratio DESC NULLS LAST, airline NULLS LAST LIMIT 10"""


def daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three daily reports, stacked: delay classes, top 5 airlines, top 10 late ratios."""
    return reports.daily_reports(tables.flight_facts(spark, tables_dir))


REPORTS_OVER = """
dist AS (
  SELECT 'delayed_status_distribution' AS report,
         CAST(row_number() OVER (ORDER BY count(*) DESC, delayed_status NULLS LAST) AS INTEGER) AS rank,
         delayed_status AS label, count(*) AS flight_count, CAST(NULL AS DOUBLE) AS delay_ratio
  FROM {src} GROUP BY delayed_status
),
top5 AS (
  SELECT 'top_5_airlines' AS report,
         CAST(row_number() OVER (ORDER BY count(*) DESC, airline NULLS LAST) AS INTEGER) AS rank,
         airline AS label, count(*) AS flight_count, CAST(NULL AS DOUBLE) AS delay_ratio
  FROM {src} GROUP BY airline
),
late AS (
  SELECT 'top_10_late_ratio_airlines' AS report,
         CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, airline NULLS LAST) AS INTEGER) AS rank,
         airline AS label, CAST(NULL AS BIGINT) AS flight_count, r AS delay_ratio
  FROM (SELECT airline, CAST(count(*) FILTER (WHERE delayed_status = 'too_late') AS DOUBLE)
               / NULLIF(count(delayed_status), 0) AS r FROM {src} GROUP BY airline)
)
SELECT * FROM dist
UNION ALL SELECT * FROM top5 WHERE rank <= 5
UNION ALL SELECT * FROM late WHERE rank <= 10"""

DAILY_REPORTS_SQL = "WITH" + REPORTS_OVER.format(src="flight_facts")


def flight_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay and delay class of every flight landed per the snapshot log."""
    return landings.arrival_delays(tables.snapshot_log(spark, tables_dir))


FLIGHT_ARRIVAL_DELAYS_SQL = f"""
WITH {FIRST_LANDING_CTE}
SELECT flight_id, airline, {iso_ts('scheduled_arrival_time')} AS scheduled_arrival_time,
       landed_at AS actual_landed_time,
       {minutes('landed_at', iso_ts('scheduled_arrival_time'))} AS delay_minutes,
       {delay_class('landed_at', iso_ts('scheduled_arrival_time'))} AS delayed_status
FROM first_landing"""


def daily_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts the daily load appends: first landing of each flight not yet stored, classified."""
    return landings.new_facts(tables.snapshot_log(spark, tables_dir), tables.flight_facts(spark, tables_dir))


NEW_FACTS_CTE = f"""{FIRST_LANDING_CTE},
new_facts AS (
  SELECT flight_id, airline, flight_status, departure_city, departure_airport, arrival_city, arrival_airport,
         {iso_ts('scheduled_departure_time')} AS scheduled_departure_time,
         {iso_ts('actual_departure_time')} AS actual_departure_time,
         {iso_ts('scheduled_arrival_time')} AS scheduled_arrival_time,
         landed_at AS actual_landed_time,
         {delay_class('landed_at', iso_ts('scheduled_arrival_time'))} AS delayed_status
  FROM first_landing
  WHERE flight_id NOT IN (SELECT flight_id FROM flight_facts WHERE flight_id IS NOT NULL)
)"""

DAILY_FACT_LOAD_SQL = f"WITH {NEW_FACTS_CTE} SELECT * FROM new_facts"


def daily_load_then_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reports over the fact table as it stands after the day's load (stored facts
    plus the newly landed flights). :func:`aerotrace.plans.pipelines.run_daily_batch` performs
    the same steps with the append and the CSV files."""
    facts = tables.flight_facts(spark, tables_dir)
    added = landings.new_facts(tables.snapshot_log(spark, tables_dir), facts)
    return reports.daily_reports(facts.select(*FACT_COLUMNS).unionByName(added))


DAILY_LOAD_THEN_REPORT_SQL = (
    f"WITH {NEW_FACTS_CTE}, enlarged AS (SELECT * FROM flight_facts UNION ALL SELECT * FROM new_facts),"
    + REPORTS_OVER.format(src="enlarged")
)


def facts_reclassified(spark: SparkSession, tables_dir: str, slight: float = 15, late: float = 30) -> DataFrame:
    """Every stored fact with its delay class recomputed from its times."""
    return landings.reclassify(tables.flight_facts(spark, tables_dir), slight, late)


FACTS_RECLASSIFIED_SQL = f"""
SELECT * EXCLUDE (delayed_status),
       {delay_class('actual_landed_time', 'scheduled_arrival_time')} AS delayed_status,
       delayed_status AS previous_status
FROM flight_facts"""


def facts_restated_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fact, moved to the log's first landing where that is earlier.
    :func:`aerotrace.plans.pipelines.restate_facts` replaces a fact table with these rows."""
    return landings.restate(tables.flight_facts(spark, tables_dir), tables.snapshot_log(spark, tables_dir))


FACTS_RESTATED_FROM_LOG_SQL = f"""
WITH f AS (SELECT flight_id, min({iso_ts('actual_landed_time')}) AS first FROM snapshot_log WHERE flight_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.*, f.first, coalesce(f.first < s.actual_landed_time, false) AS moved FROM flight_facts s LEFT JOIN f USING (flight_id))
SELECT * EXCLUDE (first, moved) REPLACE (
         CASE WHEN moved THEN first ELSE actual_landed_time END AS actual_landed_time,
         CASE WHEN moved THEN {delay_class('first', 'scheduled_arrival_time')} ELSE delayed_status END AS delayed_status),
       CASE WHEN moved THEN actual_landed_time END AS previous_landed_time
FROM j"""


def fact_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of fact rows breaking each table rule."""
    return reports.fact_integrity_counts(tables.flight_facts(spark, tables_dir))


FACT_INTEGRITY_CHECK_SQL = f"""
WITH f AS (SELECT *, count(*) OVER (PARTITION BY flight_id) AS n FROM flight_facts),
c AS (
  SELECT
    count(*) FILTER (WHERE flight_id IS NULL) AS null_flight_id,
    count(*) FILTER (WHERE flight_id IS NOT NULL AND n > 1) AS duplicate_flight_id,
    count(*) FILTER (WHERE delayed_status IS NOT NULL
                     AND delayed_status NOT IN ('on_time', 'slightly_delayed', 'too_late')) AS unknown_label,
    count(*) FILTER (WHERE delayed_status IS NULL AND scheduled_arrival_time IS NOT NULL
                     AND actual_landed_time IS NOT NULL) AS missing_label,
    count(*) FILTER (WHERE delayed_status IN ('on_time', 'slightly_delayed', 'too_late')
                     AND (scheduled_arrival_time IS NULL
                          OR {delay_class('actual_landed_time', 'scheduled_arrival_time')} <> delayed_status)) AS label_mismatch
  FROM f
)
SELECT 'null_flight_id' AS issue, null_flight_id AS row_count FROM c
UNION ALL SELECT 'duplicate_flight_id', duplicate_flight_id FROM c
UNION ALL SELECT 'unknown_label', unknown_label FROM c
UNION ALL SELECT 'missing_label', missing_label FROM c
UNION ALL SELECT 'label_mismatch', label_mismatch FROM c"""


def airline_punctuality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline and landing day: rows by delay class and the on-time share."""
    return reports.airline_punctuality_daily(tables.flight_facts(spark, tables_dir))


AIRLINE_PUNCTUALITY_DAILY_SQL = """
SELECT airline, CAST(actual_landed_time AS DATE) AS landing_date, count(*) AS flights,
       count(*) FILTER (WHERE delayed_status = 'on_time') AS on_time,
       count(*) FILTER (WHERE delayed_status = 'slightly_delayed') AS slightly_delayed,
       count(*) FILTER (WHERE delayed_status = 'too_late') AS too_late,
       count(*) FILTER (WHERE delayed_status IS NULL
                        OR delayed_status NOT IN ('on_time', 'slightly_delayed', 'too_late')) AS other,
       CAST(count(*) FILTER (WHERE delayed_status = 'on_time') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE delayed_status IN ('on_time', 'slightly_delayed', 'too_late')), 0)
         AS on_time_share
FROM flight_facts GROUP BY 1, 2"""


def airline_rolling_on_time_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing on-time share per airline."""
    return reports.airline_rolling_on_time(tables.flight_facts(spark, tables_dir), 7)


AIRLINE_ROLLING_ON_TIME_7D_SQL = """
WITH d AS (
  SELECT airline, CAST(actual_landed_time AS DATE) AS landing_date,
         count(*) FILTER (WHERE delayed_status IN ('on_time', 'slightly_delayed', 'too_late')) AS c,
         count(*) FILTER (WHERE delayed_status = 'on_time') AS o
  FROM flight_facts GROUP BY 1, 2
)
SELECT a.airline, a.landing_date, sum(b.c) AS classified_7d, sum(b.o) AS on_time_7d,
       CAST(sum(b.o) AS DOUBLE) / NULLIF(sum(b.c), 0) AS on_time_share_7d
FROM d a JOIN d b ON a.airline IS NOT DISTINCT FROM b.airline
  AND b.landing_date BETWEEN a.landing_date - INTERVAL 6 DAY AND a.landing_date
GROUP BY 1, 2"""


def airline_delay_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly airline league table by too_late share, with dense ranks."""
    return reports.airline_delay_rank_by_month(tables.flight_facts(spark, tables_dir))


AIRLINE_DELAY_RANK_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', actual_landed_time) AS DATE) AS month, airline,
         CAST(count(*) FILTER (WHERE delayed_status = 'too_late') AS DOUBLE)
           / NULLIF(count(delayed_status), 0) AS delay_ratio
  FROM flight_facts GROUP BY 1, 2
)
SELECT month, airline, delay_ratio,
       CAST(CASE WHEN delay_ratio IS NOT NULL THEN dense_rank() OVER (PARTITION BY month ORDER BY delay_ratio DESC NULLS LAST) END AS INTEGER) AS rank
FROM m"""


def cumulative_landings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings per airline per day and the running total."""
    return reports.cumulative_landings_by_day(tables.flight_facts(spark, tables_dir))


CUMULATIVE_LANDINGS_BY_DAY_SQL = """
WITH d AS (SELECT airline, CAST(actual_landed_time AS DATE) AS landing_date, count(*) AS landings
           FROM flight_facts GROUP BY 1, 2)
SELECT airline, landing_date, landings,
       sum(landings) OVER (PARTITION BY airline ORDER BY landing_date) AS cumulative_landings
FROM d"""


def route_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality per airport pair."""
    return reports.route_punctuality(tables.flight_facts(spark, tables_dir))


ROUTE_PUNCTUALITY_SQL = f"""
SELECT departure_airport, arrival_airport, count(*) AS flights,
       avg({minutes('actual_landed_time', 'scheduled_arrival_time')}) AS mean_delay_minutes,
       CAST(count(*) FILTER (WHERE delayed_status = 'too_late') AS DOUBLE)
         / NULLIF(count(delayed_status), 0) AS too_late_share
FROM flight_facts GROUP BY 1, 2"""


def airport_arrival_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay count, mean, exact median and maximum per destination airport."""
    facts = tables.flight_facts(spark, tables_dir)
    d = facts.select(
        "arrival_airport", minutes_between("actual_landed_time", "scheduled_arrival_time").alias("d")
    ).where(F.col("d").isNotNull())
    basic = d.groupBy("arrival_airport").agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        F.avg("d").alias("mean_delay_minutes"),
        F.max("d").alias("max_delay_minutes"),
    )
    med = quantiles.exact_median(d, ["arrival_airport"], "d", "median_delay_minutes")
    return quantiles.join_on_groups(basic, med, ["arrival_airport"]).select(
        "arrival_airport", "delayed_flights", "mean_delay_minutes", "median_delay_minutes", "max_delay_minutes"
    )


AIRPORT_ARRIVAL_DELAY_STATS_SQL = f"""
SELECT arrival_airport, count(*) AS delayed_flights, avg(d) AS mean_delay_minutes,
       median(d) AS median_delay_minutes, max(d) AS max_delay_minutes
FROM (SELECT arrival_airport, {minutes('actual_landed_time', 'scheduled_arrival_time')} AS d FROM flight_facts)
WHERE d IS NOT NULL GROUP BY 1"""


def delay_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of arrival delay per airline (rank error about
    ``n / accuracy``), from a mergeable quantile sketch per task."""
    facts = tables.flight_facts(spark, tables_dir)
    d = minutes_between("actual_landed_time", "scheduled_arrival_time")
    return (
        facts.select("airline", d.alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "airline",
            "flights",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def on_time_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's longest run of consecutive on_time landings in landing order."""
    return sequences.longest_runs(
        tables.flight_facts(spark, tables_dir),
        key="airline",
        order_cols=["actual_landed_time", "flight_id", "delayed_status"],
        bucket=F.to_date("actual_landed_time"),
        member=F.coalesce(F.col("delayed_status") == F.lit("on_time"), F.lit(False)),
        end_value="actual_landed_time",
        length_name="longest_streak",
        end_name="streak_end",
    )


ON_TIME_STREAKS_SQL = """
WITH o AS (
  SELECT airline, actual_landed_time, coalesce(delayed_status = 'on_time', false) AS ok,
         row_number() OVER (PARTITION BY airline ORDER BY actual_landed_time, flight_id NULLS LAST,
                            delayed_status NULLS LAST) AS pos
  FROM flight_facts
),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY airline, ok ORDER BY pos) AS grp FROM o),
runs AS (SELECT airline, count(*) AS len, max(pos) AS end_pos, arg_max(actual_landed_time, pos) AS end_ts
         FROM g WHERE ok GROUP BY airline, grp),
best AS (SELECT airline, arg_min(end_ts, end_pos) FILTER (WHERE len = mx) AS streak_end, mx AS longest_streak
         FROM (SELECT *, max(len) OVER (PARTITION BY airline) AS mx FROM runs) GROUP BY airline, mx)
SELECT a.airline, coalesce(b.longest_streak, 0) AS longest_streak, b.streak_end
FROM (SELECT DISTINCT airline FROM flight_facts) a
LEFT JOIN best b ON a.airline IS NOT DISTINCT FROM b.airline"""


def delay_histogram(spark: SparkSession, tables_dir: str, bin_minutes: int = 5) -> DataFrame:
    """Flights per five-minute bin of arrival delay, from the log's first landings."""
    delays = landings.arrival_delays(tables.snapshot_log(spark, tables_dir))
    width_us = bin_minutes * 60_000_000
    us = micros_between("actual_landed_time", "scheduled_arrival_time")
    bin_start = ((us - F.pmod(us, F.lit(width_us))) / F.lit(60_000_000)).cast("long")
    return (
        delays.select(bin_start.alias("bin_start_minutes"))
        .where(F.col("bin_start_minutes").isNotNull())
        .groupBy("bin_start_minutes")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


DELAY_HISTOGRAM_SQL = f"""
WITH {FIRST_LANDING_CTE},
d AS (SELECT epoch_us(landed_at) - epoch_us({iso_ts('scheduled_arrival_time')}) AS us FROM first_landing)
SELECT CAST(5 * floor(us / 300000000.0) AS BIGINT) AS bin_start_minutes, count(*) AS flights
FROM d WHERE us IS NOT NULL GROUP BY 1"""


def fact_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts against what the log now says: landing time and delay class."""
    log = landings.arrival_delays(tables.snapshot_log(spark, tables_dir)).select(
        "flight_id", F.col("actual_landed_time").alias("log_landed_time"), F.col("delayed_status").alias("log_status")
    )
    stored = (
        tables.flight_facts(spark, tables_dir)
        .where(F.col("flight_id").isNotNull())
        .select("flight_id", F.col("actual_landed_time").alias("stored_landed_time"), F.col("delayed_status").alias("stored_status"))
        .dropDuplicates(["flight_id"])
    )
    return stored.join(log, "flight_id").select(
        "flight_id",
        "stored_landed_time",
        "log_landed_time",
        minutes_between("log_landed_time", "stored_landed_time").alias("landing_diff_minutes"),
        "stored_status",
        "log_status",
        (~F.col("stored_status").eqNullSafe(F.col("log_status"))).alias("class_differs"),
    )


FACT_LOG_RECONCILIATION_SQL = f"""
WITH {FIRST_LANDING_CTE},
log AS (SELECT flight_id, landed_at AS log_landed_time,
               {delay_class('landed_at', iso_ts('scheduled_arrival_time'))} AS log_status FROM first_landing),
stored AS (SELECT DISTINCT ON (flight_id) flight_id, actual_landed_time AS stored_landed_time,
                  delayed_status AS stored_status
           FROM flight_facts WHERE flight_id IS NOT NULL)
SELECT s.flight_id, stored_landed_time, log_landed_time,
       {minutes('log_landed_time', 'stored_landed_time')} AS landing_diff_minutes,
       stored_status, log_status, stored_status IS DISTINCT FROM log_status AS class_differs
FROM stored s JOIN log l ON s.flight_id = l.flight_id"""


def route_delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays at each airport per hour beside departure delays from it the next hour."""
    return reports.delay_propagation(tables.flight_facts(spark, tables_dir))


ROUTE_DELAY_PROPAGATION_SQL = f"""
WITH a AS (
  SELECT arrival_airport AS airport, date_trunc('hour', actual_landed_time) AS hour_start, count(*) AS arrivals,
         avg({minutes('actual_landed_time', 'scheduled_arrival_time')}) AS mean_arrival_delay_minutes
  FROM flight_facts WHERE arrival_airport IS NOT NULL AND actual_landed_time IS NOT NULL GROUP BY 1, 2
),
d AS (
  SELECT departure_airport AS airport, date_trunc('hour', actual_departure_time) - INTERVAL 1 HOUR AS hour_start,
         count(*) AS next_hour_departures,
         avg({minutes('actual_departure_time', 'scheduled_departure_time')}) AS next_hour_mean_departure_delay_minutes
  FROM flight_facts WHERE departure_airport IS NOT NULL AND actual_departure_time IS NOT NULL GROUP BY 1, 2
)
SELECT a.airport, a.hour_start, arrivals, mean_arrival_delay_minutes, coalesce(next_hour_departures, 0) AS next_hour_departures,
       next_hour_mean_departure_delay_minutes
FROM a LEFT JOIN d ON a.airport = d.airport AND a.hour_start = d.hour_start"""
