"""Fact-table and landing jobs against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from aerotrace.plans import facts
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, register_views

CASES = [
    (facts.delay_status_distribution, facts.DELAY_STATUS_DISTRIBUTION_SQL, True),
    (facts.top_airlines, facts.TOP_AIRLINES_SQL, True),
    (facts.top_late_ratio_airlines, facts.TOP_LATE_RATIO_AIRLINES_SQL, True),
    (facts.daily_reports, facts.DAILY_REPORTS_SQL, False),
    (facts.flight_arrival_delays, facts.FLIGHT_ARRIVAL_DELAYS_SQL, False),
    (facts.daily_fact_load, facts.DAILY_FACT_LOAD_SQL, False),
    (facts.daily_load_then_report, facts.DAILY_LOAD_THEN_REPORT_SQL, False),
    (facts.facts_reclassified, facts.FACTS_RECLASSIFIED_SQL, False),
    (facts.facts_restated_from_log, facts.FACTS_RESTATED_FROM_LOG_SQL, False),
    (facts.fact_integrity_check, facts.FACT_INTEGRITY_CHECK_SQL, False),
    (facts.airline_punctuality_daily, facts.AIRLINE_PUNCTUALITY_DAILY_SQL, False),
    (facts.airline_rolling_on_time_7d, facts.AIRLINE_ROLLING_ON_TIME_7D_SQL, False),
    (facts.airline_delay_rank_by_month, facts.AIRLINE_DELAY_RANK_BY_MONTH_SQL, False),
    (facts.cumulative_landings_by_day, facts.CUMULATIVE_LANDINGS_BY_DAY_SQL, False),
    (facts.route_punctuality, facts.ROUTE_PUNCTUALITY_SQL, False),
    (facts.airport_arrival_delay_stats, facts.AIRPORT_ARRIVAL_DELAY_STATS_SQL, False),
    (facts.on_time_streaks, facts.ON_TIME_STREAKS_SQL, False),
    (facts.delay_histogram, facts.DELAY_HISTOGRAM_SQL, False),
    (facts.fact_log_reconciliation, facts.FACT_LOG_RECONCILIATION_SQL, False),
    (facts.route_delay_propagation, facts.ROUTE_DELAY_PROPAGATION_SQL, False),
]

FOLDERS = ["sf0.01", "odd"]

# On the odd tables some first-landing ties are between rows that differ in columns that the tie
# rule of these jobs doesn't name; either row is a right answer there.
ODD_TIE_COLUMNS = {
    "fact_log_reconciliation": ["flight_id", "log_landed_time"],
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql, ordered):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    register_views(duck, path)
    df = job(spark, path)
    cols = df.columns
    if folder == "odd" and job.__name__ in ODD_TIE_COLUMNS:
        cols = ODD_TIE_COLUMNS[job.__name__]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), ordered=ordered)
