"""Route, planning and tracking jobs against their reference SQL, and geometry cases."""

import math
import os

import pytest

from aerotrace.plans import routes as jobs
from tests.compare import assert_rows_by_key, assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, register_views

CASES = [
    (jobs.route_plans, jobs.ROUTE_PLANS_SQL),
    (jobs.airport_pair_distances, jobs.AIRPORT_PAIR_DISTANCES_SQL),
    (jobs.schedule_validation, jobs.SCHEDULE_VALIDATION_SQL),
    (jobs.airport_dimension_check, jobs.AIRPORT_DIMENSION_CHECK_SQL),
    (jobs.flights_by_distance_band, jobs.FLIGHTS_BY_DISTANCE_BAND_SQL),
    (jobs.top_routes_by_traffic, jobs.TOP_ROUTES_BY_TRAFFIC_SQL),
    (jobs.airline_market_share_by_route, jobs.AIRLINE_MARKET_SHARE_BY_ROUTE_SQL),
    (jobs.departure_delay_by_origin, jobs.DEPARTURE_DELAY_BY_ORIGIN_SQL),
    (jobs.flight_position_estimates, jobs.FLIGHT_POSITION_ESTIMATES_SQL),
    (jobs.airborne_counts_at_polls, jobs.AIRBORNE_COUNTS_AT_POLLS_SQL),
    (jobs.hub_traffic_hourly, jobs.HUB_TRAFFIC_HOURLY_SQL),
    (jobs.peak_concurrent_flights_per_airline, jobs.PEAK_CONCURRENT_FLIGHTS_PER_AIRLINE_SQL),
    (jobs.close_approach_pairs, jobs.CLOSE_APPROACH_PAIRS_SQL),
    (jobs.log_plan_reconciliation, jobs.LOG_PLAN_RECONCILIATION_SQL),
    (jobs.flight_snapshots, jobs.FLIGHT_SNAPSHOTS_SQL),
    (jobs.hub_turnaround_times, jobs.HUB_TURNAROUND_TIMES_SQL),
    (jobs.aircraft_rotation_conflicts, jobs.AIRCRAFT_ROTATION_CONFLICTS_SQL),
    (jobs.knock_on_delays, jobs.KNOCK_ON_DELAYS_SQL),
]


ODD_TIE_COLUMNS = {"log_plan_reconciliation": ["flight_id", "observed_at"]}

KEYED_WITH_ROUNDING = {
    "flight_position_estimates": (2, 1e-9),
    "close_approach_pairs": (3, 1e-6),
    "log_plan_reconciliation": (2, 1e-6),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    register_views(duck, path)
    df = job(spark, path)
    cols = df.columns
    if folder == "odd" and job.__name__ in ODD_TIE_COLUMNS:
        # Differing copies at one instant make "any one row" ambiguous; compare the fixed columns.
        cols = ODD_TIE_COLUMNS[job.__name__]
        assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols))
        return
    if job.__name__ in KEYED_WITH_ROUNDING:
        # Matched on keys; floating results compared within a small absolute tolerance.
        nkeys, tol = KEYED_WITH_ROUNDING[job.__name__]
        assert_rows_by_key(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), nkeys, tol)
        return
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), digits=5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_variants_match_python_casefold(spark, duck, folder):
    path = os.path.join(data_root(), folder)
    register_views(duck, path)
    counts = dict(duck.execute("SELECT airline, count(*) FROM flight_schedule GROUP BY 1").fetchall())
    groups = {}
    for name in counts:
        groups.setdefault(name.strip().casefold(), set()).add(name)
    expected = [(k, v, counts[v]) for k, vs in groups.items() if len(vs) >= 2 for v in vs]
    got = jobs.airline_name_variants(spark, path)
    assert expected
    assert_same_rows(rows_of_spark(got, ["name_key", "variant", "flights"]), expected)


def test_geometry_cases(spark):
    from aerotrace.functions.geo import haversine_km, initial_bearing_deg

    cases = [((0, 0), (0, 1), 111.194927, 90), ((0, 0), (1, 0), 111.194927, 0), ((0, 0), (-1, 0), 111.194927, 180),
             ((0, 0), (0, -90), 10007.543398, 270), ((0, 0), (0, 0), 0.0, 0), ((0, 170), (0, -170), 2223.898533, 90)]
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1])) for a, b, _, _ in cases], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d").alias("km"), initial_bearing_deg("a", "b", "c", "d").alias("deg")).collect()
    for r, (_, _, km, deg) in zip(got, cases):
        assert math.isclose(r.km, km, abs_tol=1e-5)
        assert math.isclose(r.deg % 360, deg, abs_tol=1e-9) or math.isclose(r.deg, 360.0, abs_tol=1e-9)
