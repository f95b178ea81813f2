"""Snapshot-log jobs against their reference SQL, plus checks of the approximate jobs."""

import os

import pytest

from aerotrace.operators import snapshots
from aerotrace.plans import snapshots as jobs
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, register_views

CASES = [
    (jobs.latest_state_as_of, jobs.LATEST_STATE_AS_OF_SQL, ["flight_id", "observed_at"]),
    (jobs.flight_timeline, jobs.FLIGHT_TIMELINE_SQL, None),
    (jobs.landing_stamp_drift, jobs.LANDING_STAMP_DRIFT_SQL, None),
    (jobs.stale_flights, jobs.STALE_FLIGHTS_SQL, None),
    (jobs.status_regressions, jobs.STATUS_REGRESSIONS_SQL, None),
    (jobs.flight_track_gaps, jobs.FLIGHT_TRACK_GAPS_SQL, None),
    (jobs.track_speed_anomalies, jobs.TRACK_SPEED_ANOMALIES_SQL, None),
    (jobs.poll_fleet_summary, jobs.POLL_FLEET_SUMMARY_SQL, ["observed_at", "flights"]),
    (jobs.position_at_instants_from_log, jobs.POSITION_AT_INSTANTS_FROM_LOG_SQL, ["poll_id", "flight_id", "observed_at"]),
    (jobs.feed_poll_coverage, jobs.FEED_POLL_COVERAGE_SQL, None),
    (jobs.snapshot_log_compact, jobs.SNAPSHOT_LOG_COMPACT_SQL, None),
    (jobs.flight_trails, jobs.FLIGHT_TRAILS_SQL, None),
    (jobs.traffic_density_grid, jobs.TRAFFIC_DENSITY_GRID_SQL, None),
    (jobs.log_keys_restored, jobs.LOG_KEYS_RESTORED_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,odd_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, sql, odd_cols):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    register_views(duck, path)
    df = job(spark, path)
    cols = df.columns
    if folder == "odd" and odd_cols:
        # Copies that differ make "any one row" legitimately ambiguous; compare the fixed columns.
        cols = odd_cols
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols))


def test_distinct_counts_are_close(spark, duck):
    path = os.path.join(data_root(), "sf0.01")
    register_views(duck, path)
    got = {r.observed_date: r.flights for r in jobs.distinct_flights_per_day_approx(spark, path).collect()}
    exact = dict(duck.execute(
        "SELECT CAST(observed_at AS DATE), count(DISTINCT flight_id) FROM snapshot_log "
        "WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n
    got_r = {r.airline: r.routes for r in jobs.distinct_routes_per_airline_approx(spark, path).collect()}
    exact_r = dict(duck.execute(
        "SELECT airline, count(DISTINCT (departure_airport, arrival_airport)) FROM snapshot_log "
        "WHERE airline IS NOT NULL AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL GROUP BY 1").fetchall())
    assert set(got_r) == set(exact_r)
    for a, n in exact_r.items():
        assert got_r[a] == n if n < 100 else abs(got_r[a] - n) <= 0.05 * n


def test_heavy_hitters_find_the_hot_flight(spark, duck):
    path = os.path.join(data_root(), "sf0.01")
    register_views(duck, path)
    got = {r.flight_id: r.estimated_rows for r in jobs.hot_flight_heavy_hitters_approx(spark, path).collect()}
    n = duck.execute("SELECT count(*) FROM snapshot_log WHERE flight_id IS NOT NULL").fetchone()[0]
    counts = dict(duck.execute("SELECT flight_id, count(*) FROM snapshot_log WHERE flight_id IS NOT NULL GROUP BY 1").fetchall())
    must = {f for f, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(counts[f] >= 0.009 * n and abs(got[f] - counts[f]) <= 0.001 * n for f in got)
    assert 1 in got


def test_markers(spark):
    path = os.path.join(data_root(), "sf0.01")
    rows = jobs.live_map_markers(spark, path).collect()
    assert len({r.flight_id for r in rows}) == len(rows)
    r = next(r for r in rows if r.flight_id == 1)
    assert "km/h" in r.label and " m" in r.label and "<" not in r.label


def test_rows_of_a_large_flight_are_compacted_where_they_are(spark):
    """Made-up log: flight 1 repeats its landing 40 times, flight 2 three times, and some rows lack a stamp, a time or an id."""
    rows = [(1, f"2025-03-01T10:{m:02d}:00", f"2025-03-01 10:{m:02d}:00") for m in range(40)]
    rows += [(2, f"2025-03-01T11:0{m}:00", f"2025-03-01 11:0{m}:00") for m in range(3)]
    rows += [(1, None, "2025-03-01 09:00:00"), (1, "2025-03-01T12:00:00", None), (None, "2025-03-01T12:00:00", "2025-03-01 12:00:00"), (3, "junk", None)]
    log = spark.createDataFrame(rows, "flight_id long, actual_landed_time string, at string").selectExpr(
        "flight_id", "actual_landed_time", "CAST(at AS TIMESTAMP_NTZ) AS observed_at"
    )
    expected = sorted([rows[0], rows[39], rows[40], rows[42], rows[43], rows[45], rows[46]], key=str)
    for many in (1, 10, 100_000):
        compacted = snapshots.compact_landed(log, many)
        found = [(r[0], r[1], r[2] and str(r[2])) for r in compacted.collect()]
        assert sorted(found, key=str) == expected
    assert "Join LeftOuter" in compacted._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("minutes", [30.0, 2000.0])
def test_state_at_an_instant_ends_with_the_next_sighting_also_past_midnight(spark, minutes):
    """Made-up sightings of two flights around midnight, one reported twice at an instant, with polls before, at and after them."""
    rows = [(1, "01 23:50", "a"), (1, "02 00:00", "b"), (1, "02 00:10", "c"), (1, "02 00:10", "c"), (2, "01 23:40", "d"), (2, "04 12:00", "e")]
    polls = ["01 23:39", "01 23:59", "02 00:00", "02 00:09", "02 00:10", "02 00:39", "02 00:40", "03 08:59", "03 09:30", "04 12:00"]
    log = spark.createDataFrame(rows, "flight_id long, at string, flight_status string").selectExpr(
        "flight_id", "CAST('2025-03-' || at || ':00' AS TIMESTAMP_NTZ) AS observed_at", "flight_status"
    )
    instants = spark.createDataFrame(list(enumerate(polls)), "poll_id long, at string").selectExpr(
        "poll_id", "CAST('2025-03-' || at || ':00' AS TIMESTAMP_NTZ) AS observed_at"
    )
    time = lambda text: int(text[:2]) * 1440 + int(text[3:5]) * 60 + int(text[6:])
    expected = set()
    for i, poll in enumerate(polls):
        for flight in (1, 2):
            seen = [(time(at), state) for f, at, state in rows if f == flight and time(poll) - minutes < time(at) <= time(poll)]
            expected |= {(i, flight, max(seen)[1])} if seen else set()
    found = snapshots.states_at_instants(log, instants, minutes, ["flight_status"]).collect()
    assert len(found) == len(expected) and {(r.poll_id, r.flight_id, r.flight_status) for r in found} == expected
