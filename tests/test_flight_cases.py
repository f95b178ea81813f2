"""Trails, traffic density and aircraft rotations on rows made up for the test."""

import datetime
import random

from pyspark.sql import functions as F

from aerotrace.operators import rotations, snapshots

START = datetime.datetime(2025, 3, 1, 23, 50)
LOG = "flight_id long, observed_at timestamp_ntz, flight_status string, current_altitude_m double, current_location struct<latitude:double,longitude:double>"


def at(minutes):
    return START + datetime.timedelta(minutes=minutes)


def test_trails_keep_every_move_and_no_repeat(spark):
    rows = [(1, at(i), "active", 1.0, (float(i // 3), 0.0)) for i in range(12)]  # over midnight, each position three times
    rows += [(1, at(11 + i), "landed", 0.0, (3.0, 0.0)) for i in range(5000)]
    rows += [(1, at(4), "active", 1.0, (9.0, 0.0)), (1, datetime.datetime(1970, 1, 1), "active", 1.0, (50.0, 5.0)), (2, at(0), "active", 1.0, None)]
    rows += [(2, at(1), "active", 1.0, (None, 1.0)), (None, at(1), "active", 1.0, (1.0, 1.0)), (3, at(2), "active", 1.0, (1.0, 1.0))]
    found = {r.flight_id: r for r in snapshots.flight_trails(spark.createDataFrame(rows + rows[:20], LOG)).collect()}
    assert set(found) == {1, 3} and (found[3].points, found[3].length_km) == (1, 0.0)
    assert [(p.observed_at, p.latitude) for p in found[1].path] == [(at(0), 0.0), (at(3), 1.0), (at(6), 2.0), (at(9), 3.0)]
    assert found[1].points == 4 and abs(found[1].length_km - 3 * 111.1949) < 0.001


def test_density_of_border_cells(spark):
    places = [(-0.5, -0.5), (0.0, 0.0), (90.0, 180.0), (89.5, -180.0), (-90.0, 179.9), (90.5, 0.0), (0.5, 180.5), (None, 1.0)]
    rows = [(i, at(0), "active", 100.0, p) for i, p in enumerate(places)]
    rows += [(1, at(1), "active", 100.0, (0.9, 0.9)), (8, at(1), "active", 0.0, (0.0, 0.0)), (9, at(1), "landed", 9.0, (0.0, 0.0)), (-5, at(2), "active", 1.0, (0.1, 0.1))]
    found = {(r.cell_lat, r.cell_lon): r.flights for r in snapshots.traffic_density(spark.createDataFrame(rows, LOG)).collect()}
    assert found == {(-1, -1): 1, (0, 0): 2, (89, -180): 2, (-90, 179): 1}


def test_next_departures_equal_a_full_search(spark):
    """Few different instants, so that starts and landings tie, and flights of no length."""
    r = random.Random(8)
    flights = []
    for i in range(400):
        start = r.randint(0, 40)
        flights.append((r.randint(1, 12), i, at(start), at(start + r.choice([0, 0, 3, 10])), r.randint(1, 3), r.randint(1, 3)))
    made = spark.createDataFrame(flights, "aircraft_id long, flight_id long, start timestamp_ntz, landing timestamp_ntz, origin_id int, destination_id int")
    expected = {}
    for craft, i, _, landing, _, _ in flights:
        later = [(s, j) for c, j, s, _, _, _ in flights if c == craft and j != i and s >= landing]
        if later:
            expected[i] = min(later)[1]
    found = rotations.next_departures(made.repartition(5)).select("flight_id", F.col("next.flight_id")).collect()
    assert dict(map(tuple, found)) == expected and len(found) == len(expected)
