"""Earliest arrivals against a plain search, flight by flight, and made-up timetables."""

import datetime
import os

import pytest

from aerotrace.operators import journeys
from aerotrace.plans import network as jobs
from tests.conftest import data_root

HOUR = 3_600_000_000


def _searched(flights):
    """{(origin, destination): (landing, fewest flights)} by trying every flight in every round."""
    found = {}
    for origin in {f.src for f in flights}:
        best = {origin: (0, 0)}
        for legs in range(1, len(flights) + 1):
            offers = {}
            for f in flights:
                if f.src in best and f.leaves >= best[f.src][0] and f.lands < min(best.get(f.dst, (1 << 62,))[0], offers.get(f.dst, 1 << 62)):
                    offers[f.dst] = f.lands
            if not offers:
                break
            best |= {airport: (lands, legs) for airport, lands in offers.items()}
        found |= {(origin, airport): arrival for airport, arrival in best.items() if airport != origin}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_arrivals_equal_a_plain_search(spark, folder):
    path = os.path.join(data_root(), folder)
    schedule, airports = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("flight_schedule", "airports"))
    flights = journeys.timetable(schedule, airports, jobs.JOURNEY_START).collect()
    got = {(r.origin_id, r.destination_id): (round(r.hours * HOUR), r.legs) for r in jobs.earliest_arrivals(spark, path).collect()}
    assert got == _searched(flights) and got


def test_connections_at_the_minute_and_fewest_flights(spark):
    """A timetable made up for the test, on the equator: one degree is 111.19 km."""
    start = datetime.datetime(2025, 3, 15)
    airports = spark.createDataFrame(
        [(i, f"c{i}", f"a{i}", 0.0, lon) for i, lon in enumerate([0.0, 10.0, 20.0, 20.0, None])], "airport_id int, city string, airport string, lat double, lon double"
    )
    km = 1111.9492664455872
    at = lambda hours: start + datetime.timedelta(hours=hours)
    rows = [
        (0, 1, km, at(1)), (1, 2, km, at(2)),  # caught at the very instant of landing
        (0, 2, 2 * km, at(1)),  # lands with the connection, but in one flight
        (2, 3, km, at(3)),  # no distance: lands as it leaves
        (1, 0, km, at(-1)), (3, 0, float("nan"), at(5)), (3, 0, float("inf"), at(5)), (3, 0, 0.0, at(5)), (3, 0, None, at(5)), (3, 4, km, at(5)),
        (2, 2, km, at(4)), (None, 1, km, at(4)), (3, 1, km, at(2.5)),
    ]
    schedule = spark.createDataFrame(rows, "origin_id int, destination_id int, speed double, scheduled_departure_time timestamp_ntz")
    got = {(r.origin_id, r.destination_id): (round(r.hours, 6), r.legs) for r in journeys.earliest_arrivals(schedule, airports, start).collect()}
    assert got == {(0, 1): (2.0, 1), (0, 2): (2.0, 1), (0, 3): (3.0, 2), (1, 2): (3.0, 1), (1, 3): (3.0, 2), (2, 3): (3.0, 1), (3, 1): (3.5, 1)}
    assert journeys.earliest_arrivals(schedule.limit(0), airports, start).count() == 0
