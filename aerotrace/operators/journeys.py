"""Journeys with connections over the flight schedule: how soon each airport can be reached.

Journeys grow by one flight a round, from all origins at once. After round k the table of arrivals
holds the earliest landing of every pair of airports with at most k flights, so the round that last
lowered a landing is the fewest flights it takes. A round only goes on from arrivals that the one
before it lowered, and the search ends when none was.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.geo import haversine_km
from aerotrace.functions.times import MICROS_PER_HOUR, micros_between, ntz_literal
from aerotrace.operators.routes import attach_airports
from aerotrace.sources.storage import WorkTables


def timetable(schedule: DataFrame, airports: DataFrame, start) -> DataFrame:
    """(src, dst, leaves, lands) of the scheduled flights from ``start`` on, in microseconds after it.

    Flights need airports with coordinates and a finite speed above 0. Those that a later departure
    on the same route beats or equals are left out, as nobody would take them.
    """
    distance = haversine_km("o_lat", "o_lon", "d_lat", "d_lon")
    leaves = micros_between("scheduled_departure_time", ntz_literal(start))
    flights = (
        attach_airports(schedule.where(F.col("scheduled_departure_time") >= ntz_literal(start)), airports, "inner")
        .where((F.col("speed") > 0) & (F.col("speed") < float("inf")) & distance.isNotNull() & (F.col("origin_id") != F.col("destination_id")))
        .select(
            F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"), leaves.alias("leaves"),
            (leaves + F.round(distance / F.col("speed") * float(MICROS_PER_HOUR)).cast("long")).alias("lands"),
        )
        .groupBy("src", "dst", "leaves").agg(F.min("lands").alias("lands"))
    )
    later = Window.partitionBy("src", "dst").orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    return flights.withColumn("beaten_by", F.min("lands").over(later)).where("beaten_by IS NULL OR lands < beaten_by").drop("beaten_by")


def _next_landings(waiting: DataFrame, flights: DataFrame, routes: DataFrame) -> DataFrame:
    """(src, at, dst, lands): for travellers at ``src`` from the instant ``at`` on, the earliest
    landing of a direct flight to each destination. Flights and travellers of a route are taken in
    one order, latest first, and each traveller gets the earliest landing met so far."""
    travellers = waiting.join(routes, "src").select("src", "dst", "at", F.lit(None).cast("long").alias("landing"), F.lit(True).alias("waits"))
    departures = flights.select("src", "dst", F.col("leaves").alias("at"), F.col("lands").alias("landing"), F.lit(False).alias("waits"))
    # a range frame, so that a flight leaving at the very instant of the arrival counts
    from_then_on = Window.partitionBy("src", "dst").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = travellers.unionByName(departures).withColumn("lands", F.min("landing").over(from_then_on))
    return met.where(F.col("waits") & F.col("lands").isNotNull()).select("src", "at", "dst", "lands")


def earliest_arrivals(schedule: DataFrame, airports: DataFrame, start) -> DataFrame:
    """(origin_id, destination_id, hours, legs) for every ordered pair of airports that a chain of
    scheduled flights joins: hours from ``start`` to the earliest possible landing, and the fewest
    flights among the journeys that land then. Each flight leaves at or after the landing before it.

    Only different arrival instants at an airport are looked up, not each origin's own, and the
    table of arrivals has at most one row for each pair of airports.
    """
    tables = WorkTables(schedule.sparkSession, "journeys")
    flights = tables.write(timetable(schedule, airports, start))
    routes = tables.write(flights.select("src", "dst").distinct())
    here = flights.select(F.col("src").alias("origin")).distinct()
    best = tables.write(here.select("origin", F.col("origin").alias("airport"), F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("legs")).alias("arrival")))
    for legs in count(1):
        lowered = best.where(F.col("arrival.legs") == legs - 1).select("origin", F.col("airport").alias("src"), F.col("arrival.at").alias("at"))
        if lowered.isEmpty():
            break
        landings = lowered.join(_next_landings(lowered.select("src", "at").distinct(), flights, routes), ["src", "at"])
        offers = landings.select("origin", F.col("dst").alias("airport"), F.struct(F.col("lands").alias("at"), F.lit(legs).alias("legs")).alias("arrival"))
        # of equal landings the one with fewer flights is the smaller struct
        older, best = best, tables.write(best.unionByName(offers).groupBy("origin", "airport").agg(F.min("arrival").alias("arrival")))
        tables.drop(older)
    return best.where(F.col("origin") != F.col("airport")).select(
        F.col("origin").alias("origin_id"), F.col("airport").alias("destination_id"),
        (F.col("arrival.at") / F.lit(float(MICROS_PER_HOUR))).alias("hours"), F.col("arrival.legs").alias("legs"),
    )
