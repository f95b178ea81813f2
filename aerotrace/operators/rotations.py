"""What an aircraft does from flight to flight, by the schedule.

A flight ties its aircraft up for its whole length, so an aircraft has few flights a day, and one
task can take all of them in order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotrace.functions.times import minutes_between
from aerotrace.operators.quantiles import exact_median


def with_aircraft(plans: DataFrame, flight_aircraft: DataFrame) -> DataFrame:
    """Flight plans with their ``aircraft_id``; those without a known aircraft are left out."""
    return plans.join(flight_aircraft.where(F.col("aircraft_id").isNotNull()).select("flight_id", "aircraft_id"), "flight_id")


def next_departures(flights: DataFrame) -> DataFrame:
    """Every flight (``aircraft_id``, ``flight_id``, ``start``, ``landing``, ``origin_id``,
    ``destination_id``) whose aircraft leaves again, at any time from its landing on: ``next`` holds
    start, flight_id and origin_id of the earliest such departure, the smaller flight_id of ties.

    Departures and landings of an aircraft are taken in one order, latest first, and each landing
    looks up the last departure met. A flight of no length leaves as it lands and isn't its own
    next one, so every departure also carries the one after it.
    """
    by_start = Window.partitionBy("aircraft_id").orderBy("start", "flight_id")
    leaving = F.struct("start", "flight_id", "origin_id")
    departures = flights.withColumn("own", leaving).withColumn("after", F.lead("own").over(by_start))
    events = departures.select("aircraft_id", F.col("start").alias("at"), F.lit(1).alias("leaves"), "flight_id", F.struct("own", "after").alias("departure"), "destination_id", "landing")
    landings = flights.select("aircraft_id", F.col("landing").alias("at"), F.lit(0).alias("leaves"), "flight_id", "destination_id", "landing")
    latest_first = Window.partitionBy("aircraft_id").orderBy(F.desc("at"), F.desc("leaves"), F.desc("flight_id"))
    met = F.last("departure", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.unionByName(landings, allowMissingColumns=True).withColumn("met", met).where(F.col("leaves") == 0)
    next_ = F.when(F.col("met.own.flight_id") == F.col("flight_id"), F.col("met.after")).otherwise(F.col("met.own"))
    return found.select("aircraft_id", "flight_id", "destination_id", "landing", next_.alias("next")).where(F.col("next").isNotNull())


def turnaround_times(flights: DataFrame) -> DataFrame:
    """Per airport, how long aircraft stand between a landing and their next departure from there.
    Landings whose aircraft next leaves from elsewhere count nowhere."""
    stands = next_departures(flights).where(F.col("next.origin_id") == F.col("destination_id")).select(
        F.col("destination_id").alias("airport_id"), minutes_between("next.start", "landing").alias("minutes")
    )
    stats = stands.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("turnarounds"), F.avg("minutes").alias("mean_minutes"), F.min("minutes").alias("min_minutes")
    )
    return stats.join(exact_median(stands, ["airport_id"], "minutes", "median_minutes"), "airport_id").select(
        "airport_id", "turnarounds", "mean_minutes", "median_minutes", "min_minutes"
    )


def rotation_conflicts(flights: DataFrame) -> DataFrame:
    """Flights whose aircraft can't fly the next one as planned: it starts before this one lands
    (``overlap``), or from another airport (``wrong_airport``)."""
    following = F.lead(F.struct("start", "flight_id", "origin_id")).over(Window.partitionBy("aircraft_id").orderBy("start", "flight_id"))
    pairs = flights.withColumn("next", following).where(F.col("next").isNotNull())
    issues = F.array_compact(
        F.array(
            F.when(F.col("next.start") < F.col("landing"), F.lit("overlap")),
            F.when(F.col("next.origin_id") != F.col("destination_id"), F.lit("wrong_airport")),
        )
    )
    return pairs.select(
        "flight_id", F.explode(issues).alias("issue"), F.col("next.flight_id").alias("next_flight_id"), "aircraft_id",
        minutes_between("next.start", "landing").alias("gap_minutes"),
    )


def knock_on_delays(flights: DataFrame) -> DataFrame:
    """Flights that left late because their aircraft came in late, each with the flight where the
    chain of such delays began.

    A flight's inbound is the one its aircraft flew right before, by start and then flight_id. The
    flight is knocked on when the inbound brought the aircraft to its origin after its scheduled
    departure, but no later than its start. Chains are runs of knocked-on flights in that order, so
    their root is the last flight before them that wasn't knocked on.
    """
    in_order = Window.partitionBy("aircraft_id").orderBy("start", "flight_id")
    inbound = F.lag(F.struct("flight_id", "destination_id", "landing")).over(in_order)
    came_late = (
        (F.col("inbound.destination_id") == F.col("origin_id"))
        & (F.col("inbound.landing") > F.col("scheduled_departure_time"))
        & (F.col("inbound.landing") <= F.col("start"))
    )
    numbered = flights.withColumns({"inbound": inbound, "leg": F.row_number().over(in_order)}).withColumn("late", F.coalesce(came_late, F.lit(False)))
    roots = F.last(F.when(~F.col("late"), F.struct("flight_id", "leg")), ignorenulls=True)
    chained = numbered.withColumn("root", roots.over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return chained.where("late").select(
        "flight_id", "aircraft_id", F.col("inbound.flight_id").alias("inbound_flight_id"),
        minutes_between("inbound.landing", "scheduled_departure_time").alias("waited_minutes"),
        F.col("root.flight_id").alias("root_flight_id"), (F.col("leg") - F.col("root.leg")).alias("chain_length"),
    )
