"""Route planning from the schedule and the airport dimension.

Airports join by id, never by city (city is not a key). The airport table is a dimension;
it is broadcast only after a bounded count confirms it is small, otherwise the planner's
shuffle join is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.functions.geo import haversine_km, initial_bearing_deg
from aerotrace.functions.times import MICROS_PER_HOUR, add_micros

MAX_BROADCAST_AIRPORTS = 200_000
MAX_BROADCAST_INSTANTS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_AIRPORTS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows (counted with a limit, so the
    check reads at most ``max_rows + 1`` rows); ``df`` unchanged otherwise."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _side(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(
        F.col("airport_id").alias(f"{prefix}_airport_id"),
        F.col("city").alias(f"{prefix}_city"),
        F.col("airport").alias(f"{prefix}_airport"),
        F.col("lat").alias(f"{prefix}_lat"),
        F.col("lon").alias(f"{prefix}_lon"),
    )


def attach_airports(schedule: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    """Schedule rows with origin (``o_*``) and destination (``d_*``) airport columns."""
    dim = bounded_broadcast(airports.select("airport_id", "city", "airport", "lat", "lon"))
    o = _side(dim, "o")
    d = _side(dim, "d")
    return schedule.join(o, schedule["origin_id"] == o["o_airport_id"], how).join(
        d, schedule["destination_id"] == d["d_airport_id"], how
    )


def route_plans(schedule: DataFrame, airports: DataFrame) -> DataFrame:
    """Every scheduled flight with both airports, route length, initial bearing, duration,
    scheduled arrival (to the microsecond) and actual departure."""
    r = attach_airports(schedule, airports)
    dist = haversine_km("o_lat", "o_lon", "d_lat", "d_lon")
    speed_ok = F.col("speed") > F.lit(0)
    duration = F.when(speed_ok, dist / F.col("speed"))
    return r.select(
        "flight_id",
        "airline",
        "origin_id",
        "destination_id",
        F.col("o_city").alias("departure_city"),
        F.col("o_airport").alias("departure_airport"),
        F.col("d_city").alias("arrival_city"),
        F.col("d_airport").alias("arrival_airport"),
        F.col("o_lat").alias("lat"),
        F.col("o_lon").alias("lon"),
        F.col("d_lat").alias("dest_lat"),
        F.col("d_lon").alias("dest_lon"),
        dist.alias("distance_km"),
        initial_bearing_deg("o_lat", "o_lon", "d_lat", "d_lon").alias("direction"),
        duration.alias("duration_hours"),
        "scheduled_departure_time",
        add_micros("scheduled_departure_time", F.round(duration * F.lit(float(MICROS_PER_HOUR)))).alias(
            "scheduled_arrival_time"
        ),
        (F.col("scheduled_departure_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("departure_delay_minutes"))).alias(
            "actual_departure_time"
        ),
    )


def plannable_flights(schedule: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights that can be flown: both airports known with coordinates, speed > 0, a delay.

    Columns: flight_id, airline, origin_id, destination_id, o_lat, o_lon, d_lat, d_lon, speed,
    distance_km (D), start (departure + delay), airport cities and names (o_/d_city, o_/d_airport),
    scheduled_departure_time, landing (start + D / speed hours, to the microsecond).
    """
    r = attach_airports(schedule, airports, "inner").where(
        F.col("o_lat").isNotNull() & F.col("o_lon").isNotNull() & F.col("d_lat").isNotNull() & F.col("d_lon").isNotNull()
        & (F.col("speed") > F.lit(0)) & F.col("departure_delay_minutes").isNotNull()
    )
    dist = haversine_km("o_lat", "o_lon", "d_lat", "d_lon")
    start = F.col("scheduled_departure_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("departure_delay_minutes"))
    return r.select(
        "flight_id", "airline", "origin_id", "destination_id", "o_lat", "o_lon", "d_lat", "d_lon", "speed",
        dist.alias("distance_km"), start.alias("start"),
        "o_city", "o_airport", "d_city", "d_airport", "scheduled_departure_time",
    ).withColumn(
        "landing", add_micros("start", F.round(F.col("distance_km") / F.col("speed") * F.lit(float(MICROS_PER_HOUR))))
    )


def airport_pairs(airports: DataFrame) -> DataFrame:
    """Distance and initial bearing for every ordered pair of different airports with
    coordinates. The output is quadratic in the dimension by definition; the dimension is
    broadcast after a size check and paired by a nested-loop join on ``id <> id``."""
    located = airports.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("airport_id", "lat", "lon")
    a = located.select(F.col("airport_id").alias("origin_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = bounded_broadcast(
        located.select(F.col("airport_id").alias("destination_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    )
    pairs = a.join(b, F.col("origin_id") != F.col("destination_id"))
    dist = haversine_km("lat1", "lon1", "lat2", "lon2")
    return pairs.select(
        "origin_id",
        "destination_id",
        dist.alias("distance_km"),
        F.when(dist == F.lit(0.0), F.lit(0.0)).otherwise(initial_bearing_deg("lat1", "lon1", "lat2", "lon2")).alias(
            "bearing_deg"
        ),
    )


SCHEDULE_ISSUES = [
    "unknown_origin",
    "missing_destination",
    "unknown_destination",
    "no_coordinates",
    "zero_length",
    "bad_speed",
    "missing_delay",
    "negative_delay",
]


def schedule_issues(schedule: DataFrame, airports: DataFrame, min_speed=800.0, max_speed=920.0) -> DataFrame:
    """One row per (flight_id, broken rule) of schedule rows that cannot be planned."""
    r = attach_airports(schedule, airports)
    o_found = F.col("o_airport_id").isNotNull()
    d_found = F.col("d_airport_id").isNotNull()
    o_coords = F.col("o_lat").isNotNull() & F.col("o_lon").isNotNull()
    d_coords = F.col("d_lat").isNotNull() & F.col("d_lon").isNotNull()
    checks = {
        "unknown_origin": ~o_found,
        "missing_destination": F.col("destination_id").isNull(),
        "unknown_destination": F.col("destination_id").isNotNull() & ~d_found,
        "no_coordinates": (o_found & ~o_coords) | (d_found & ~d_coords),
        "zero_length": o_found & d_found & o_coords & d_coords
        & (haversine_km("o_lat", "o_lon", "d_lat", "d_lon") == F.lit(0.0)),
        "bad_speed": F.col("speed").isNull() | (F.col("speed") < F.lit(min_speed)) | (F.col("speed") > F.lit(max_speed)),
        "missing_delay": F.col("departure_delay_minutes").isNull(),
        "negative_delay": F.col("departure_delay_minutes") < F.lit(0),
    }
    flagged = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    return r.select("flight_id", F.explode(F.array_compact(flagged)).alias("issue"))


_WS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_ws(c):
    """Remove leading and trailing white space, Unicode spaces included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _WS, "")


def airport_issues(airports: DataFrame) -> DataFrame:
    """One row per (airport_id, issue) for rows that would corrupt joins or geometry."""
    a = airports.select(
        "airport_id", "city", "airport", "lat", "lon",
        trim_ws("city").alias("_city"), trim_ws("airport").alias("_airport"),
    )
    twins = (
        a.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("_airport", "_city", "lat", "lon")
        .agg(F.count_distinct("airport_id").alias("_ids"))
        .where(F.col("_ids") > 1)
        .select("_airport", "_city", "lat", "lon", F.lit(True).alias("_twin"))
    )
    flagged = a.join(twins, ["_airport", "_city", "lat", "lon"], "left")
    checks = {
        "missing_coordinates": F.col("lat").isNull() | F.col("lon").isNull(),
        "out_of_range": (F.col("lat") < -90) | (F.col("lat") > 90) | (F.col("lon") < -180) | (F.col("lon") > 180),
        "duplicate_entry": F.col("_twin"),
        "untrimmed_text": (F.col("city") != F.col("_city")) | (F.col("airport") != F.col("_airport")),
    }
    issues = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    return flagged.select("airport_id", F.explode(F.array_compact(issues)).alias("issue"))
