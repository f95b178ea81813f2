"""Jobs over the schedule and the airport dimension: route plans, data checks, route and
airline mix, and the planned fleet over time (positions, airborne counts, hub traffic,
peak concurrency, close approaches, log-versus-plan positions)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.functions.geo import haversine_km
from aerotrace.operators import rotations, routes, snapshots as snap, tracking
from aerotrace.plans.sqltext import bearing, haversine
from aerotrace.sources import tables


def route_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled flight with airports, route length, bearing, duration and times."""
    return routes.route_plans(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir))


ROUTE_PLANS_SQL = f"""
WITH r AS (
  SELECT s.*, o.city AS departure_city, o.airport AS departure_airport, d.city AS arrival_city,
         d.airport AS arrival_airport, o.lat AS lat, o.lon AS lon, d.lat AS dest_lat, d.lon AS dest_lon,
         {haversine('o.lat', 'o.lon', 'd.lat', 'd.lon')} AS distance_km
  FROM flight_schedule s LEFT JOIN airports o ON s.origin_id = o.airport_id
  LEFT JOIN airports d ON s.destination_id = d.airport_id
)
SELECT flight_id, airline, origin_id, destination_id, departure_city, departure_airport, arrival_city,
       arrival_airport, lat, lon, dest_lat, dest_lon, distance_km,
       {bearing('lat', 'lon', 'dest_lat', 'dest_lon')} AS direction,
       CASE WHEN speed > 0 THEN distance_km / speed END AS duration_hours,
       scheduled_departure_time,
       scheduled_departure_time + to_microseconds(CAST(round(CASE WHEN speed > 0 THEN distance_km / speed END * 3600000000) AS BIGINT))
         AS scheduled_arrival_time,
       scheduled_departure_time + to_minutes(CAST(departure_delay_minutes AS BIGINT)) AS actual_departure_time
FROM r"""


def airport_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and initial bearing between every ordered pair of located airports."""
    return routes.airport_pairs(tables.airports(spark, tables_dir))


AIRPORT_PAIR_DISTANCES_SQL = f"""
SELECT a.airport_id AS origin_id, b.airport_id AS destination_id,
       {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km,
       CASE WHEN {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} = 0 THEN 0.0
            ELSE {bearing('a.lat', 'a.lon', 'b.lat', 'b.lon')} END AS bearing_deg
FROM airports a JOIN airports b ON a.airport_id <> b.airport_id
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL"""


def schedule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled flights that cannot be planned, one row per broken rule."""
    return routes.schedule_issues(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir))


SCHEDULE_VALIDATION_SQL = f"""
WITH r AS (
  SELECT s.*, o.airport_id AS oid, o.lat AS olat, o.lon AS olon, d.airport_id AS did, d.lat AS dlat, d.lon AS dlon
  FROM flight_schedule s LEFT JOIN airports o ON s.origin_id = o.airport_id
  LEFT JOIN airports d ON s.destination_id = d.airport_id
)
SELECT flight_id, 'unknown_origin' AS issue FROM r WHERE oid IS NULL
UNION ALL SELECT flight_id, 'missing_destination' FROM r WHERE destination_id IS NULL
UNION ALL SELECT flight_id, 'unknown_destination' FROM r WHERE destination_id IS NOT NULL AND did IS NULL
UNION ALL SELECT flight_id, 'no_coordinates' FROM r
  WHERE (oid IS NOT NULL AND (olat IS NULL OR olon IS NULL)) OR (did IS NOT NULL AND (dlat IS NULL OR dlon IS NULL))
UNION ALL SELECT flight_id, 'zero_length' FROM r
  WHERE oid IS NOT NULL AND did IS NOT NULL AND olat IS NOT NULL AND olon IS NOT NULL AND dlat IS NOT NULL
    AND dlon IS NOT NULL AND {haversine('olat', 'olon', 'dlat', 'dlon')} = 0
UNION ALL SELECT flight_id, 'bad_speed' FROM r WHERE speed IS NULL OR speed < 800 OR speed > 920
UNION ALL SELECT flight_id, 'missing_delay' FROM r WHERE departure_delay_minutes IS NULL
UNION ALL SELECT flight_id, 'negative_delay' FROM r WHERE departure_delay_minutes < 0"""


def airport_dimension_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport rows that would corrupt joins or geometry, one row per issue."""
    return routes.airport_issues(tables.airports(spark, tables_dir))


AIRPORT_DIMENSION_CHECK_SQL = """
WITH a AS (SELECT *, trim(city) AS tc, trim(airport) AS ta FROM airports),
twins AS (SELECT ta, tc, lat, lon FROM a WHERE lat IS NOT NULL AND lon IS NOT NULL
          GROUP BY ALL HAVING count(DISTINCT airport_id) > 1)
SELECT airport_id, 'missing_coordinates' AS issue FROM a WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT airport_id, 'out_of_range' FROM a WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
UNION ALL SELECT airport_id, 'duplicate_entry' FROM a JOIN twins USING (ta, tc, lat, lon)
UNION ALL SELECT airport_id, 'untrimmed_text' FROM a WHERE city <> tc OR airport <> ta"""


def flights_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled flights per airline in short, medium and long-haul bands, with mean length."""
    r = routes.attach_airports(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir), "inner")
    dist = haversine_km("o_lat", "o_lon", "d_lat", "d_lon")
    band = F.when(dist < 1500, "short").when(dist < 4000, "medium").otherwise("long")
    return (
        r.where(dist.isNotNull())
        .select("airline", band.alias("band"), dist.alias("distance_km"))
        .groupBy("airline", "band")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("distance_km").alias("mean_distance_km"))
    )


FLIGHTS_BY_DISTANCE_BAND_SQL = f"""
WITH r AS (
  SELECT s.airline, {haversine('o.lat', 'o.lon', 'd.lat', 'd.lon')} AS dist
  FROM flight_schedule s JOIN airports o ON s.origin_id = o.airport_id JOIN airports d ON s.destination_id = d.airport_id
  WHERE o.lat IS NOT NULL AND o.lon IS NOT NULL AND d.lat IS NOT NULL AND d.lon IS NOT NULL
)
SELECT airline, CASE WHEN dist < 1500 THEN 'short' WHEN dist < 4000 THEN 'medium' ELSE 'long' END AS band,
       count(*) AS flights, avg(dist) AS mean_distance_km
FROM r GROUP BY 1, 2"""


def top_routes_by_traffic(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The busiest scheduled routes."""
    top = (
        tables.flight_schedule(spark, tables_dir)
        .where(F.col("destination_id").isNotNull())
        .groupBy("origin_id", "destination_id")
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.desc("flights"), F.asc_nulls_last("origin_id"), "destination_id")
        .limit(n)
    )
    # The input holds n rows at most, so the unpartitioned ranking window is tiny.
    w = Window.orderBy(F.desc("flights"), F.asc_nulls_last("origin_id"), "destination_id")
    return top.select(F.row_number().over(w).alias("rank"), "origin_id", "destination_id", "flights")


TOP_ROUTES_BY_TRAFFIC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_id NULLS LAST, destination_id) AS INTEGER) AS rank,
       origin_id, destination_id, flights
FROM (SELECT origin_id, destination_id, count(*) AS flights FROM flight_schedule
      WHERE destination_id IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 20"""


def airline_market_share_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's share of the scheduled flights on every route."""
    per = (
        tables.flight_schedule(spark, tables_dir)
        .where(F.col("destination_id").isNotNull())
        .groupBy("origin_id", "destination_id", "airline")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    w = Window.partitionBy("origin_id", "destination_id")
    return per.withColumn("share", F.col("flights") / F.sum("flights").over(w))


AIRLINE_MARKET_SHARE_BY_ROUTE_SQL = """
SELECT origin_id, destination_id, airline, count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_id, destination_id) AS share
FROM flight_schedule WHERE destination_id IS NOT NULL GROUP BY 1, 2, 3"""


def departure_delay_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay profile per origin airport and scheduled hour of day."""
    delay = F.col("departure_delay_minutes")
    return (
        tables.flight_schedule(spark, tables_dir)
        .groupBy("origin_id", F.hour("scheduled_departure_time").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(delay).alias("mean_delay_minutes"),
            F.try_divide(F.count_if(delay > 15).cast("double"), F.count(delay).cast("double")).alias("delayed_share"),
        )
    )


DEPARTURE_DELAY_BY_ORIGIN_SQL = """
SELECT origin_id, CAST(hour(scheduled_departure_time) AS INTEGER) AS hour_of_day, count(*) AS flights,
       avg(departure_delay_minutes) AS mean_delay_minutes,
       count(*) FILTER (WHERE departure_delay_minutes > 15) / NULLIF(count(departure_delay_minutes), 0) AS delayed_share
FROM flight_schedule GROUP BY 1, 2"""


def airline_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline strings that differ only in case or surrounding white space."""
    per_name = tables.flight_schedule(spark, tables_dir).groupBy("airline").agg(F.count(F.lit(1)).alias("flights"))
    keyed = per_name.withColumn("name_key", F.lower(F.upper(routes.trim_ws("airline"))))
    w = Window.partitionBy("name_key")
    return (
        keyed.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("name_key", F.col("airline").alias("variant"), "flights")
    )


def plannable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.plannable_flights(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir))


def flight_position_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned flight's status, position, speed, altitude and distance flown at every poll
    instant from an hour before departure to an hour after landing."""
    observed = tracking.observe_flights(plannable(spark, tables_dir), tables.poll_times(spark, tables_dir), 1.0)
    return tracking.flight_states(observed)


PLANNABLE_CTE = f"""
plans AS (
  SELECT s.flight_id, s.airline, s.origin_id, s.destination_id, s.speed,
         o.lat AS o_lat, o.lon AS o_lon, d.lat AS d_lat, d.lon AS d_lon,
         {haversine('o.lat', 'o.lon', 'd.lat', 'd.lon')} AS dist,
         s.scheduled_departure_time + to_minutes(CAST(s.departure_delay_minutes AS BIGINT)) AS start
  FROM flight_schedule s JOIN airports o ON s.origin_id = o.airport_id JOIN airports d ON s.destination_id = d.airport_id
  WHERE o.lat IS NOT NULL AND o.lon IS NOT NULL AND d.lat IS NOT NULL AND d.lon IS NOT NULL
    AND s.speed > 0 AND s.departure_delay_minutes IS NOT NULL
),
planned AS (
  SELECT *, start + to_microseconds(CAST(round(dist / speed * 3600000000) AS BIGINT)) AS landing FROM plans
)"""

FLIGHT_POSITION_ESTIMATES_SQL = f"""
WITH {PLANNABLE_CTE},
obs AS (
  SELECT f.*, p.poll_id, p.observed_at,
         f.speed * greatest(0.0, (epoch_us(p.observed_at) - epoch_us(f.start)) / 3600000000.0) AS flown
  FROM planned f JOIN poll_times p
    ON p.observed_at >= f.start - INTERVAL 1 HOUR AND p.observed_at <= f.landing + INTERVAL 1 HOUR
),
pr AS (SELECT *, CASE WHEN dist = 0 THEN 1.0 ELSE least(flown / dist, 1.0) END AS p FROM obs)
SELECT flight_id, poll_id, observed_at,
       CASE WHEN p >= 1 THEN 'landed' ELSE 'active' END AS flight_status, p AS progress,
       round_even(CASE WHEN p >= 1 THEN d_lat ELSE o_lat + (d_lat - o_lat) * p END, 4) AS latitude,
       round_even(CASE WHEN p >= 1 THEN d_lon ELSE o_lon + (d_lon - o_lon) * p END, 4) AS longitude,
       round_even(CASE WHEN p >= 1 THEN 0 WHEN p < 0.1 THEN speed * (p / 0.1) WHEN p > 0.9 THEN speed * ((1 - p) / 0.1)
                  ELSE speed END, 0) AS current_speed_km_h,
       round_even(CASE WHEN p >= 1 THEN 0 WHEN p < 0.2 THEN 10500 * (p / 0.2) WHEN p > 0.8 THEN 10500 * ((1 - p) / 0.2)
                  ELSE 10500 END, 0) AS current_altitude_m,
       round_even(flown, 2) AS distance_flown_km,
       CASE WHEN p >= 1 THEN observed_at END AS landed_at
FROM pr"""


def airborne_counts_at_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many planned flights are in the air at each poll instant."""
    return tracking.airborne_counts(plannable(spark, tables_dir), tables.poll_times(spark, tables_dir))


AIRBORNE_COUNTS_AT_POLLS_SQL = f"""
WITH {PLANNABLE_CTE}
SELECT p.poll_id, p.observed_at,
       (SELECT count(*) FROM planned f WHERE f.dist > 0 AND f.start <= p.observed_at AND p.observed_at < f.landing)
         AS airborne_flights
FROM poll_times p"""


def hub_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned departures and arrivals per airport per hour."""
    return tracking.hub_traffic(plannable(spark, tables_dir))


HUB_TRAFFIC_HOURLY_SQL = f"""
WITH {PLANNABLE_CTE},
e AS (SELECT origin_id AS airport_id, date_trunc('hour', start) AS hour_start, 1 AS d, 0 AS a FROM planned
      UNION ALL SELECT destination_id, date_trunc('hour', landing), 0, 1 FROM planned)
SELECT airport_id, hour_start, sum(d) AS departures, sum(a) AS arrivals FROM e GROUP BY 1, 2"""


def peak_concurrent_flights_per_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline and day, the most of its planned flights in the air at one instant."""
    return tracking.peak_concurrency(plannable(spark, tables_dir), "airline")


PEAK_CONCURRENT_FLIGHTS_PER_AIRLINE_SQL = f"""
WITH {PLANNABLE_CTE},
f AS (SELECT airline, start, landing FROM planned WHERE dist > 0 AND landing > start),
days AS (SELECT DISTINCT airline, CAST(unnest(generate_series(CAST(start AS DATE), CAST(landing - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
cand AS (
  SELECT d.airline, d.day, greatest(d.day::TIMESTAMP, f.start) AS t
  FROM days d JOIN f ON f.airline = d.airline AND f.start < d.day::TIMESTAMP + INTERVAL 1 DAY
                   AND f.landing > d.day::TIMESTAMP
)
SELECT c.airline, c.day, max((SELECT count(*) FROM f g WHERE g.airline = c.airline AND g.start <= c.t AND c.t < g.landing))
       AS peak_airborne
FROM (SELECT DISTINCT * FROM cand) c GROUP BY 1, 2"""


def close_approach_pairs(spark: SparkSession, tables_dir: str, limit_km: float = 10.0) -> DataFrame:
    """Pairs of airborne planned flights within ``limit_km`` of each other at a poll instant."""
    observed = tracking.observe_flights_by_hour(plannable(spark, tables_dir), tables.poll_times(spark, tables_dir), 1.0)
    airborne = tracking.flight_states(observed, "hour").where((F.col("flight_status") == "active") & (F.col("progress") > 0))
    return tracking.close_pairs(airborne.select("hour", "poll_id", "flight_id", "latitude", "longitude"), limit_km, ["hour", "poll_id"])


CLOSE_APPROACH_PAIRS_SQL = f"""
WITH e AS ({FLIGHT_POSITION_ESTIMATES_SQL.strip()}),
a AS (SELECT poll_id, flight_id, latitude, longitude FROM e WHERE flight_status = 'active' AND progress > 0)
SELECT x.poll_id, x.flight_id AS flight_a, y.flight_id AS flight_b,
       {haversine('x.latitude', 'x.longitude', 'y.latitude', 'y.longitude')} AS distance_km
FROM a x JOIN a y ON x.poll_id = y.poll_id AND x.flight_id < y.flight_id
WHERE {haversine('x.latitude', 'x.longitude', 'y.latitude', 'y.longitude')} <= 10"""


def log_plan_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged position against the position the schedule implies at the same instant."""
    log = snap.keyed(tables.snapshot_log(spark, tables_dir)).where(F.col("current_location").isNotNull())
    sightings = snap.distinct_sightings(log, ["current_location", "flight_status"])
    plans = plannable(spark, tables_dir)
    joined = sightings.join(plans, "flight_id")
    _, p = tracking.progress(F.col("observed_at"))
    lat, lon = tracking.expected_position(p)
    expected_status = F.when(p >= F.lit(1.0), F.lit("landed")).otherwise(F.lit("active"))
    return joined.select(
        "flight_id",
        "observed_at",
        haversine_km(F.col("current_location.latitude"), F.col("current_location.longitude"), lat, lon).alias("deviation_km"),
        (F.col("flight_status") == expected_status).alias("status_matches"),
    )


LOG_PLAN_RECONCILIATION_SQL = f"""
WITH {PLANNABLE_CTE},
s AS (
  SELECT flight_id, observed_at,
         min(struct_pack(loc := current_location, st := flight_status)) AS r
  FROM snapshot_log
  WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL AND current_location IS NOT NULL
  GROUP BY 1, 2
),
j AS (
  SELECT s.flight_id, s.observed_at, s.r.loc AS loc, s.r.st AS st, f.*,
         f.speed * greatest(0.0, (epoch_us(s.observed_at) - epoch_us(f.start)) / 3600000000.0) AS flown
  FROM s JOIN planned f ON s.flight_id = f.flight_id
),
p AS (SELECT *, CASE WHEN dist = 0 THEN 1.0 ELSE least(flown / dist, 1.0) END AS p FROM j),
e AS (
  SELECT *, round_even(CASE WHEN p >= 1 THEN d_lat ELSE o_lat + (d_lat - o_lat) * p END, 4) AS elat,
            round_even(CASE WHEN p >= 1 THEN d_lon ELSE o_lon + (d_lon - o_lon) * p END, 4) AS elon
  FROM p
)
SELECT flight_id, observed_at, {haversine('loc.latitude', 'loc.longitude', 'elat', 'elon')} AS deviation_km,
       st = CASE WHEN p >= 1 THEN 'landed' ELSE 'active' END AS status_matches
FROM e"""


def flight_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed itself, from the schedule: the full record of each planned flight at each poll near
    its time in the air. :func:`aerotrace.plans.pipelines.replay_envelopes` publishes such rows."""
    plans = tracking.with_feed_fields(plannable(spark, tables_dir))
    return tracking.flight_snapshots(tracking.observe_flights(plans, tables.poll_times(spark, tables_dir), 1.0))


def _iso_text(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN '' ELSE strftime({ts}, '.%f') END"


FLIGHT_SNAPSHOTS_SQL = f"""
WITH estimates AS ({FLIGHT_POSITION_ESTIMATES_SQL}), plans AS ({ROUTE_PLANS_SQL})
SELECT e.flight_id, p.airline, e.flight_status, departure_city, departure_airport, arrival_city, arrival_airport,
       {_iso_text('p.scheduled_departure_time')} AS scheduled_departure_time,
       {_iso_text('actual_departure_time')} AS actual_departure_time,
       strftime(actual_departure_time, '%a, %d %b %Y %H:%M:%S GMT') AS start_time,
       {_iso_text('scheduled_arrival_time')} AS scheduled_arrival_time,
       {_iso_text('e.landed_at')} AS actual_landed_time,
       lat, lon, dest_lat, dest_lon, s.speed, direction, 0.0 AS distance_travelled, e.distance_flown_km AS distance_travelled_km,
       struct_pack(latitude := e.latitude, longitude := e.longitude) AS current_location,
       e.current_speed_km_h, e.current_altitude_m, e.observed_at
FROM estimates e JOIN plans p ON e.flight_id = p.flight_id JOIN flight_schedule s ON e.flight_id = s.flight_id"""


def _rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rotations.with_aircraft(plannable(spark, tables_dir), tables.flight_aircraft(spark, tables_dir))


def hub_turnaround_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, how long aircraft stand between landing and their next departure."""
    return rotations.turnaround_times(_rotations(spark, tables_dir))


HUB_TURNAROUND_TIMES_SQL = f"""
WITH {PLANNABLE_CTE},
f AS (SELECT p.*, a.aircraft_id FROM planned p JOIN flight_aircraft a USING (flight_id) WHERE a.aircraft_id IS NOT NULL),
n AS (
  SELECT f.flight_id, f.destination_id, f.landing, arg_min(g, struct_pack(t := g.start, id := g.flight_id)) AS next
  FROM f JOIN f g ON f.aircraft_id = g.aircraft_id AND g.flight_id <> f.flight_id AND g.start >= f.landing GROUP BY 1, 2, 3
),
t AS (SELECT destination_id AS airport_id, (epoch_us(next.start) - epoch_us(landing)) / 60000000.0 AS m FROM n
      WHERE next.origin_id = destination_id)
SELECT airport_id, count(*) AS turnarounds, avg(m) AS mean_minutes, median(m) AS median_minutes, min(m) AS min_minutes
FROM t GROUP BY 1"""


def aircraft_rotation_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft planned to leave before they have landed, or from an airport where they are not."""
    return rotations.rotation_conflicts(_rotations(spark, tables_dir))


AIRCRAFT_ROTATION_CONFLICTS_SQL = f"""
WITH {PLANNABLE_CTE},
n AS (
  SELECT p.*, a.aircraft_id, lead(p.flight_id) OVER w AS next_flight_id, lead(p.start) OVER w AS next_start,
         lead(p.origin_id) OVER w AS next_origin, (epoch_us(lead(p.start) OVER w) - epoch_us(p.landing)) / 60000000.0 AS gap_minutes
  FROM planned p JOIN flight_aircraft a USING (flight_id) WHERE a.aircraft_id IS NOT NULL
  WINDOW w AS (PARTITION BY a.aircraft_id ORDER BY p.start, p.flight_id)
)
SELECT flight_id, 'overlap' AS issue, next_flight_id, aircraft_id, gap_minutes FROM n WHERE next_start < landing
UNION ALL SELECT flight_id, 'wrong_airport', next_flight_id, aircraft_id, gap_minutes FROM n WHERE next_origin <> destination_id"""


def knock_on_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights that left late because their aircraft came in late, and where that began."""
    return rotations.knock_on_delays(_rotations(spark, tables_dir))


KNOCK_ON_DELAYS_SQL = f"""
WITH RECURSIVE {PLANNABLE_CTE},
f AS (
  SELECT p.*, a.aircraft_id, s.scheduled_departure_time AS due, row_number() OVER (PARTITION BY a.aircraft_id ORDER BY p.start, p.flight_id) AS leg
  FROM planned p JOIN flight_aircraft a USING (flight_id) JOIN flight_schedule s USING (flight_id) WHERE a.aircraft_id IS NOT NULL
),
late AS (
  SELECT f.flight_id, f.aircraft_id, i.flight_id AS inbound_flight_id, (epoch_us(i.landing) - epoch_us(f.due)) / 60000000.0 AS waited_minutes
  FROM f JOIN f i ON f.aircraft_id = i.aircraft_id AND f.leg = i.leg + 1
  WHERE i.destination_id = f.origin_id AND i.landing > f.due AND i.landing <= f.start
),
back AS (
  SELECT flight_id, inbound_flight_id AS at, 1 AS steps FROM late
  UNION ALL SELECT b.flight_id, l.inbound_flight_id, steps + 1 FROM back b JOIN late l ON b.at = l.flight_id
)
SELECT late.*, b.at AS root_flight_id, b.steps AS chain_length
FROM late JOIN back b USING (flight_id) WHERE b.at NOT IN (SELECT flight_id FROM late)"""
