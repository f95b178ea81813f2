"""Jobs over the snapshot log: live state and markers, per-flight summaries, track quality,
per-poll fleet figures, the as-of join with poll instants, distinct counts and hot keys."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from aerotrace.operators import routes, snapshots as snap
from aerotrace.plans.sqltext import haversine, iso_ts
from aerotrace.sources import tables

AS_OF = datetime.datetime(2025, 3, 15, 0, 0, 0)


def latest_state_as_of(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = AS_OF) -> DataFrame:
    """Every flight's state as last reported at or before ``as_of``, to replay the live map."""
    return snap.latest_state_as_of(tables.snapshot_log(spark, tables_dir), as_of)


_LIVE_COLS = (
    "flight_id, observed_at, airline, flight_status, departure_city, arrival_city, current_location, "
    "current_speed_km_h, current_altitude_m, direction, distance_travelled_km"
)

LATEST_STATE_AS_OF_SQL = f"""
SELECT {_LIVE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY observed_at DESC) AS rn
  FROM snapshot_log
  WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL AND observed_at <= TIMESTAMP '2025-03-15 00:00:00'
) WHERE rn = 1"""


def live_map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map marker per flight from its latest reported state."""
    return snap.map_markers(snap.latest_state(tables.snapshot_log(spark, tables_dir)))


def flight_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per tracked flight."""
    return snap.flight_timeline(tables.snapshot_log(spark, tables_dir))


FLIGHT_TIMELINE_SQL = f"""
SELECT flight_id, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS snapshot_count,
       count(DISTINCT observed_at) AS poll_count, min({iso_ts('actual_landed_time')}) AS first_landed_at,
       max(current_altitude_m) AS max_altitude_m, max(distance_travelled_km) AS max_distance_km,
       max(flight_status) FILTER (WHERE observed_at = last_obs) AS final_status
FROM (SELECT *, max(observed_at) OVER (PARTITION BY flight_id) AS last_obs FROM snapshot_log WHERE flight_id IS NOT NULL)
GROUP BY flight_id"""


def landing_stamp_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each flight's landing stamp drifts across later polls."""
    return snap.landing_stamp_drift(tables.snapshot_log(spark, tables_dir))


LANDING_STAMP_DRIFT_SQL = f"""
SELECT flight_id, count(DISTINCT s) AS stamp_count, min(s) AS first_stamp, max(s) AS last_stamp,
       (epoch_us(max(s)) - epoch_us(min(s))) / 60000000.0 AS drift_minutes
FROM (SELECT flight_id, {iso_ts('actual_landed_time')} AS s FROM snapshot_log WHERE flight_id IS NOT NULL)
WHERE s IS NOT NULL GROUP BY flight_id"""


def stale_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights the feed keeps reporting more than a day after they landed."""
    return snap.stale_flights(tables.snapshot_log(spark, tables_dir))


STALE_FLIGHTS_SQL = f"""
WITH f AS (
  SELECT flight_id, min({iso_ts('actual_landed_time')}) AS first_landed_at, max(observed_at) AS last_seen
  FROM snapshot_log WHERE flight_id IS NOT NULL GROUP BY flight_id
)
SELECT f.flight_id, first_landed_at, last_seen,
       (epoch_us(last_seen) - epoch_us(first_landed_at)) / 3600000000.0 AS hours_after_landing,
       (SELECT count(DISTINCT s.observed_at) FROM snapshot_log s
        WHERE s.flight_id = f.flight_id AND s.observed_at > f.first_landed_at) AS polls_after_landing
FROM f WHERE epoch_us(last_seen) - epoch_us(first_landed_at) > 24 * 3600000000"""


def status_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights reported landed and then active again."""
    return snap.status_regressions(tables.snapshot_log(spark, tables_dir))


STATUS_REGRESSIONS_SQL = """
WITH i AS (
  SELECT flight_id, observed_at, bool_or(flight_status = 'active') AS a, bool_or(flight_status = 'landed') AS l
  FROM snapshot_log
  WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL AND flight_status IN ('active', 'landed')
  GROUP BY 1, 2
),
single AS (SELECT * FROM i WHERE a <> l),
fl AS (SELECT flight_id, min(observed_at) AS first_landed_seen FROM single WHERE l GROUP BY 1)
SELECT o.flight_id, first_landed_seen, max(o.observed_at) AS last_active_after, count(*) AS regressions
FROM single o JOIN fl ON o.flight_id = fl.flight_id
WHERE o.a AND o.observed_at > fl.first_landed_seen GROUP BY 1, 2"""


def flight_track_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's sightings split into segments at silences over 30 minutes."""
    return snap.track_segments(tables.snapshot_log(spark, tables_dir), 30.0)


FLIGHT_TRACK_GAPS_SQL = """
WITH d AS (SELECT DISTINCT flight_id, observed_at FROM snapshot_log WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL),
p AS (SELECT *, lag(observed_at) OVER (PARTITION BY flight_id ORDER BY observed_at) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(observed_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY flight_id ORDER BY observed_at) AS seg FROM p)
SELECT flight_id, CAST(seg AS INTEGER) AS segment_no, min(observed_at) AS segment_start,
       max(observed_at) AS segment_end, count(*) AS poll_count
FROM s GROUP BY 1, 2"""


def track_speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive positions of a flight implying more than 1200 km/h."""
    return snap.track_speed_anomalies(tables.snapshot_log(spark, tables_dir), 1200.0)


TRACK_SPEED_ANOMALIES_SQL = f"""
WITH m AS (
  SELECT flight_id, observed_at,
         min(struct_pack(lat := current_location.latitude, lon := current_location.longitude)) AS pos
  FROM snapshot_log
  WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL
    AND current_location.latitude IS NOT NULL AND current_location.longitude IS NOT NULL
  GROUP BY 1, 2
),
d AS (SELECT flight_id, observed_at, pos.lat AS lat, pos.lon AS lon FROM m),
p AS (SELECT *, lag(observed_at) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM d WINDOW w AS (PARTITION BY flight_id ORDER BY observed_at)),
x AS (SELECT flight_id, pt AS from_observed_at, observed_at AS to_observed_at,
             {haversine('plat', 'plon', 'lat', 'lon')} AS distance_km,
             (epoch_us(observed_at) - epoch_us(pt)) / 3600000000.0 AS h
      FROM p WHERE pt IS NOT NULL)
SELECT flight_id, from_observed_at, to_observed_at, distance_km, distance_km / h AS implied_speed_km_h
FROM x WHERE distance_km / h > 1200"""


def poll_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll instant: flights by status and mean altitude and speed of those in the air."""
    return snap.poll_fleet_summary(tables.snapshot_log(spark, tables_dir))


POLL_FLEET_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (flight_id, observed_at) * FROM snapshot_log
           WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL)
SELECT observed_at, count(*) AS flights,
       count(*) FILTER (WHERE flight_status = 'active') AS active_flights,
       count(*) FILTER (WHERE flight_status = 'landed') AS landed_flights,
       avg(current_altitude_m) FILTER (WHERE flight_status = 'active') AS mean_altitude_m,
       avg(current_speed_km_h) FILTER (WHERE flight_status = 'active') AS mean_speed_km_h
FROM d GROUP BY 1"""


def position_at_instants_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each poll instant, each flight's last logged state within the 30 minutes up to it."""
    return snap.states_at_instants(
        tables.snapshot_log(spark, tables_dir),
        tables.poll_times(spark, tables_dir),
        30.0,
        ["flight_status", "current_location", "current_altitude_m"],
    )


POSITION_AT_INSTANTS_FROM_LOG_SQL = """
SELECT poll_id, poll_observed_at, flight_id, observed_at, flight_status, current_location, current_altitude_m FROM (
  SELECT p.poll_id, p.observed_at AS poll_observed_at, s.*,
         row_number() OVER (PARTITION BY p.poll_id, s.flight_id ORDER BY s.observed_at DESC) AS rn
  FROM poll_times p JOIN snapshot_log s
    ON s.observed_at <= p.observed_at AND s.observed_at > p.observed_at - INTERVAL 30 MINUTE
  WHERE s.flight_id IS NOT NULL
) WHERE rn = 1"""


def distinct_flights_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct flights reported per day (exact for small days)."""
    return snap.distinct_flights_per_day(tables.snapshot_log(spark, tables_dir))


def distinct_routes_per_airline_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct airport pairs flown per airline (exact for small counts)."""
    return snap.distinct_routes_per_airline(tables.snapshot_log(spark, tables_dir))


def hot_flight_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight ids with an outsized share of snapshot rows."""
    return snap.heavy_hitters(tables.snapshot_log(spark, tables_dir), 0.01)


def feed_poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed flight, the share of polls between departure and first landing that reported it."""
    return snap.feed_poll_coverage(tables.snapshot_log(spark, tables_dir))


FEED_POLL_COVERAGE_SQL = f"""
WITH f AS (
  SELECT flight_id, min({iso_ts('actual_departure_time')}) AS departed_at, min({iso_ts('actual_landed_time')}) AS landed_at
  FROM snapshot_log WHERE flight_id IS NOT NULL GROUP BY 1
),
ok AS (SELECT * FROM f WHERE departed_at IS NOT NULL AND landed_at IS NOT NULL AND departed_at <= landed_at),
p AS (SELECT DISTINCT observed_at FROM snapshot_log WHERE observed_at IS NOT NULL),
s AS (SELECT DISTINCT flight_id, observed_at FROM snapshot_log WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL),
e AS (SELECT ok.flight_id, count(p.observed_at) AS expected_polls FROM ok
      LEFT JOIN p ON p.observed_at BETWEEN ok.departed_at AND ok.landed_at GROUP BY 1),
r AS (SELECT ok.flight_id, count(s.observed_at) AS reported_polls FROM ok
      LEFT JOIN s ON s.flight_id = ok.flight_id AND s.observed_at BETWEEN ok.departed_at AND ok.landed_at GROUP BY 1),
c AS (SELECT ok.flight_id, departed_at, landed_at, expected_polls, reported_polls
      FROM ok JOIN e USING (flight_id) JOIN r USING (flight_id))
SELECT *, CAST(reported_polls AS DOUBLE) / NULLIF(expected_polls, 0) AS coverage FROM c"""


def snapshot_log_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without the snapshots that landed flights keep repeating.
    :func:`aerotrace.plans.pipelines.compact_log` replaces a log table with these rows."""
    return snap.compact_landed(tables.snapshot_log(spark, tables_dir))


SNAPSHOT_LOG_COMPACT_SQL = f"""
WITH l AS (SELECT *, {iso_ts('actual_landed_time')} AS landed FROM snapshot_log),
w AS (SELECT *, min(landed) OVER f AS first_landed, max(observed_at) OVER f AS last_seen FROM l WINDOW f AS (PARTITION BY flight_id))
SELECT * EXCLUDE (landed, first_landed, last_seen) FROM w
WHERE NOT coalesce(flight_id IS NOT NULL AND landed > first_landed AND (observed_at IS NULL OR observed_at < last_seen), false)"""


def flight_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path each flight has flown so far, to draw its trail on the map."""
    return snap.flight_trails(tables.snapshot_log(spark, tables_dir))


FLIGHT_TRAILS_SQL = f"""
WITH m AS (
  SELECT flight_id, observed_at, min(struct_pack(lat := current_location.latitude, lon := current_location.longitude)) AS pos
  FROM snapshot_log
  WHERE flight_id IS NOT NULL AND CAST(observed_at AS DATE) <> DATE '1970-01-01'
    AND current_location.latitude IS NOT NULL AND current_location.longitude IS NOT NULL
  GROUP BY 1, 2
),
p AS (SELECT *, lag(pos) OVER (PARTITION BY flight_id ORDER BY observed_at) AS before FROM m)
SELECT flight_id, count(*) AS points, sum(coalesce({haversine('before.lat', 'before.lon', 'pos.lat', 'pos.lon')}, 0.0)) AS length_km,
       list(struct_pack(observed_at := observed_at, latitude := pos.lat, longitude := pos.lon) ORDER BY observed_at) AS path
FROM p WHERE before IS NULL OR before <> pos GROUP BY 1"""


def traffic_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heat map: different flights seen in the air over each one-degree cell."""
    return snap.traffic_density(tables.snapshot_log(spark, tables_dir))


TRAFFIC_DENSITY_GRID_SQL = """
SELECT CAST(observed_at AS DATE) AS observed_date,
       CAST(least(floor(current_location.latitude), 89) AS INTEGER) AS cell_lat,
       CAST(CASE WHEN current_location.longitude = 180 THEN -180 ELSE floor(current_location.longitude) END AS INTEGER) AS cell_lon,
       count(DISTINCT flight_id) AS flights
FROM snapshot_log
WHERE flight_id IS NOT NULL AND observed_at IS NOT NULL AND flight_status = 'active' AND current_altitude_m > 0
  AND current_location.latitude BETWEEN -90 AND 90 AND current_location.longitude BETWEEN -180 AND 180
GROUP BY 1, 2, 3"""


def log_keys_restored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with lost flight ids restored from the schedule.
    :func:`aerotrace.plans.pipelines.restore_log_ids` replaces a log table with these rows."""
    plans = routes.route_plans(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir))
    return snap.restore_flight_ids(tables.snapshot_log(spark, tables_dir), plans)


LOG_KEYS_RESTORED_SQL = f"""
WITH p AS (
  SELECT s.flight_id AS id, s.airline, o.airport AS departure_airport, d.airport AS arrival_airport, s.scheduled_departure_time AS due,
         s.scheduled_departure_time + to_minutes(CAST(s.departure_delay_minutes AS BIGINT)) AS start
  FROM flight_schedule s JOIN airports o ON s.origin_id = o.airport_id JOIN airports d ON s.destination_id = d.airport_id
),
one AS (SELECT airline, departure_airport, arrival_airport, due, start, min(id) AS id FROM p GROUP BY ALL HAVING count(DISTINCT id) = 1)
SELECT l.* REPLACE (coalesce(l.flight_id, one.id) AS flight_id)
FROM snapshot_log l LEFT JOIN one
  ON l.flight_id IS NULL AND l.airline = one.airline AND l.departure_airport = one.departure_airport AND l.arrival_airport = one.arrival_airport
     AND {iso_ts('l.scheduled_departure_time')} = one.due AND {iso_ts('l.actual_departure_time')} = one.start"""
