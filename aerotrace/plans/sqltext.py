"""SQL fragments used by the reference SQL of the jobs (DuckDB dialect)."""


def iso_ts(col: str) -> str:
    """ISO-8601 text to TIMESTAMP: optional fraction, 'T' or space, trailing Z or +00:00
    dropped; anything else is NULL."""
    stripped = f"regexp_replace({col}, '(Z|\\+00:00)$', '')"
    return (
        f"(CASE WHEN regexp_full_match({stripped}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?') "
        f"THEN TRY_CAST(replace({stripped}, 'T', ' ') AS TIMESTAMP) END)"
    )


def delay_us(landed: str, scheduled: str) -> str:
    return f"(epoch_us({landed}) - epoch_us({scheduled}))"


def delay_class(landed: str, scheduled: str, slight: int = 15, late: int = 30) -> str:
    d = delay_us(landed, scheduled)
    return (
        f"(CASE WHEN {d} < {slight * 60_000_000} THEN 'on_time' "
        f"WHEN {d} < {late * 60_000_000} THEN 'slightly_delayed' "
        f"WHEN {d} IS NOT NULL THEN 'too_late' END)"
    )


def minutes(landed: str, scheduled: str) -> str:
    return f"({delay_us(landed, scheduled)} / 60000000.0)"


def haversine(lat1, lon1, lat2, lon2) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    ac = f"(CASE WHEN {a} IS NOT NULL THEN least(greatest({a}, 0.0), 1.0) END)"
    return f"(6371.0 * 2.0 * atan2(sqrt({ac}), sqrt(1.0 - {ac})))"


def bearing(lat1, lon1, lat2, lon2) -> str:
    x = f"(sin(radians({lon2} - {lon1})) * cos(radians({lat2})))"
    y = (
        f"(cos(radians({lat1})) * sin(radians({lat2})) - sin(radians({lat1})) * cos(radians({lat2})) "
        f"* cos(radians({lon2} - {lon1})))"
    )
    return f"fmod(degrees(atan2({x}, {y})) + 360.0, 360.0)"


FIRST_LANDING_CTE = f"""
landing_rows AS (
  SELECT *, {iso_ts('actual_landed_time')} AS landed_at
  FROM snapshot_log WHERE flight_id IS NOT NULL
),
first_landing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY flight_id
      ORDER BY landed_at, observed_at, {iso_ts('scheduled_arrival_time')}, airline, flight_status, departure_city, departure_airport,
               arrival_city, arrival_airport, {iso_ts('scheduled_departure_time')}, {iso_ts('actual_departure_time')}) AS rn
    FROM landing_rows WHERE landed_at IS NOT NULL
  ) WHERE rn = 1
)"""
