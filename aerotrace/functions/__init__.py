"""Column expressions shared by every job: time parsing, delay arithmetic, geometry, payload tests."""

from aerotrace.functions.times import (
    parse_iso_ntz,
    parse_http_date_ntz,
    micros_between,
    minutes_between,
    hours_between,
    add_micros,
)
from aerotrace.functions.delays import delay_class, DELAY_LABELS
from aerotrace.functions.geo import haversine_km, initial_bearing_deg, EARTH_RADIUS_KM

__all__ = [
    "parse_iso_ntz",
    "parse_http_date_ntz",
    "micros_between",
    "minutes_between",
    "hours_between",
    "add_micros",
    "delay_class",
    "DELAY_LABELS",
    "haversine_km",
    "initial_bearing_deg",
    "EARTH_RADIUS_KM",
]
