"""Great-circle geometry on a spherical Earth, as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; the haversine term is clamped to [0, 1]; null if any input is."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    d_lat = F.radians(lat2 - lat1)
    d_lon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(d_lat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(d_lon / 2), 2
    )
    # least/greatest skip nulls, so the clamp is applied only to a non-null term.
    a = F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0)))
    return F.lit(radius_km) * F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def initial_bearing_deg(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass bearing in [0, 360); 0 for coincident points."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    d_lon = F.radians(lon2 - lon1)
    x = F.sin(d_lon) * F.cos(phi2)
    y = F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(d_lon)
    return (F.degrees(F.atan2(x, y)) + F.lit(360.0)) % F.lit(360.0)


def round_half_even(x, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals: scale by 10^digits, round to the
    nearest integer with ties to even (``rint``), scale back.

    This is how SQL engines such as DuckDB round doubles; ``bround`` instead rounds the shortest
    decimal text of the double and can differ from it in the last kept digit.
    """
    scale = F.lit(float(10 ** digits))
    return F.rint(_col(x) * scale) / scale
