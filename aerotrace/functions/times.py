"""Zone-less time parsing and exact interval arithmetic.

All results are ``TIMESTAMP_NTZ`` wall times and never depend on the session time zone:
nothing here goes through ``TIMESTAMP`` (LTZ), ``unix_timestamp`` or ``timestampdiff``.
Bad text becomes null instead of failing the job, also with ANSI mode on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, 'T' or a space between them, optional fraction of up to 9 digits,
# optionally followed by a UTC designator ('Z' or '+00:00'), which is ignored.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?$"
# HTTP date as sent in start_time, e.g. 'Sat, 01 Mar 2025 02:56:04 GMT'.
HTTP_DATE_PATTERN = r"^[A-Za-z]{3}, \d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT$"
# English month abbreviations of HTTP dates and their numbers.
MONTHS = {
    "Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
    "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12",
}
# Weekday abbreviations of HTTP dates, from Monday.
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_ntz(text) -> Column:
    """ISO-8601 text to TIMESTAMP_NTZ; a trailing ``Z`` or ``+00:00`` is ignored, junk is null.

    One anchored pattern admits the accepted forms (so a bare year or another offset is
    rejected), then ``try_cast`` reads the wall time; a cast to TIMESTAMP_NTZ ignores the UTC
    designator and never consults the session time zone.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_PATTERN), c.try_cast("timestamp_ntz"))


def parse_http_date_ntz(text) -> Column:
    """HTTP-date text ('Sat, 01 Mar 2025 02:56:04 GMT') to TIMESTAMP_NTZ; junk is null.

    The layout is fixed, so after one pattern check the parts are cut by position and
    reassembled as ISO text for ``try_cast``; an impossible day or month yields null rather
    than an error.
    """
    c = _col(text)
    month_map = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    month_no = F.try_element_at(month_map, F.substring(c, 9, 3))
    iso = F.concat(F.substring(c, 13, 4), F.lit("-"), month_no, F.lit("-"), F.substring(c, 6, 2), F.lit(" "),
                   F.substring(c, 18, 8))
    return F.when(c.rlike(HTTP_DATE_PATTERN), iso.try_cast("timestamp_ntz"))


def iso_text(ts) -> Column:
    """ISO-8601 text of a zone-less instant, with a six-digit fraction only when it is not zero.

    A cast to text is free of the session zone; ``date_format`` is not.
    """
    text = F.translate(_col(ts).cast("string"), " ", "T")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def http_date_text(ts) -> Column:
    """HTTP-date text of a zone-less UTC instant, cut to whole seconds ('Sat, 01 Mar 2025 02:56:04 GMT')."""
    text = _col(ts).cast("string")
    day = F.get(F.array(*map(F.lit, DAYS)), F.weekday(ts))
    month = F.get(F.array(*map(F.lit, MONTHS)), F.month(ts) - 1)
    return F.concat(day, F.lit(", "), F.substring(text, 9, 2), F.lit(" "), month, F.lit(" "), F.substring(text, 1, 4), F.lit(" "), F.substring(text, 12, 8), F.lit(" GMT"))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime (or ISO text), read as wall time.

    ``F.lit(datetime)`` would build a zone-aware timestamp from the Python process's zone and
    casting it to NTZ would then apply the session zone; going through ISO text avoids both.
    """
    if hasattr(value, "_jc"):
        return value
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def micros_between(later, earlier) -> Column:
    """``later - earlier`` as exact signed microseconds (BIGINT); null if either is null."""
    seconds = (_col(later) - _col(earlier)).cast("decimal(24,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("long")


def minutes_between(later, earlier) -> Column:
    """``later - earlier`` in signed, fractional minutes (DOUBLE)."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_MINUTE))


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in signed, fractional hours (DOUBLE)."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_HOUR))


def add_micros(ts, micros) -> Column:
    """Shift a TIMESTAMP_NTZ by a whole number of microseconds (a BIGINT column)."""
    return _col(ts) + F.expr("INTERVAL 1 MICROSECOND") * _col(micros).cast("long")


def utc_wall_time(instant: str) -> Column:
    """The UTC wall time, without a zone, of a timestamp column, whatever the session's zone."""
    return F.expr(
        f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(unix_micros({instant}) as decimal(18, 0)) / 1000000)"
    )
