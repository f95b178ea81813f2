"""Results must not depend on the session time zone: rerun time-sensitive jobs under a zone
with a daylight-saving change inside the data's span and compare."""

import os

import pytest

from aerotrace.functions.times import http_date_text, iso_text, ntz_literal
from aerotrace.plans import  routes


def test_times_without_a_zone_are_written_as_they_are(spark):
    """Wall times that a zone with summer time doesn't have."""
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = ntz_literal("2025-03-09 02:30:00.000050")
        row = spark.range(1).select(iso_text(gap), http_date_text(gap), iso_text(ntz_literal("2025-03-09 02:30:00"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert tuple(row) == ("2025-03-09T02:30:00.000050", "Sun, 09 Mar 2025 02:30:00 GMT", "2025-03-09T02:30:00")
