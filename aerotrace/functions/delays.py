"""Arrival delay classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotrace.functions.times import MICROS_PER_MINUTE, micros_between

# The three delay classes, in increasing lateness.
DELAY_LABELS = ["on_time", "slightly_delayed", "too_late"]

SLIGHT_MINUTES = 15
LATE_MINUTES = 30


def delay_class(landed, scheduled, slight=SLIGHT_MINUTES, late=LATE_MINUTES) -> Column:
    """Class of ``landed - scheduled``: below ``slight`` minutes (early included) on_time,
    below ``late`` slightly_delayed, otherwise too_late; null when either time is null.

    Compared as exact microseconds, so a flight exactly 15 minutes late is slightly_delayed.
    """
    d = micros_between(landed, scheduled)
    return (
        F.when(d < F.lit(slight * MICROS_PER_MINUTE), F.lit("on_time"))
        .when(d < F.lit(late * MICROS_PER_MINUTE), F.lit("slightly_delayed"))
        .when(d.isNotNull(), F.lit("too_late"))
    )
