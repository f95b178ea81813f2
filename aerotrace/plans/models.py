"""Predictive jobs: delay class and landing time of flights in the air at an instant."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from aerotrace.operators import models, routes
from aerotrace.sources import tables

AS_OF = datetime.datetime(2025, 3, 15, 0, 0, 0)


def arrival_delay_model(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = AS_OF) -> DataFrame:
    """Delay class of flights in the air at ``as_of``, learned from facts landed before it."""
    return models.arrival_delay_predictions(
        tables.flight_facts(spark, tables_dir), tables.snapshot_log(spark, tables_dir), as_of
    )


def landing_time_model(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = AS_OF) -> DataFrame:
    """Landing time of flights in the air at ``as_of`` from progress, speed and route history."""
    plans = routes.plannable_flights(tables.flight_schedule(spark, tables_dir), tables.airports(spark, tables_dir))
    return models.landing_time_predictions(tables.snapshot_log(spark, tables_dir), plans, as_of)
