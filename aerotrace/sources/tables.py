"""Reading the Parquet tables of a flight-telemetry warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "airports",
    "flight_schedule",
    "flight_aircraft",
    "poll_times",
    "feed_messages",
    "snapshot_log",
    "flight_facts",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (``<tables_dir>/<name>.parquet``).

    Parquet keeps filters and column pruning available to the optimizer, so callers
    select and filter after reading and the scan reads only what they use.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def airports(spark, tables_dir):
    return read_table(spark, tables_dir, "airports")


def flight_schedule(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_schedule")


def flight_aircraft(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_aircraft")


def poll_times(spark, tables_dir):
    return read_table(spark, tables_dir, "poll_times")


def feed_messages(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_messages")


def snapshot_log(spark, tables_dir):
    return read_table(spark, tables_dir, "snapshot_log")


def flight_facts(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_facts")
