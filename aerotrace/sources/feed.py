"""Captured feed responses: one JSON envelope per file, as the feed endpoint returned it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.functions.times import utc_wall_time
from aerotrace.schemas import FEED_RECORD_SCHEMA


def feed_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Feed responses saved as files under ``path`` (one document per file) as feed records:
    the file's bytes as ``value``, its modification time as ``received_at``, and the file
    name's hash as the record key (partition 0), so every file is one record.

    Empty files (a poll that returned nothing) yield no record. With ``streaming`` new files
    are picked up as they arrive."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(path) if streaming else reader.format("binaryFile").load(path)
    return raw.select(
        F.lit(0).cast("int").alias("topic_partition"),
        F.xxhash64("path").alias("message_offset"),
        utc_wall_time("modificationTime").alias("received_at"),
        F.col("content").alias("value"),
    ).select(*[f.name for f in FEED_RECORD_SCHEMA.fields])
