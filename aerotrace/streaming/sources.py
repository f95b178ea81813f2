"""Streaming sources: the feed topic (Kafka) or folders of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.functions.times import utc_wall_time
from aerotrace.schemas import FEED_RECORD_SCHEMA


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger=None) -> DataFrame:
    """The table ``<name>.parquet`` of ``tables_dir``, a folder of part files or a single file,
    read as a stream of new files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return folder_stream(spark, f"{tables_dir}/{name}.parquet", schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger=None) -> DataFrame:
    """Every Parquet file arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Feed records from a Kafka topic, from the earliest offset, as
    (topic_partition, message_offset, received_at, value). Needs the Kafka connector."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("message_offset"),
        utc_wall_time("timestamp").alias("received_at"),
        F.col("value"),
    ).select(*[f.name for f in FEED_RECORD_SCHEMA.fields])
