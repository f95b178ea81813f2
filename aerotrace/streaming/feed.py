"""Streaming relay and ingest of the feed topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerotrace.operators import feed

INGEST_METRICS = "ingest_batch"


def _start(writer, trigger):
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def distinct_stream_records(records: DataFrame, dedup_within: str = None) -> DataFrame:
    """Streaming records with copies of a (partition, offset) dropped.

    By default the dedup state keeps every record key seen, which is exact whatever the arrival
    order. With ``dedup_within`` (e.g. ``"6 hours"``) the state only covers records whose broker
    time is within that delay of the newest one seen (``dropDuplicatesWithinWatermark``), so it
    stays bounded on an endless topic; copies are identical, so they share a broker time, and
    records arriving later than the watermark are dropped.
    """
    if not dedup_within:
        return feed.distinct_records(records)
    timed = records.withColumn("_broker_time", F.col("received_at").cast("timestamp"))
    return (
        timed.withWatermark("_broker_time", dedup_within)
        .dropDuplicatesWithinWatermark(feed.RECORD_KEY)
        .drop("_broker_time")
    )


def relay_payloads(records: DataFrame, dedup_within: str = None) -> DataFrame:
    """Distinct records whose payload can yield flights, the value byte for byte.

    Copies of a record (same partition and offset) are dropped with keyed streaming state (see
    :func:`distinct_stream_records`); a republished payload under a new offset is a new record
    and passes again.
    """
    return feed.relayable_records(distinct_stream_records(records, dedup_within)).select("value")


def start_relay(records: DataFrame, checkpoint: str, path: str = None, kafka_options: dict = None,
                trigger=None, dedup_within: str = None) -> StreamingQuery:
    """Relay passing payloads as unkeyed messages to a Kafka topic (``kafka_options`` with
    ``kafka.bootstrap.servers`` and ``topic``) or, without Kafka, to a Parquet folder ``path``.
    Failing payloads are dropped without stopping the stream."""
    out = relay_payloads(records, dedup_within)
    if kafka_options:
        writer = out.writeStream.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
    else:
        writer = out.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger)


def ingest_rows(records: DataFrame, dedup_within: str = None) -> DataFrame:
    """Decoded snapshot rows of distinct relayable records, with their partition and offset, and with
    a per-batch row count exposed as the observed metric ``ingest_batch.rows`` (computed while the rows are written)."""
    rows = feed.decode_snapshots(distinct_stream_records(records, dedup_within), *feed.RECORD_KEY)
    return rows.observe(INGEST_METRICS, F.count(F.lit(1)).alias("rows"))


def start_ingest(records: DataFrame, log_path: str, checkpoint: str, trigger=None,
                 dedup_within: str = None) -> StreamingQuery:
    """Append decoded snapshot rows to the Parquet snapshot log partitioned by observed_date.

    The file sink commits each batch once per checkpointed batch id, so a restart adds no
    duplicate rows; a failed write fails the query instead of dropping the batch, and batches
    without rows write nothing.
    """
    writer = (
        ingest_rows(records, dedup_within)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("observed_date")
        .outputMode("append")
    )
    return _start(writer, trigger)
