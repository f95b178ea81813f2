"""Publishing messages: Kafka when available, otherwise a folder of Parquet files."""

from pyspark.sql import DataFrame


def publish(messages: DataFrame, path: str = None, kafka_options: dict = None) -> None:
    """Write each row's ``value`` as one unkeyed message: to Kafka (``kafka_options`` holding
    ``kafka.bootstrap.servers`` and ``topic``; needs the Kafka connector) or appended to the
    Parquet folder ``path``."""
    out = messages.select("value")
    if kafka_options:
        writer = out.write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        out.write.mode("append").parquet(path)
