"""Streaming sources for the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.sources.tables import read_table_stream


def read_message_stream(spark: SparkSession, source: dict) -> DataFrame:
    """The message log as a stream with the columns a log delivers
    (topic, partition, offset, timestamp, key, value).

    ``source`` is either a Kafka subscription, e.g.
    ``{"kafka.bootstrap.servers": "host:9092", "subscribe": "posts"}``, read from
    the earliest offset, or ``{"folder": ..., "table": ...}`` for landed
    message files with the same columns.
    """
    if "folder" in source:
        return read_table_stream(
            spark, source["folder"], source.get("table", "post_messages"), schemas.MESSAGE,
            source.get("max_files_per_trigger"),
        )
    opts = {"startingOffsets": "earliest", "failOnDataLoss": "true"}
    opts.update(source)
    df = spark.readStream.format("kafka").options(**opts).load()
    return df.select("topic", "partition", "offset", "timestamp", "key", "value")
