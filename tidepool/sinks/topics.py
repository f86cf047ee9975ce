"""Writing message frames to topics.

A message frame needs ``value`` (string or binary) and optionally ``key`` and ``partition``.
Kafka and Pulsar writers need their connector on the classpath; without one, the frame goes to a
topic-shaped Parquet folder (``sinks.folders.write_topic_folder``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def round_robin_partition(seq: str, partitions: int):
    """Output partition for round-robin routing by an arrival-order column."""
    return F.pmod(F.col(seq), F.lit(partitions)).cast("int")


def kafka_stream_sink(frame: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Write a streaming message frame to Kafka with at-least-once delivery through a checkpoint."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in frame.columns:
        cols.append(F.col("key").cast("binary").alias("key"))
    if "partition" in frame.columns:
        cols.append(F.col("partition").cast("int").alias("partition"))
    return (
        frame.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def pulsar_stream_sink(frame: DataFrame, service_url: str, admin_url: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Write a streaming message frame to Pulsar through a checkpoint (connector required)."""
    return (
        frame.select(F.col("value").cast("binary").alias("value"))
        .writeStream.format("pulsar")
        .option("service.url", service_url)
        .option("admin.url", admin_url)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
