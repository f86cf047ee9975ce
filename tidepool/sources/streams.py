"""Streaming sources: a landed topic folder read as a stream, or a live Kafka topic.

Both give the message frame ``topic, partition, offset, key, value, timestamp, timestampType``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import prepare
from tidepool.sources.tables import table_path

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"

# A micro-batch takes files of this size together, or one larger file.  Each has fixed costs, so many small ones are slow.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of a table, oldest first; the table may be one file or a folder of files."""
    prepare(spark)
    folder, _, file = (path := table_path(data_dir, name)).rpartition("/")
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", file).parquet(folder)


def landed_topic_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the messages of a landed topic table."""
    return table_stream(spark, data_dir, name, MESSAGE_SCHEMA, bytes_per_batch)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Stream a Kafka topic (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def once_per_message(stream: DataFrame) -> DataFrame:
    """Drop landed copies of a message on a stream, however late a message or its copy arrives.

    Without a watermark no message counts as too late.  The query remembers the place of every message it has
    passed on; for long-running queries choose the RocksDB state store, which keeps them on disk.
    """
    return stream.dropDuplicates(["topic", "partition", "offset"])


class ConnectorMissing(RuntimeError):
    """Raised when a streaming connector's classes are not on the session's classpath."""


def _connector_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    try:
        return spark.readStream.format(fmt).options(**options).load()
    except Exception as exc:
        if "DATA_SOURCE_NOT_FOUND" in str(exc) or "Failed to find data source" in str(exc):
            raise ConnectorMissing(f"the '{fmt}' connector is not on the classpath; add its package to the session") from exc
        raise


# A ledger holds fewer entries than this, so ledger and entry fit into one number.
LEDGER_ENTRIES = 1 << 28


def ledger_offset(ledger: Column, entry: Column) -> Column:
    """One number that rises with ledger and entry, and is the same whenever a message is read."""
    return ledger * F.lit(LEDGER_ENTRIES) + entry


def _numbers(message_id: bytes) -> dict[int, int]:
    """The numbered fields of a message id: pairs of a tag and a number, both written in groups of seven bits."""
    values, value, shift = [], 0, 0
    for byte in message_id:
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            values.append(value)
            value, shift = 0, 0
    return {tag >> 3: number for tag, number in zip(values[::2], values[1::2], strict=False)}


@F.pandas_udf(StructType().add("ledger_id", "long").add("entry_id", "long").add("partition", "integer"))
def message_place(ids: pd.Series) -> pd.DataFrame:
    """Ledger, entry and partition of serialized Pulsar message ids; topics without partitions have partition 0."""
    found = [_numbers(i) for i in ids]
    partition = [n.get(3, 0) if n.get(3, 0) < 1 << 31 else 0 for n in found]  # -1 is stored as a very large number
    return pd.DataFrame({"ledger_id": [n[1] for n in found], "entry_id": [n[2] for n in found], "partition": partition})


def pulsar_topic_stream(spark: SparkSession, service_url: str, admin_url: str, topic: str, starting: str = "latest") -> DataFrame:
    """Stream a Pulsar topic as messages numbered by ledger and entry (needs the Pulsar connector on the classpath).

    ``streaming.relays.start_ledger_landing`` lands them with offsets.
    """
    options = {"service.url": service_url, "admin.url": admin_url, "topic": topic, "startingOffsets": starting}
    return pulsar_messages(_connector_stream(spark, "pulsar", options), topic)


def pulsar_messages(rows: DataFrame, topic: str) -> DataFrame:
    """The connector's rows as messages."""
    placed = rows.withColumn("_place", message_place("__messageId"))
    return placed.select(
        F.lit(topic).alias("topic"), "_place.partition", "_place.ledger_id", "_place.entry_id",
        F.col("__key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.col("__publishTime").alias("timestamp"),
    )
