"""Topic-to-topic relays as Structured Streaming queries with checkpoints.

Each relay writes to a topic-shaped folder through Spark's file sink (or a Kafka sink where the
connector is present).  The file sink commits each micro-batch once in its metadata log, and the
source offsets live in the checkpoint, so a stopped relay resumes without losing or repeating
an output message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.persons import classified_json, classify
from tidepool.operators.ordered import running_aggregates, seq_block
from tidepool.sources.streams import ledger_offset
from tidepool.sources.topics import decoded_body
from tidepool.streaming.state import state_on_disk
from tidepool.streaming.versioned import exists, write_once


def _start(frame: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_on_disk(frame.sparkSession):
        return writer.start()


def classified_relay(messages: DataFrame) -> DataFrame:
    """Classify each person message into an output message (success fields or error record)."""
    staged = classify(messages.select("partition", "offset", decoded_body("value").alias("body")))
    return staged.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), classified_json(staged).alias("value")
    )


def start_classified_relay(messages: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(classified_relay(messages), output, checkpoint, available_now)


def uppercase_relay(messages: DataFrame) -> DataFrame:
    """Copy messages with the body upper-cased by full Unicode rules; keys unchanged."""
    return messages.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        F.upper(decoded_body("value")).alias("value"),
    )


def start_uppercase_relay(messages: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(uppercase_relay(messages), output, checkpoint, available_now)


def round_robin_batch(output: str, partitions: int):
    """A ``foreachBatch`` writer that spreads each input partition's messages over ``partitions``
    output partitions in turn.

    Within a batch, messages of an input partition are numbered in offset order (a blocked
    running count); the numbering continues from the counts of earlier batches, which are kept
    beside the output, one small row per input partition and batch.  Both the data and the counts
    of a batch are written under its batch id, so a replayed batch rewrites itself.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts_root = f"{output}/_counts"
        base = spark.createDataFrame([], "partition int, _base long")
        if exists(spark, counts_root):
            earlier = spark.read.parquet(counts_root).where(F.col("batch_id") < batch_id)
            base = earlier.groupBy("partition").agg(F.sum("messages").alias("_base"))
        # Kept, as each use would otherwise read the batch and the stream's state again.
        msgs = batch.dropDuplicates(["topic", "partition", "offset"]).persist()
        try:
            place(msgs, base, batch_id)
        finally:
            msgs.unpersist()

    def place(msgs: DataFrame, base: DataFrame, batch_id: int) -> None:
        ranked = running_aggregates(msgs, ["partition"], ["offset"], [("_k", "count", F.lit(1))], seq_block("offset", 1 << 20))
        placed = ranked.join(F.broadcast(base), "partition", "left").withColumn(
            "out_partition", F.pmod(F.coalesce("_base", F.lit(0)) + F.col("_k") - 1, F.lit(partitions)).cast("int")
        )
        write_once(placed.select(
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            "out_partition",
            "key",
            "value",
            "timestamp",
        ), f"{output}/data/batch_id={batch_id}")
        write_once(
            msgs.groupBy("partition").agg(F.count(F.lit(1)).alias("messages")).withColumn("batch_id", F.lit(batch_id)),
            f"{output}/_counts/batch={batch_id}",
        )

    return write


def skip_present(messages: DataFrame, checkpoint: str) -> None:
    """Take the messages that are there now as read, unless the checkpoint shows that the relay ran before."""
    if not exists(messages.sparkSession, f"{checkpoint}/offsets"):
        writer = messages.writeStream.format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True)
        with state_on_disk(messages.sparkSession):
            writer.start().awaitTermination()


def start_ledger_landing(
    messages: DataFrame, output: str, checkpoint: str, start: str = "latest", available_now: bool = True
) -> StreamingQuery:
    """Land messages that are numbered by ledger and entry in a topic folder, with an offset for the other relays.

    ``start`` is earliest, or latest for the messages that arrive from now on.  Each micro-batch is a folder of the
    output, ``batch_id=<number>``.
    """
    numbered = messages.dropDuplicates(["topic", "partition", "ledger_id", "entry_id"])
    if start == "latest":
        skip_present(numbered, checkpoint)
    offset = ledger_offset(F.col("ledger_id"), F.col("entry_id")).alias("offset")
    landed = numbered.select("topic", "partition", "ledger_id", "entry_id", offset, "key", "value", "timestamp")
    write = lambda batch, batch_id: write_once(batch, f"{output}/batch_id={batch_id}")
    writer = landed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_on_disk(messages.sparkSession):
        return writer.start()


def start_round_robin_relay(
    messages: DataFrame, output: str, checkpoint: str, partitions: int, start: str = "latest", available_now: bool = True
) -> StreamingQuery:
    """Copy messages to ``partitions`` output partitions in turn, from the ``earliest`` or from the ``latest`` on."""
    if start == "latest":
        skip_present(messages, checkpoint)
    writer = messages.writeStream.foreachBatch(round_robin_batch(output, partitions)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_on_disk(messages.sparkSession):
        return writer.start()


def read_relay_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
