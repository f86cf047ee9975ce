"""Continuously updated word counts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.words import generated_words, word_counts
from tidepool.session import prepare
from tidepool.sources.streams import BATCH_BYTES
from tidepool.streaming.versioned import version_writer


def word_count_file_stream(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES, available_now: bool = True
) -> StreamingQuery:
    """Count words of text files as they arrive under ``input_dir``.

    The file source records processed files in the checkpoint and the counts live in the
    aggregation state, so a restarted query neither loses nor double-counts a file.  Each
    micro-batch writes the complete counts as a new version under ``output_dir``.
    """
    prepare(spark)
    lines = (
        spark.readStream.format("text")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    counts = word_counts(lines, "value")
    writer = counts.writeStream.outputMode("complete").foreachBatch(version_writer(output_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def start_generated_words(
    spark: SparkSession, rows: int, output_dir: str, checkpoint: str, rows_per_second: int = 5, seed: int = 7, rows_per_batch: int | None = None
) -> StreamingQuery:
    """Keep counts of random words that are generated at a fixed rate, until there are ``rows``.

    By default the words come in real time.  With ``rows_per_batch``, the query makes one micro-batch of as many rows
    without waiting, whose timestamps keep to the rate, and stops; started again, it goes on with the next ones.
    """
    prepare(spark)
    if rows_per_batch is None:
        numbers = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
        trigger = {"processingTime": "1 second"}
    else:
        options = {"rowsPerBatch": rows_per_batch, "advanceMillisPerBatch": max(1, rows_per_batch * 1000 // rows_per_second)}
        numbers = spark.readStream.format("rate-micro-batch").options(**options).load()
        trigger = {"availableNow": True}
    counts = generated_words(numbers.filter(F.col("value") < rows), seed).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(version_writer(output_dir)).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()
