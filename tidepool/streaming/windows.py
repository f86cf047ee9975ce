"""Event-time windows on streams: counts that late events correct, and whole windows for user code."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.functions.topics import user_event_fields
from tidepool.sources.streams import once_per_message
from tidepool.sources.topics import decoded_body
from tidepool.streaming.state import state_on_disk
from tidepool.streaming.versioned import write_once


def user_window_counts_stream(messages: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Events per user and tumbling window from a user-event message stream.

    Every event counts, however late.  The counts of all windows stay in the query's state for that.
    """
    bodies = once_per_message(messages).select("timestamp", decoded_body("value").alias("body"))
    events = user_event_fields(bodies).where(F.col("is_event") & F.col("userId").isNotNull())
    return (
        events.groupBy("userId", F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("userId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    )


def start_window_counts(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the windows that each micro-batch changed, with their new counts, under the batch's number."""
    write = lambda batch, batch_id: write_once(batch, f"{output}/batch_id={batch_id}")
    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(counts.sparkSession):
        return writer.start()


def latest_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """The last count that was given for each window."""
    changes = spark.read.parquet(output)
    return changes.groupBy("userId", "window_start", "window_end").agg(F.max_by("events", "batch_id").alias("events"))


def closed_windows(rows: DataFrame, keys: Sequence[str], ts: str, size: str, columns: Sequence[str]) -> DataFrame:
    """``keys, window_start, window_end, rows`` of a stream in time order, as soon as the time passes a window's end.

    ``rows`` lists ``columns`` of all rows in the window.  The watermark has no delay, so a row that comes after its
    window closed is dropped, and Spark reports it in the progress of the query.
    """
    grouped = rows.withWatermark(ts, "0 seconds").groupBy(*keys, F.window(ts, size).alias("w"))
    found = grouped.agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return found.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")


def describe_windows(windows: DataFrame, describe: Callable[[dict], tuple], output_ddl: str) -> DataFrame:
    """The windows with what the user function ``describe`` says about each, in place of their rows.

    It gets the keys, the bounds and the rows by name, and returns the values of ``output_ddl``.
    """
    carried = [c for c in windows.columns if c != "rows"]
    results = StructType.fromDDL(output_ddl)
    schema = StructType([*windows.select(*carried).schema.fields, *results.fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [describe(row) for row in batch.to_dict("records")]
            columns = zip(*found, strict=True) if found else [[] for _ in results]
            values = {f.name: pd.Series(list(column), dtype=object) for f, column in zip(results, columns, strict=True)}
            yield batch[carried].reset_index(drop=True).assign(**values)

    return windows.mapInPandas(run, schema)
