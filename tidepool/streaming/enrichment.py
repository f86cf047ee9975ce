"""Enrichment from a changing dimension on streams.

Two queries share a folder: the dimension query appends every usable country message (a version)
to a versions folder; the event query enriches each micro-batch of events as of each event's time
against the versions written so far (``plans.users.enrich_as_of``), writing results by batch id.
Both keep their progress in checkpoints, so either can stop and resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.topics import country_fields, user_event_fields
from tidepool.plans.users import enrich_as_of
from tidepool.sources.streams import once_per_message
from tidepool.sources.topics import decoded_body
from tidepool.streaming.state import state_on_disk
from tidepool.streaming.versioned import exists, write_once

VERSIONS_SCHEMA = "countryCode string, countryName string, population long, timestamp timestamp, partition int, offset long"


def country_versions_stream(messages: DataFrame) -> DataFrame:
    parsed = country_fields(once_per_message(messages).select("partition", "offset", "timestamp", decoded_body("value").alias("body")))
    return parsed.where(F.col("is_object") & F.col("countryCode").isNotNull()).select(
        "countryCode", "countryName", "population", "timestamp", "partition", "offset"
    )


def start_dimension_updates(messages: DataFrame, versions: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = country_versions_stream(messages).writeStream.format("parquet").option("path", versions).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    # The places of all messages ever passed on would not fit into memory.
    with state_on_disk(messages.sparkSession):
        return writer.start()


def enrich_batches(spark: SparkSession, versions: str, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        landed = f"{output}/_input/batch_id={batch_id}"
        write_once(batch, landed)
        events = spark.read.parquet(landed)
        # Before the first dimension message there is no folder; any other fault must stop the query.
        dims = spark.read.schema(VERSIONS_SCHEMA).parquet(versions) if exists(spark, versions) else spark.createDataFrame([], VERSIONS_SCHEMA)
        write_once(enrich_as_of(events, dims), f"{output}/batch_id={batch_id}")

    return write


def start_event_enrichment(
    spark: SparkSession, messages: DataFrame, versions: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    events = user_event_fields(once_per_message(messages).select("partition", "offset", "timestamp", decoded_body("value").alias("body")))
    events = events.where("is_event").select("partition", "offset", "timestamp", "userId", "countryCode")
    writer = events.writeStream.foreachBatch(enrich_batches(spark, versions, output)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    # The places of all messages ever passed on would not fit into memory.
    with state_on_disk(messages.sparkSession):
        return writer.start()
