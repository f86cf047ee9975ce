"""Relay jobs: read a landed topic as a stream and write a transformed copy to a topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import job_dir
from tidepool.sources.streams import landed_topic_stream, once_per_message
from tidepool.streaming.relays import start_classified_relay, start_round_robin_relay, start_uppercase_relay


def _run_twice(start, spark: SparkSession, job: str) -> str:
    """Run a relay to the end of its input, then again from its checkpoint (a restart)."""
    base = job_dir(spark, job)
    for _ in range(2):
        query = start(f"{base}/out", f"{base}/checkpoint")
        query.awaitTermination()
    return f"{base}/out"


def relay_classified_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously classify the person topic into JSON output messages, resuming from a checkpoint."""
    out = _run_twice(
        lambda o, c: start_classified_relay(once_per_message(landed_topic_stream(spark, data_dir, "person_feed")), o, c),
        spark,
        "relay-classified",
    )
    return spark.read.parquet(out).select("source_partition", "source_offset", "value")


def relay_topic_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously copy the user event topic with upper-cased bodies."""
    out = _run_twice(
        lambda o, c: start_uppercase_relay(once_per_message(landed_topic_stream(spark, data_dir, "user_feed")), o, c),
        spark,
        "relay-upper",
    )
    return spark.read.parquet(out).select("source_partition", "source_offset", "key", "value")


def relay_topic_copy(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Relay the person topic unchanged, spreading messages round-robin over ``partitions``."""
    out = _run_twice(
        lambda o, c: start_round_robin_relay(once_per_message(landed_topic_stream(spark, data_dir, "person_feed")), o, c, partitions, start="earliest"),
        spark,
        "relay-copy",
    )
    return spark.read.parquet(f"{out}/data").select("source_partition", "source_offset", "out_partition", "key", "value", "timestamp")
