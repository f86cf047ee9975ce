"""Writing results to folders: Parquet tables, text files and topic-shaped message folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_topic_folder(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A folder shaped like a topic: one Parquet row per message with ``key`` and ``value``.

    The caller supplies at least ``value``; a missing ``key`` is written as null.
    """
    from pyspark.sql import functions as F

    if "key" not in df.columns:
        df = df.withColumn("key", F.lit(None).cast("binary"))
    df.write.mode(mode).parquet(path)
    return path


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
