"""Readers for the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import SPREAD_TASK_BYTES, TASK_BYTES, lower_size, prepare, spread_shuffles


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan because callers only select and filter
    declaratively on the returned frame.
    """
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``read_table`` for a large table whose rows are all shuffled: the number of tasks and partitions follows its size."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    spread_shuffles(spark, files.getContentSummary(place).getLength())
    for setting in TASK_BYTES:
        lower_size(spark, setting, SPREAD_TASK_BYTES)
    return read_table(spark, data_dir, name)
