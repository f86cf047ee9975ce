"""Intermediate tables of multi-step operators, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import job_dir


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    The table cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and
    every later pass sees the same rows.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, step)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stored(parts: Iterable[DataFrame], path: str, spark: SparkSession) -> DataFrame:
    """The rows of all parts, written one after another.  Each part's shuffle files are removed when it is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        for part in parts:
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.set(name, before)
    return spark.read.schema(part.schema).parquet(path)


def written_in_turn(parts: Sequence[DataFrame], step: str) -> DataFrame:
    """``written`` for the union of ``parts``; the disk holds the shuffles of one part at a time."""
    spark = parts[0].sparkSession
    return _stored(parts, f"{job_dir(spark, step)}/rows", spark)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A form of ``written`` for tables that are needed only within the ``with`` block; its end removes them."""
    folder = job_dir(spark, "scratch")
    try:
        yield lambda df, step: _stored([df], f"{folder}/{step}", spark)
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
