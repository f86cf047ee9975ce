"""A sink for updating results: each micro-batch writes the complete result as a new version.

Writing is keyed by the batch id, so a batch replayed after a failure overwrites its own version
instead of adding a copy; readers take the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.tables.upsert import finished_versions


def exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (it holds ``_SUCCESS``)."""
    return exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str) -> None:
    """Write the output of one micro-batch to its own folder.

    A batch that is replayed after it already committed is skipped; only the leftovers of an
    attempt of the same batch that did not finish are replaced.
    """
    if committed(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(path)


def version_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{root}/v={batch_id:06d}")

    return write


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    versions = finished_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/v={versions[-1]:06d}")
