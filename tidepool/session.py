"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidepool", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs expect: UTC time, adaptive execution, Arrow transfer."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    ship_package(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All event-time logic is defined in UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or already set on the context).  When
    nothing is configured, as in a local test session, a private folder is created and registered
    as the checkpoint folder so that later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}") if "://" not in base else f"{base}/{job}-{uuid.uuid4().hex[:12]}"
    return path


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session plans with."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (user functions, pandas steps, state).

    When the package is not installed on the workers, a zip of it is written once per context to
    the shared folder (through the cluster's file system) and added to the context's Python
    files.  Clusters that install the package need nothing from this.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{job_dir(spark, 'python-package')}/tidepool.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)


# Rows that Spark hands to a Python worker at once; rows may hold whole documents, so these are few.
ARROW_BATCH_ROWS = 1_000


# The most bytes that one task reads of files, or gets of a shuffle's small partitions together.  Spark's own limits are
# four times as high, and packed rows take many times their size in the memory of an aggregate.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}


# A shuffle gets a partition for each share of this size that its table has in storage.  Rows take several times as much
# when shuffled, and adaptive execution puts small partitions together but does not cut large ones.
STORED_SHARE = 4 << 20


# The most bytes of either kind for a table whose rows are all shuffled: a task holds its distinct rows in memory, at ten
# times their size in storage.
SPREAD_TASK_BYTES = 8 << 20


def spread_shuffles(spark: SparkSession, stored: int) -> None:
    """Let shuffles begin with enough partitions for a table of ``stored`` bytes, so that no task grows with the table."""
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    shares = -(-stored // STORED_SHARE)
    if shares > int(spark.conf.get(name, None) or default_parallelism(spark)):
        spark.conf.set(name, str(shares))


def byte_size(setting: str) -> int:
    """The bytes that a size setting such as ``64MB``, ``16m`` or ``1024`` stands for."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def lower_size(spark: SparkSession, name: str, limit: int) -> None:
    """Let the size setting ``name`` be ``limit`` bytes at most."""
    if byte_size(spark.conf.get(name)) > limit:
        spark.conf.set(name, str(limit))


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: UTC session time, small tasks and Arrow batches, an importable package on workers."""
    use_utc(spark)
    # A JSON object that repeats a key is still one; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(batch_rows)) > ARROW_BATCH_ROWS:
        spark.conf.set(batch_rows, str(ARROW_BATCH_ROWS))
    for name, limit in TASK_BYTES.items():
        lower_size(spark, name, limit)
    ship_package(spark)
