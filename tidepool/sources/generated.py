"""Seeded, partition-independent random columns for table generators.

Every random value is a hash of ``(seed, row id, field)``, so the same seed and row ids give the
same rows however the work is split into tasks.  Values that must come from real data are drawn
from a *pool*: the distinct values of a column, numbered 0..size-1 in a seeded hash order, and
looked up by index with an equi-join (no pairing of every row with every value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def uniform_long(seed: int, field: str, row: Column, low: int, high: int) -> Column:
    """An integer in [low, high] drawn from a hash of (seed, field, row)."""
    return F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row), F.lit(high - low + 1))


def indexed_pool(spark: SparkSession, values: DataFrame, column: str, seed: int) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``column`` numbered in seeded hash order: ``(value, idx)`` and the size."""
    distinct = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    ordered = distinct.orderBy(F.xxhash64(F.lit(seed), F.col("value")), F.col("value"))
    indexed = ordered.rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[1]))
    pool = spark.createDataFrame(indexed, f"value {values.schema[column].dataType.simpleString()}, idx long")
    size = pool.count()
    return pool, size


def draw_from_pool(rows: DataFrame, pool: DataFrame, size: int, seed: int, field: str, out: str, fallback: Column) -> DataFrame:
    """Attach to every row a value drawn from ``pool`` (or ``fallback`` when the pool is empty)."""
    if size == 0:
        return rows.withColumn(out, fallback)
    picked = rows.withColumn(f"_i_{out}", uniform_long(seed, field, F.col("seq"), 0, size - 1))
    named = pool.select(F.col("value").alias(out), F.col("idx").alias(f"_i_{out}"))
    return picked.join(named, f"_i_{out}", "left").drop(f"_i_{out}")


def random_digits(seed: int, field: str, row: Column, count: int) -> Column:
    """A string of ``count`` decimal digits."""
    parts = [F.lpad(F.pmod(F.xxhash64(F.lit(seed), F.lit(f"{field}{k}"), row), F.lit(10**9)).cast("string"), 9, "0") for k in range((count + 8) // 9)]
    return F.substring(F.concat(*parts), 1, count)


def random_text(seed: int, field: str, row: Column, length: int) -> Column:
    """A string of ``length`` hexadecimal characters."""
    blocks = (length + 63) // 64
    parts = [F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit(field), row.cast("string"), F.lit(str(k))), 256) for k in range(blocks)]
    return F.substring(F.concat(*parts), 1, length) if length > 0 else F.lit("")


def indexed_pools(spark: SparkSession, values: DataFrame, seed: int) -> tuple[DataFrame, dict[str, int]]:
    """Several pools at once from a ``(field, value)`` frame: one seeded ordering and numbering
    pass for all fields.  Returns ``(field, value, idx)`` with idx counted per field, and the
    size of each field's pool."""
    distinct = values.where(F.col("value").isNotNull()).distinct()
    ordered = distinct.orderBy("field", F.xxhash64(F.lit(seed), F.col("value")), F.col("value"))
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[0][1], pair[1]))
    pools = spark.createDataFrame(numbered, f"field string, value {values.schema['value'].dataType.simpleString()}, gidx long")
    bounds = {r["field"]: (r["lo"], r["n"]) for r in pools.groupBy("field").agg(F.min("gidx").alias("lo"), F.count(F.lit(1)).alias("n")).collect()}
    offsets = F.create_map(*[x for f, (lo, _) in bounds.items() for x in (F.lit(f), F.lit(lo))]) if bounds else None
    if offsets is None:
        return spark.createDataFrame([], "field string, value string, idx long"), {}
    pools = pools.select("field", "value", (F.col("gidx") - offsets[F.col("field")]).alias("idx"))
    return pools, {f: n for f, (_, n) in bounds.items()}
