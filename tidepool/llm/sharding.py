"""Shards of near-equal size: sampled splitters, range partitioning and exact positions.

Rows are ordered by a key.  A size-weighted sample of keys gives quantile splitters, the splitters cut
the key space into many small ranges, and ranges that turn out too large are cut again.  Within a range
each row gets its exact byte position in the whole order, and the position decides the shard.  The
sample therefore only has to spread the work; it does not limit how equal the shards are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.sources.tables import read_table

SHARDS = 16
# Rows that one sort of a range should handle, and how many ranges there are at least.
ROWS_PER_RANGE = 4_000_000
MIN_RANGES = 64
# Sampled keys per range; the sample held by the driver is this times the number of ranges.
SAMPLES_PER_RANGE = 64
# A range above this many times its fair share of the bytes is divided again.
OVERFULL = 2.0
# Equal texts stay in one shard while they take less than this share of a shard.
GROUP_SHARE = 0.02

_TIE_BITS = (1 << 20) - 1


def ordering_key(group, tie):
    """A long that keeps rows of one group next to each other and still tells its members apart."""
    return group.bitwiseAND(F.lit(~_TIE_BITS)).bitwiseOR(F.xxhash64(tie).bitwiseAND(F.lit(_TIE_BITS)))


def weighted_sample(rows: DataFrame, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys drawn with a chance in proportion to ``_size``: one draw per ``step`` bytes on average.

    The draw depends on the row alone, so a repeated task draws the same keys.
    """
    chance = F.pmod(F.xxhash64("_key", "_tie", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.select("_key", F.floor(F.col("_size") / F.lit(float(step)) + chance).alias("n")).filter("n > 0")
    found = drawn.groupBy("_key").agg(F.sum("n").alias("n")).toPandas().sort_values("_key")
    return found["_key"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def quantile_splitters(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` keys that cut the weighted sample into equal parts."""
    if not len(keys):
        return keys
    reached = np.cumsum(weights)
    targets = reached[-1] * np.arange(1, parts) / parts
    return np.unique(keys[np.searchsorted(reached, targets)])


def with_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype("int32"))

    return rows.withColumn("_range", range_of("_key"))


def _measure(rows: DataFrame) -> pd.DataFrame:
    sums = rows.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return sums.toPandas().sort_values("_range", ignore_index=True)


def balanced_ranges(rows: DataFrame, total: int, ranges: int) -> tuple[DataFrame, pd.DataFrame]:
    """``rows`` with a ``_range``, and the bytes and rows of each range; overfull ranges are divided."""
    splitters = quantile_splitters(*weighted_sample(rows, total / (ranges * SAMPLES_PER_RANGE)), ranges)
    ranged = with_range(rows, splitters)
    measured = _measure(ranged)
    fair = total / ranges
    while True:
        overfull = measured[measured["bytes"] > OVERFULL * fair]
        if overfull.empty:
            return ranged, measured
        inside = ranged.filter(F.col("_range").isin([int(r) for r in overfull["_range"]]))
        keys, weights = weighted_sample(inside, fair / SAMPLES_PER_RANGE)
        owner = np.searchsorted(splitters, keys, side="right")
        finer = [splitters]
        for number, size in zip(overfull["_range"], overfull["bytes"], strict=True):
            own = owner == number
            finer.append(quantile_splitters(keys[own], weights[own], int(size // fair) + 1))
        finer = np.unique(np.concatenate(finer))
        if len(finer) == len(splitters):  # only single large rows are left
            return ranged, measured
        splitters = finer
        ranged = with_range(rows, splitters)
        measured = _measure(ranged)


def shard_by_size(
    items: DataFrame,
    group: str,
    tie: str,
    size: str,
    shards: int = SHARDS,
    rows_per_range: int = ROWS_PER_RANGE,
    min_ranges: int = MIN_RANGES,
    group_share: float = GROUP_SHARE,
) -> DataFrame:
    """``items`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2... within the shard).

    ``group`` is a long shared by rows that belong together, ``tie`` tells rows of one group apart and
    ``size`` is a positive number of bytes.  Shards differ by at most one row's size plus
    ``group_share`` of a shard: a group below that share stays whole, a larger one is divided.
    Null groups and ties are values like any other; repeated rows get slots of their own.  Existing
    columns named ``shard`` or ``slot`` are replaced.  An empty input gives an empty result.
    """
    kept = [c for c in items.columns if c not in ("shard", "slot")]
    rows = items.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        ordering_key(F.coalesce(F.col(group), F.lit(0)), F.col(tie)).alias("_key"),
        F.col(tie).alias("_tie"),
        F.col(size).cast("long").alias("_size"),
    )
    rows = written(rows, "shard-keys")
    total, count = rows.agg(F.sum("_size"), F.count(F.lit(1))).first()
    if not count:
        return items.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranged, measured = balanced_ranges(rows, total, max(min_ranges, -(-count // rows_per_range)))

    # The table of ranges has one row per range, so it fits into every task.
    measured["_bytes_before"] = measured["bytes"].cumsum() - measured["bytes"]
    measured["_rows_before"] = measured["rows"].cumsum() - measured["rows"]
    starts = items.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in measured[["_range", "_bytes_before", "_rows_before"]].itertuples(index=False)],
        "_range int, _bytes_before long, _rows_before long",
    )
    order = Window.partitionBy("_range").orderBy("_key", "_tie")
    same = Window.partitionBy("_range", F.col("_key").bitwiseAND(F.lit(~_TIE_BITS)))
    placed = (
        ranged.withColumn("_through", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_index", F.row_number().over(order))
        .withColumn("_group_bytes", F.sum("_size").over(same))
        .withColumn("_group_start", F.min(F.col("_through") - F.col("_size")).over(same))
        .join(F.broadcast(starts), "_range")
    )
    whole = F.col("_group_bytes") <= F.lit(group_share * total / shards)
    position = F.col("_bytes_before") + F.when(whole, F.col("_group_start")).otherwise(F.col("_through") - F.col("_size"))
    placed = written(
        placed.select(
            "_row",
            F.floor(position * F.lit(shards) / F.lit(total)).cast("int").alias("shard"),
            (F.col("_rows_before") + F.col("_index") - 1).alias("_index"),
        ),
        "shard-positions",
    )
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *[F.col("_row").getField(c).alias(c) for c in kept],
        "shard",
        (F.col("_index") - F.col("_first")).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal text bytes, equal texts next to each other."""
    text = F.col("text")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    return shard_by_size(documents, group="group", tie="doc_id", size="size").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
