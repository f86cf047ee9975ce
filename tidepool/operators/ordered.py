"""Order-dependent aggregates per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a key
with a third of the data becomes a third of the job in a single task.  Here the ordered rows of a
key are cut into *blocks* by a caller-supplied expression that never decreases along the order
(for example ``seq div 1048576`` or an hour of event time):

1. Each (key, block) is scanned on its own: the running aggregate inside the block.
2. Each (key, block) is also reduced to one row (map-side partial aggregation first).
3. A window over those per-block rows gives, for each block, the aggregate of all earlier blocks
   of the key (the carry).  This table has one row per block, not per input row.
4. The carry is joined back on (key, block) and combined with the in-block value.

Every step is a built-in aggregate or window, so the plan stays inside whole-stage code generation.
The largest single task holds one block of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How the running value of a kind is built from its per-row input, per-block totals and carries.
_ROW_FN = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "last": lambda c: F.last(c, ignorenulls=True)}
_CARRY_FN = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min, "last": lambda c: F.last(c, ignorenulls=True)}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind in ("sum", "count"):
        if kind == "count":
            return local + F.coalesce(carry, F.lit(0))
        return F.when(local.isNull(), carry).when(carry.isNull(), local).otherwise(local + carry)
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "last":
        return F.coalesce(local, carry)
    return F.least(local, carry)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggs: Sequence[tuple[str, str, str | Column]],
    block: Column,
    with_previous: bool = False,
) -> DataFrame:
    """Add running aggregates per key along ``order`` (inclusive of the current row).

    ``aggs`` lists ``(output_name, kind, column)`` with kind one of sum, count, max, min, last (the
    latest non-null value); nulls are skipped as in SQL aggregates (a running sum over only nulls
    is null).  With ``with_previous``
    each output also gets ``<name>_prev``: the value after the previous row of the key (null for a
    key's first row).  ``order`` must be unique within a key for a deterministic result.
    """
    keys = list(keys)
    staged = df.withColumn("_blk", block)
    for name, _kind, col in aggs:
        staged = staged.withColumn(f"_in_{name}", F.col(col) if isinstance(col, str) else col)

    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [_ROW_FN[kind](F.col(f"_in_{name}")).over(running).alias(f"_loc_{name}") for name, kind, _ in aggs]
    local = staged.select("*", *local_cols)
    if with_previous:
        local = local.select(
            "*",
            F.row_number().over(in_block).alias("_rn"),
            *[F.lag(f"_loc_{name}").over(in_block).alias(f"_lag_{name}") for name, _, _ in aggs],
        )

    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])

    def block_total(kind: str, col: Column) -> Column:
        if kind == "last":
            return F.max_by(col, F.when(col.isNotNull(), order_struct))
        return _ROW_FN[kind](col)

    per_block = staged.groupBy(*keys, "_blk").agg(
        *[block_total(kind, F.col(f"_in_{name}")).alias(f"_tot_{name}") for name, kind, _ in aggs]
    )
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *keys,
        "_blk",
        *[_CARRY_FN[kind](F.col(f"_tot_{name}")).over(earlier).alias(f"_car_{name}") for name, kind, _ in aggs],
    )
    carry = carry.select(*[F.col(k).alias(f"_ck_{k}") for k in keys], F.col("_blk").alias("_cblk"), *[f"_car_{n}" for n, _, _ in aggs])

    # Null-safe on the block too, so no not-null filter is inferred below the join: both branches
    # then share their input plan and Spark reuses its exchanges instead of reading twice.
    cond = local["_blk"].eqNullSafe(carry["_cblk"])
    for k in keys:
        cond = cond & local[k].eqNullSafe(carry[f"_ck_{k}"])
    # There may be as many blocks as rows, so the carries are never sent whole to every task.
    joined = local.join(carry.hint("merge"), cond, "inner")

    outputs = []
    for name, kind, _ in aggs:
        loc, car = F.col(f"_loc_{name}"), F.col(f"_car_{name}")
        outputs.append(_combine(kind, loc, car).alias(name))
        if with_previous:
            prev_in_block = _combine(kind, F.col(f"_lag_{name}"), car)
            outputs.append(F.when(F.col("_rn") == 1, car).otherwise(prev_in_block).alias(f"{name}_prev"))
    return joined.select(*[F.col(c) for c in df.columns], *outputs)


def preceding_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    preceding: int,
    out: str,
    kind: str,
    block: Column,
) -> DataFrame:
    """``kind`` (max, min or sum) of ``value`` over the current row and the ``preceding`` rows before it
    per key, in ``order`` (a ROWS frame).

    Rows are split into blocks as in :func:`running_aggregates`.  Each block receives, as extra
    "halo" rows, the last ``preceding`` rows of the key from earlier blocks, found from a small
    table holding the last ``preceding`` rows of every (key, block).
    """
    keys = list(keys)
    order = list(order)
    cols = df.columns
    staged = df.withColumn("_blk", block).withColumn("_halo", F.lit(False))
    desc = Window.partitionBy(*keys, "_blk").orderBy(*[F.col(c).desc() for c in order])
    tail = staged.withColumn("_rd", F.row_number().over(desc)).filter(F.col("_rd") <= preceding).drop("_rd")

    by_key = Window.partitionBy(*keys).orderBy(*order)
    first_of_block = Window.partitionBy(*keys, "_blk").orderBy(*order)
    row = F.struct(*[F.col(c) for c in cols])
    lags = [F.lag(row, i).over(by_key).alias(f"_h{i}") for i in range(1, preceding + 1)]
    halos = (
        tail.select(*keys, "_blk", F.row_number().over(first_of_block).alias("_fr"), *lags)
        .filter(F.col("_fr") == 1)
        .select("_blk", F.explode(F.array(*[F.col(f"_h{i}") for i in range(1, preceding + 1)])).alias("_r"))
        .filter(F.col("_r").isNotNull())
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols], "_blk", F.lit(True).alias("_halo"))
    )
    combined = staged.unionByName(halos)
    frame = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    return (
        combined.select("*", _ROW_FN[kind](F.col(value)).over(frame).alias(out))
        .filter(~F.col("_halo"))
        .select(*cols, out)
    )


def seq_block(column: str, size: int) -> Column:
    """Blocks of ``size`` consecutive values of an integer ordering column."""
    return F.floor(F.col(column) / F.lit(size)).cast("long")


def time_block(column: str, seconds: int) -> Column:
    """Blocks of ``seconds`` of event time."""
    return F.floor(F.unix_micros(F.col(column)) / F.lit(seconds * 1_000_000)).cast("long")
