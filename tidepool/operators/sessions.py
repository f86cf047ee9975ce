"""Session windows per key that stay parallel when one key holds a large share of rows.

Level 1 cuts each key's rows into time blocks and runs Spark's ``session_window`` aggregation per
(key, block), giving partial sessions.  A session that crosses a block edge is split there, so
level 2 merges partial sessions: ordered by start, a partial starts a new session exactly when
its start is later than the largest end of all earlier partials of the key (the same rule as for
rows, since every partial is internally connected).

Most partials are too far from the edges of their block to touch a session of another block.  They
stay grouped by (key, block); only those near an edge are brought together per key.  These are few:
their number depends on the blocks and the gap, not on how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: str | Column,
    partial_aggs: Sequence[Column],
    final_aggs: Mapping[str, Column],
    block: Callable[[str], Column],
    longest_gap: str | None = None,
    shuffle_rows: bool = False,
) -> DataFrame:
    """Group rows into sessions per key.

    ``gap`` is a duration string or a per-row interval column (dynamic gaps).  A row joins the open
    session when its time is at most the largest ``time + gap`` seen so far.  ``partial_aggs`` are
    aggregates over rows (named), ``final_aggs`` merge them over partial sessions: an aggregate for
    each column of the result.  ``block(col)`` gives the time block of a timestamp column.  Per-row
    gaps need ``longest_gap``, a duration string that none of them exceeds.  With ``shuffle_rows``
    rows are shuffled as they are and aggregated afterwards, which is less data when
    ``partial_aggs`` hold structs or text.

    The result has ``keys``, ``session_start`` (first time), ``session_end`` (largest time + gap)
    and the final aggregates.
    """
    if longest_gap is None:
        if isinstance(gap, Column):
            raise ValueError("per-row gaps need longest_gap")
        longest_gap = gap
    keys = list(keys)
    rows = df.withColumn("_blk", block(ts))
    if shuffle_rows:
        rows = rows.repartition(*keys, "_blk")
    partial = rows.groupBy(*keys, "_blk", F.session_window(F.col(ts), gap).alias("_sw")).agg(*partial_aggs)
    partial = partial.withColumn("_ps", F.col("_sw.start")).withColumn("_pe", F.col("_sw.end")).drop("_sw")

    # Rows of earlier blocks reach less than the longest gap into this one.
    reached_from = partial.withColumn("_from", F.col("_ps") - F.lit(longest_gap).cast("interval"))
    inside = (block("_from") == F.col("_blk")) & (block("_pe") == F.col("_blk"))
    grouped = reached_from.withColumn("_group", F.when(inside, F.col("_blk"))).drop("_from", "_blk")

    # The windows below share the grouping by key and _group, so partial sessions are shuffled once.
    by_start = Window.partitionBy(*keys, "_group").orderBy("_ps")
    earlier_end = F.max("_pe").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    flagged = grouped.withColumn("_new", F.coalesce(F.col("_ps") > earlier_end, F.lit(True)).cast("long"))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Most sessions are a single partial: windows sort them, which takes less memory than hash tables of them all.
    session = Window.partitionBy(*keys, "_group", "_sid")
    merged = numbered.select(
        *keys,
        "_new",
        F.col("_ps").alias("session_start"),
        F.max("_pe").over(session).alias("session_end"),
        *[agg.over(session).alias(name) for name, agg in final_aggs.items()],
    )
    return merged.filter(F.col("_new") == 1).drop("_new")
