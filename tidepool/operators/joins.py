"""Joins with a small side: broadcast only behind a measured size, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is copied to every task; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    Counting runs the (small) side once; the hint then makes the whole table available to every
    task before the large side is joined, so the large side is never shuffled.
    """
    rows = small.count()
    return F.broadcast(small) if rows <= max_rows else small
