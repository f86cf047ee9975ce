"""The caller's columns, kept apart from those that an operator works with."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, without: Collection[str] = ()) -> Column:
    """All columns of ``rows`` but some, as one column named ``row``."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in without]
    return F.struct(*columns or [F.lit(0)]).alias("row")


def unpacked(rows: DataFrame, without: Collection[str] = ()) -> list[Column]:
    """The columns that ``packed`` put into ``row``."""
    return [F.col("row").getField(c).alias(c) for c in rows.columns if c not in without]
