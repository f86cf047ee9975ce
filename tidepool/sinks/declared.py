"""Declared sink tables: a schema and location registered in the catalog, filled by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def declare_table(spark: SparkSession, name: str, ddl: str, location: str) -> str:
    """Register a Parquet table with columns ``ddl`` stored at ``location``.

    The catalog name is ``name`` followed by a suffix unique to this declaration, so an existing
    table of the same name is never touched; the full name is returned.
    """
    import uuid

    full = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet LOCATION '{location}'")
    return full


def insert_into(df: DataFrame, table: str) -> None:
    """Append rows to a declared table; columns match by position, as in ``INSERT INTO``."""
    df.write.insertInto(table)
