"""Typed fields of the user event and country dimension topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.contacts import INTEGER_TYPES, text_at
from tidepool.functions.json_fields import with_json_object


def user_event_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Append ``is_event, userId, countryCode`` parsed from a user event body; only JSON text counts as text."""
    staged = with_json_object(df, body, "_u")
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.col("_u").isNotNull().alias("is_event"),
        text_at(F.col("_u"), "$.userId").alias("userId"),
        text_at(F.col("_u"), "$.countryCode").alias("countryCode"),
    )


def json_integer_at(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer (not text), else null."""
    raw = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(raw).isin(*INTEGER_TYPES), F.try_variant_get(raw, "$", "bigint"))


def country_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Append ``countryCode`` (string or null), ``countryName`` (string or null) and ``population``
    (JSON integer or null) parsed from a country dimension body; ``is_object`` marks parsed objects."""
    staged = with_json_object(df, body, "_d")
    d = F.col("_d")
    return staged.select(
        *[F.col(c) for c in df.columns],
        d.isNotNull().alias("is_object"),
        text_at(d, "$.countryCode").alias("countryCode"),
        text_at(d, "$.countryName").alias("countryName"),
        json_integer_at(d, "$.population").alias("population"),
    )
