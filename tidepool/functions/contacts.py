"""Fields of a contact document ``{"name": .., "tel": .., "addr": {"country": .., "city": ..}}``.

The document is parsed once into a variant; each field is then read by path with its JSON type
checked, so a number where text is expected, or an object where a number is expected, reads as
null rather than as its JSON text.  Broken, null or non-object text yields no fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json_fields import with_json_object

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def text_at(doc: Column, path: str) -> Column:
    """The string at ``path``, or null when missing, null or not a JSON string."""
    raw = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.variant_get(raw, "$", "string"))


def integer_at(doc: Column, path: str) -> Column:
    """The value at ``path`` as bigint when it is a JSON integer or a string of digits, else null."""
    raw = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(raw)
    as_text = F.variant_get(raw, "$", "string")
    return F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(raw, "$", "bigint")).when(
        (kind == "STRING") & as_text.rlike(r"^[0-9]+$"), as_text.try_cast("bigint")
    )


def contact_fields(df: DataFrame, data: str = "data") -> DataFrame:
    """Append ``name, tel, country, city`` and ``is_object`` parsed from the JSON column ``data``."""
    staged = with_json_object(df, data, "_doc")
    d = F.col("_doc")
    return staged.select(
        *[F.col(c) for c in df.columns],
        text_at(d, "$.name").alias("name"),
        integer_at(d, "$.tel").alias("tel"),
        text_at(d, "$.addr.country").alias("country"),
        text_at(d, "$.addr.city").alias("city"),
        d.isNotNull().alias("is_object"),
    )
