"""Extracting typed fields from JSON text with one parse per value.

``from_json`` with a struct of the wanted fields parses each document once and prunes the rest.
A corrupt-record column tells a document that is not a JSON object (truncated text, an array,
a bare string or ``null``) apart from an object that merely lacks the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt"


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``fields_ddl`` plus a ``_corrupt`` marker field."""
    return F.from_json(
        text,
        f"{fields_ddl}, {CORRUPT} string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT},
    )


def is_object(parsed: Column, text: Column) -> Column:
    """True when the text parsed as a JSON object (not an array, scalar, ``null`` or broken text)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & is_json_object(text)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, with nothing before or behind it.

    Parsers stop at the end of the first value.  Text behind it breaks the array or the object that the text is
    put into here; a second value only fits into the array, so both are tried.
    """
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & in_array & alone


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``, the column ``text`` parsed as exactly one JSON object, or null.

    The value passes through an explode of one element, so Spark parses each text once instead of once per use.
    """
    doc = F.when(is_json_object(F.col(text)), F.try_parse_json(F.col(text)))
    return df.select("*", F.explode(F.array(doc)).alias(out))


# A decimal number as text: digits with an optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def from_csv_value(value: Column, ddl: str) -> Column:
    """Decode a CSV message value (double-quote quoting, doubled inner quotes) into a struct."""
    return F.from_csv(value, ddl, {"quote": '"', "escape": '"', "nullValue": "\\N"})
