"""Python functions that run as vectorized (Arrow-batched) Spark UDFs and table functions.

These stand for code a user brings to a job: Spark hands each function whole column batches,
so the per-row work is the user's own logic and nothing else.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


def _increment_tel(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return text
    if isinstance(doc, dict):
        tel = doc.get("tel")
        if isinstance(tel, int) and not isinstance(tel, bool):
            doc["tel"] = tel + 1
            return json.dumps(doc, ensure_ascii=False)
    return text


@pandas_udf(T.StringType())
def increment_tel(data: pd.Series) -> pd.Series:
    """Add 1 to the integer ``tel`` of a JSON document, keeping every other key; other text unchanged."""
    return data.map(_increment_tel, na_action="ignore").astype(object).where(data.notna(), None)


def _country_of(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    addr = doc.get("addr")
    country = addr.get("country") if isinstance(addr, dict) else None
    return country if isinstance(country, str) else None


@pandas_udf(T.StructType([T.StructField("id", T.LongType()), T.StructField("country", T.StringType())]))
def contact_row_to_country(rows: pd.DataFrame) -> pd.DataFrame:
    """A whole contact row in, a row of its id and nested country out."""
    return pd.DataFrame({"id": rows["id"], "country": [_country_of(t) for t in rows["data"]]})


@pandas_udf(T.BooleanType())
def mentions_land(data: pd.Series) -> pd.Series:
    """User predicate: the raw text contains ``land`` (case-sensitive); null never matches."""
    return data.fillna("").str.contains("land", regex=False).astype(bool)


@udtf(returnType=T.StructType([T.StructField("f0", T.LongType()), T.StructField("f1", T.StringType())]), useArrow=True)
class ContactCity:
    """User table function: one (id, city) row for a contact whose data is a JSON object."""

    def eval(self, contact_id, data):
        if data is None:
            return
        try:
            doc = json.loads(data)
        except ValueError:
            return
        if not isinstance(doc, dict):
            return
        addr = doc.get("addr")
        city = addr.get("city") if isinstance(addr, dict) else None
        yield contact_id, city if isinstance(city, str) else None


def register_functions(spark) -> None:
    """Make the user functions callable from SQL: ``increment_tel(data)``, ``mentions_land(data)``
    and the table function ``contact_city(id, data)``."""
    spark.udf.register("increment_tel", increment_tel)
    spark.udf.register("mentions_land", mentions_land)
    spark.udtf.register("contact_city", ContactCity)
