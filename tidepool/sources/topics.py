"""Landed topics: the message frame ``topic, partition, offset, key, value, timestamp, timestampType``.

A topic landed with at-least-once delivery can hold the same message (same topic, partition and
offset) several times.  Every job first reduces the frame to one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]


def unique_messages(frame: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing a message id are identical copies, so removing identical rows is enough; that is
    a hash aggregate with a map-side partial step, so copies are removed before the shuffle.
    """
    return frame.distinct()


def decoded_body(value: str | Column = "value") -> Column:
    """The message body as text: UTF-8, each invalid byte sequence replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def object_text(body: Column) -> Column:
    """True when the body starts like a JSON object (used together with a successful parse)."""
    return body.rlike(r"^\s*\{")
