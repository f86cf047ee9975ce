"""Removal of repeated passages: windows of three consecutive lines that occurred before.

A passage can stand anywhere in a paragraph, so long lines are wrapped after punctuation first; a passage then
wraps alike wherever it stands.  Every run of three lines is hashed, or of more where wrapped lines are short.  A window that occurs more than once in the
whole corpus stays at its first place, in order of document id and position; at every later place its lines are
covered.  Covered lines of overlapping windows merge, and what is left of the text keeps its order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.columns import packed
from tidepool.llm.storage import written
from tidepool.sources.tables import read_table

WINDOW_LINES = 3
# Shorter windows are common phrases and take in more lines, unless the text itself ends their lines.
MIN_BYTES = 60
# Lines end behind a line break, and behind one of these marks and a space.
MARKS = ".,;:!?"
# Lines also end behind these marks and a space, if there is one; many scripts write none.
WIDE_MARKS = "。、！？，；：．｡､،؛؟۔।॥။၊។።፣"

_WIDE_BYTES = "|".join(WIDE_MARKS).encode()
_WIDE_END = re.compile(b"(?:%b)(?: |(?![ \n]|%b))" % (_WIDE_BYTES, _WIDE_BYTES))
_IS_MARK = np.isin(np.arange(256), list(MARKS.encode()))
_TEXTS_AT_ONCE = 512


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends; the last one ends with the text."""
    codes = np.frombuffer(text, np.uint8)
    ends = codes == ord("\n")
    ends[1:] |= (codes[1:] == ord(" ")) & _IS_MARK[codes[:-1]]
    if not text.isascii():
        ends[[match.end() - 1 for match in _WIDE_END.finditer(text)]] = True
    return np.append(np.flatnonzero(ends) + 1, len(text))


def _mixed(windows: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Hashes of windows with one more line each."""
    windows = (windows ^ lines) * np.uint64(0x9E3779B97F4A7C15)
    return windows ^ (windows >> np.uint64(29))


def text_windows(text: bytes, window_lines: int, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and hash of each window that has a word and is long enough."""
    ends = line_ends(text)
    count = len(ends) - window_lines + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    lines = [text[a:b].rstrip() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    hashes = np.array([xxhash.xxh64_intdigest(line) if line else 0 for line in lines], np.uint64)
    breaks = np.append(np.frombuffer(text, np.uint8)[ends[:-1] - 1] == ord("\n"), True)

    windows, worded, whole = np.zeros(count, np.uint64), np.zeros(count, bool), np.ones(count, bool)
    for k in range(window_lines):
        own = hashes[k : k + count]
        windows = _mixed(windows, own)
        worded |= own != 0
        whole &= breaks[k : k + count]
    sizes = np.full(count, window_lines)
    short = np.flatnonzero(~whole & (ends[window_lines - 1 :] - starts[:count] < min_bytes))
    while len(short):
        behind = short + sizes[short]
        worded[short[behind >= len(ends)]] = False
        short, behind = short[behind < len(ends)], behind[behind < len(ends)]
        windows[short] = _mixed(windows[short], hashes[behind])
        worded[short] |= hashes[behind] != 0
        sizes[short] += 1
        short = short[ends[behind] - starts[short] < min_bytes]
    places = np.flatnonzero(worded)
    return places, sizes[places], windows[places].view(np.int64)


def _windows(documents: DataFrame, window_lines: int, min_bytes: int) -> DataFrame:
    """``_id, _hash, place, size, window``: one row per window of each text."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                texts = part.column("_text").cast(pa.binary()).to_pylist()
                found = [text_windows(text or b"", window_lines, min_bytes) for text in texts]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(places) for places, *_ in found]))
                numbers = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                columns = [part.column("_id").take(rows), part.column("_hash").take(rows), *numbers]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "_hash", "place", "size", "window"])

    texts = documents.select("_id", F.xxhash64("_text").alias("_hash"), "_text")
    number = F.lit(None).cast("long")
    schema = texts.select("_id", "_hash", number.alias("place"), number.alias("size"), number.alias("window")).schema
    return texts.mapInArrow(explode, schema)


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long"))
def without_lines(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
    """Each text without its ``covered`` lines, null where there are none, and the number of its wrapped lines."""
    shortened, counts = [], []
    for text, lines in zip(texts, covered, strict=True):
        data = (text or "").encode()
        ends = line_ends(data)
        counts.append(0 if text is None else len(ends))
        if lines is None:
            shortened.append(None)
            continue
        kept = np.ones(len(ends), bool)
        kept[lines] = False
        starts = np.concatenate([[0], ends[:-1]])
        left = b"".join(data[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True))
        # Without its last line, the text ends where the line before it does.
        shortened.append((left if kept[-1] else left.removesuffix(b"\n")).decode())
    return pd.DataFrame({"text": pd.Series(shortened, dtype=object), "n_lines": counts})


def remove_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_lines: int = WINDOW_LINES,
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """``documents`` with repeated windows of lines removed, plus ``n_lines`` and ``n_removed``.

    Both count wrapped lines.  Lines are compared without blanks at their end.  Windows without a word are left
    alone.  Those that wrapping has made take in the lines behind them until they have ``min_bytes`` bytes, and are
    left alone where the text ends before.  Texts with fewer lines than
    a window, empty texts and nulls stay as they are.  A null id comes before all others.  Rows equal in id and
    text are one document and are changed alike.  Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    results = ("n_lines", "n_removed")
    carried = [c for c in documents.columns if c not in results]
    others = packed(documents, (*results, text_column)).alias("_row")
    rows = documents.select(others, F.col(f"`{id_column}`").alias("_id"), F.col(f"`{text_column}`").alias("_text"))
    windows = _windows(rows, window_lines, min_bytes)
    place = F.struct("_id", "_hash", "place")
    # One row per window and task leaves the first step, however common the window is.
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    # Written first, like the table below, so that Spark can split the joins where one window has many rows.
    repeated = written(repeated, "repeated-window-hashes")
    shared = written(windows.join(repeated, "window", "left_semi"), "repeated-windows")
    first = written(shared.groupBy("window").agg(F.min(place).alias("first")), "first-windows")
    later = shared.join(first, "window").filter(place != F.col("first"))
    covered = later.select(
        "_id", "_hash", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("line")
    )
    covered = covered.groupBy("_id", "_hash").agg(F.collect_set("line").alias("_covered"))

    marked = rows.withColumn("_hash", F.xxhash64("_text")).alias("d").join(
        covered.alias("c"),
        F.col("d._id").eqNullSafe(F.col("c._id")) & (F.col("d._hash") == F.col("c._hash")),
        "left",
    )
    marked = marked.select("_row", "_text", "_covered", without_lines("_text", "_covered").alias("_left"))
    return marked.select(
        *[F.coalesce("_left.text", "_text").alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in carried],
        F.col("_left.n_lines").alias("n_lines"),
        F.coalesce(F.size("_covered"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document or line already had."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents)
