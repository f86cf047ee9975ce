"""Hard negatives for embedding training, found with the threshold algorithm over sorted lists.

For each anchor vector, its positives are the most similar rows of its label.  Hard negatives are the most similar
rows of other labels whose score lies in a window below that of a positive.  Candidates are dealt into blocks, and
each block keeps one sorted list per dimension.  An anchor reads all lists from their best end at once, scores every
row it meets, and stops when no unread row can reach what it has found.  The best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.session import default_parallelism

POSITIVES = 5
NEGATIVES = 10
# A negative scores between these percentages of its positive.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
# Components become whole numbers of this many parts, so that scores are exact.
SCALE = 256
# Larger whole numbers count as this one, which keeps scores exact in 64 bits.
LARGEST = 1 << 23
# Rows and anchors that one task handles at once.
BLOCK_ROWS, BLOCK_ANCHORS = 65_536, 4_096
_FIRST_DEPTH = 32


class SortedLists:
    """Rows with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        largest = int(np.abs(vectors).max(initial=0))
        exact_in_floats = largest * largest * vectors.shape[1] < 1 << 53
        self.vectors = vectors.astype(np.float64 if exact_in_floats else np.int64)
        self.order = np.argsort(self.vectors.T, axis=1).astype(np.int32)
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores, the ids and scores of the ``count`` best ``wanted`` rows inside it.

        Equal scores are in order of id.
        """
        anchor = anchor.astype(self.vectors.dtype)
        lists = np.flatnonzero(anchor)
        lists = (lists if len(lists) else np.arange(1))[:, None]
        falling = anchor[lists] > 0
        n, depth, step = len(self.ids), 0, _FIRST_DEPTH
        met = np.zeros(n, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        while depth < n:
            depth, start = min(n, depth + step), depth
            places = np.arange(start, depth)
            places = np.where(falling, n - 1 - places, places)
            fresh = np.zeros(n, bool)
            fresh[self.order[lists, places]] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh & wanted)
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ anchor)
            # No row that is still unread in every list can score more than this.
            threshold = (anchor[lists[:, 0]] * self.values[lists, places[:, -1:]][:, 0]).sum()
            if all(threshold < self._worst(scores, window, count) for window in windows):
                break
            step *= 2
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:count]]
            yield self.ids[rows[first]], scores[first].astype(np.int64)

    @staticmethod
    def _worst(scores: np.ndarray, window: tuple[float, float], count: int) -> float:
        """The score that an unread row needs to matter to the window."""
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return np.partition(inside, -count)[-count] if len(inside) >= count else window[0]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return matrix


def _in_blocks(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """``search(lists, labels, anchor)`` for every anchor and every block of rows."""
    spark = rows.sparkSession
    blocks = max(default_parallelism(spark), -(-rows.count() // BLOCK_ROWS))
    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    number = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            width = max(1, anchors["vector"].map(len).max(), rows["vector"].map(len).max())
            lists = SortedLists(rows["id"].to_numpy(np.int64), _matrix(rows["vector"], width))
            labels = rows["label"].to_numpy()
            for anchor, vector in zip(anchors.itertuples(), _matrix(anchors["vector"], width), strict=True):
                found += search(lists, labels, anchor, vector)
        return pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

    anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both tables may come from one
    left = anchors.withColumn("part", number(parts, "part")).withColumn("block", every(blocks))
    right = rows.withColumn("block", number(blocks, "block")).withColumn("part", every(parts))
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(find, schema)


def _first(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The best ``count`` rows per key with their ``rank``, out of the best of each block."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    limited = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale)))
    return F.transform(vector, lambda x: limited(x).cast("int"))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LOWEST_PERCENT, HIGHEST_PERCENT),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows with ``is_anchor``.

    Scores are inner products of the scaled whole numbers; equal scores are in order of id.  Rows with a null id,
    label or vector, or with a component that is null or not finite, take no part.  Rows that repeat an id count as
    one, the one with the smallest label and vector.  A shorter vector counts as if it ended in zeros.  Anchors
    without positives, and positives without negatives in their window, give no row, and neither does an empty
    table.  Other columns are ignored, whatever their names.
    """
    low, high = percent
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    columns = [F.col(f"`{c}`") for c in (id_column, label_column, vector_column)]
    usable = embeddings.filter(columns[0].isNotNull() & columns[1].isNotNull() & columns[2].isNotNull() & ~F.exists(columns[2], odd))
    rows = usable.select(
        columns[0].cast("long").alias("id"),
        F.struct(columns[1].alias("label"), whole_numbers(columns[2]).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"),
    )
    rows = written(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-number-vectors")
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")

    def nearest(lists: SortedLists, labels: np.ndarray, anchor, vector: np.ndarray) -> list[tuple]:
        wanted = (labels == anchor.label) & (lists.ids != anchor.id)
        return [(anchor.id, i, s) for ids, scores in lists.best(vector, wanted, [(-np.inf, np.inf)], positives) for i, s in zip(ids, scores, strict=True)]

    found = _in_blocks(anchors, rows, nearest, "anchor_id long, positive_id long, positive_score long")
    found = written(_first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    # At most ``positives`` entries per anchor.
    pairs = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )

    def below(lists: SortedLists, labels: np.ndarray, anchor, vector: np.ndarray) -> list[tuple]:
        # Scores are whole numbers, so the window's limits may be as well.
        windows = [(-(-low * int(p) // 100), high * int(p) // 100) for p in anchor.positive_scores]
        best = lists.best(vector, labels != anchor.label, windows, negatives)
        return [
            (anchor.id, positive, score, i, s)
            for positive, score, (ids, scores) in zip(anchor.positive_ids, anchor.positive_scores, best, strict=True)
            for i, s in zip(ids, scores, strict=True)
        ]

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _in_blocks(anchors.join(pairs, "id"), rows, below, schema)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
