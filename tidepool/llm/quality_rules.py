"""Quality rules: countable limits on a text, and how much it resembles trusted text.

The resemblance is a log-likelihood ratio of two multinomials over hashed words and word pairs: one fitted
to trusted documents, one to the whole corpus.  Its mean per feature does not depend on the text's length.
A document passes when it meets the limits and its ratio reaches a threshold taken from trusted documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import packed, unpacked
from tidepool.llm.storage import written
from tidepool.operators.joins import checked_broadcast
from tidepool.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
# Hashed features of each multinomial.
BUCKETS = 10_000
SMOOTHING = 0.5
# Share of the trusted documents that may score below the threshold.
TRUSTED_LOSS = 0.002
# Ratios are rounded to this many digits for the threshold, so that it takes little memory however many there are.
THRESHOLD_DIGITS = 4

RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept"]

_WHITE = " \t\n\x0b\x0c\r"
_KNOWN_WORDS = 100_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs and forgotten when they grow too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def feature_buckets(hashes: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words."""
    pairs = hashes[:-1] * _ODD[0] + hashes[1:] * _ODD[1]
    mixed = np.concatenate([hashes, pairs]) * _ODD[2]
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    if len(hashes) <= WINDOW_WORDS:
        return 0
    windows = hashes[:-2] * _ODD[0] + hashes[1:-1] * _ODD[1] + hashes[2:] * _ODD[2]
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    covered = np.zeros(len(hashes), bool)
    for shift in range(WINDOW_WORDS):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = Counter((text or "").split("\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(_WHITE))


def text_measures(text: str | None, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    text = text or ""
    return (
        len(hashes),
        len(text) - sum(map(text.count, _WHITE)),
        sum(map(text.count, SYMBOLS)),
        duplicate_lines(text),
        repeated_words(hashes),
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()


def feature_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Feature counts of the trusted documents and of all: an array of shape (2, buckets).

    Every task adds up its own documents and sends one row per bucket it has seen.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, totals = WordHashes(), np.zeros((2, buckets), np.int64)
        for frame in frames:
            for text, trusted in zip(frame["text"], frame["trusted"], strict=True):
                counts = np.bincount(feature_buckets(hashes.of(words_of(text)), buckets), minlength=buckets)
                totals[1] += counts
                if trusted:
                    totals[0] += counts
        seen = np.flatnonzero(totals[1])
        yield pd.DataFrame({"bucket": seen, "target": totals[0, seen], "raw": totals[1, seen]})

    parts = documents.select("text", "trusted").mapInPandas(count, "bucket long, target long, raw long")
    sums = parts.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toPandas()
    totals = np.zeros((2, buckets), np.int64)
    totals[:, sums["bucket"].to_numpy(np.int64)] = sums[["target", "raw"]].to_numpy(np.int64).T
    return totals


def log_ratios(counts: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Per bucket, the log of its share in trusted text over its share in the corpus."""
    if not counts[0].any():
        return np.zeros(counts.shape[1])
    shares = (counts + smoothing) / (counts.sum(axis=1, keepdims=True) + smoothing * counts.shape[1])
    return np.log(shares[0] / shares[1])


def _measures(ratios: np.ndarray):
    """A function of the text column that gives its measures and its mean log ratio."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        hashes, rows = WordHashes(), []
        for text in texts:
            words = hashes.of(words_of(text))
            score = float(ratios[feature_buckets(words, len(ratios))].mean()) if len(words) else 0.0
            rows.append((*text_measures(text, words), score))
        return pd.DataFrame(rows, columns=RESULTS[:6])

    return measure


def assess(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with the measures, ``ratio``, ``base_failed`` and ``kept``, one row per input row.

    Needs columns ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  ``kept`` is
    false for a failed limit or a ratio below the threshold.  A null or empty text has no words and fails.
    Long texts are measured whole.  Repeated rows are judged alike.  Columns of the input that are named like a
    result are replaced.  Half of the trusted documents fit the ratio, and the others set the threshold.  Without
    trusted documents only the limits decide.
    """
    texts = documents.select("doc_id", "text")
    # Fitted texts score higher, so others set the threshold.
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    fitted = checked_broadcast(trusted_documents(labels.filter(half == 0)).withColumn("trusted", F.lit(True)))
    marked = texts.join(fitted, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    measure = _measures(log_ratios(feature_counts(marked)))

    failed = (F.col("measures.n_words") < MIN_WORDS) | (
        100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("measures.n_words")
    )
    # Written before the join, so that measures and not whole texts are shuffled, and each text is measured once.
    scores = written(texts.filter(half == 1).select("doc_id", measure("text").alias("measures")), "held-out-measures")
    scores = scores.join(trusted_documents(labels), "doc_id", "left_semi").filter(~failed)
    threshold = scores.agg(F.percentile(F.round("measures.ratio", THRESHOLD_DIGITS), F.lit(TRUSTED_LOSS))).first()[0]
    resembles = F.lit(True) if threshold is None else F.col("measures.ratio") >= threshold
    return documents.select(packed(documents, RESULTS), measure("text").alias("measures")).select(
        *unpacked(documents, RESULTS), "measures.*", failed.alias("base_failed"), (~failed & resembles).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    verdicts = assess(documents, read_table(spark, data_dir, "labels"))
    return verdicts.select("doc_id", *[c for c in RESULTS if c != "ratio"], "ratio")
