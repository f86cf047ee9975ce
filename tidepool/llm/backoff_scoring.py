"""Stupid-backoff scores of documents under a word-pair model of the whole corpus.

Words are 64-bit hashes, and every word and pair is counted.  The pairs of all texts are partitioned by hash, so
that each partition counts its own pairs and scores them at once.  Pairs that are common in a sample of the texts
would make such partitions uneven.  They are counted before, inside each task, and every task holds their scores.

A pair also needs the count of one of its words.  That of a frequent word is held by every task; the others are
joined by hash.  The scores are summed per text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import packed, unpacked
from tidepool.llm.quality_rules import WordHashes
from tidepool.llm.storage import written
from tidepool.session import default_parallelism
from tidepool.sources.tables import read_table

# Words and pairs whose counts every task holds.  They save work; scores do not depend on them.
FREQUENT_WORDS = 200_000
COMMON_PAIRS = 200_000
# Texts, on average, from which the common pairs are chosen.
SAMPLED_TEXTS = 5_000
# Pairs that are counted together in memory, on average.
BUCKET_PAIRS = 1_800_000
BACKOFF = 0.4
# Stands before the first word of each text.
START = 0
# Words that a task reads before it works on them.
_CHUNK_WORDS = 300_000
# Set in every word's hash, so that hashes are negative and neither START nor a word's number is.
_HASH_BIT = np.uint64(1 << 63)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    mixed = (first.view(np.uint64) * _MIX[0] + second.view(np.uint64)) * _MIX[1]
    return ((mixed ^ (mixed >> np.uint64(32))) * _MIX[2]).view(np.int64)


def _find(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``text, first, second`` of all pairs of neighbouring words, for some texts at a time."""
    hashes = WordHashes()
    texts, words, size = [], [], 0

    def pairs():
        lengths = np.array([len(w) for w in words])
        second = (np.concatenate(words) | _HASH_BIT).view(np.int64)
        first = np.roll(second, 1)
        first[np.cumsum(lengths) - lengths] = START
        return np.repeat(np.array(texts, np.int64), lengths), first, second

    for batch in batches:
        for text_hash, text in zip(batch.column("text_hash"), batch.column("text"), strict=True):
            own = hashes.of(_words(text.as_py()))
            if len(own):
                texts.append(text_hash.as_py())
                words.append(own)
                size += len(own)
            if size >= _CHUNK_WORDS:
                yield pairs()
                texts, words, size = [], [], 0
    if texts:
        yield pairs()


def common_pairs(texts: DataFrame, size: int = COMMON_PAIRS, sampled: int = SAMPLED_TEXTS) -> DataFrame:
    """``key, first, second`` of the most frequent pairs in a sample of the texts."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, first, second in _pairs(batches):
            keys, places, n = np.unique(_pair_keys(first, second), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (keys, first[places], second[places], n))], ["key", "first", "second", "n"])

    sample = texts.sample(min(1.0, sampled / max(texts.count(), 1)), seed=1)
    pairs = sample.mapInArrow(explode, "key long, first long, second long, n long").groupBy("key").agg(
        F.min("first").alias("first"), F.min("second").alias("second"), F.sum("n").alias("n")
    )
    return written(pairs.filter("n > 1").orderBy(F.desc("n"), "key").limit(size).drop("n"), "common-pairs")


def ngram_counts(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """``ngram, is_pair, n, in_several``: counts of all words, and of the pairs with the sorted keys ``common``.

    Words are lower-cased runs without ASCII white space.  ``START`` counts the texts with a word.
    ``in_several`` tells whether different texts have the pair.
    """
    known = texts.sparkSession.sparkContext.broadcast(common)
    names = ["ngram", "is_pair", "n", "low", "high"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = known.value
        totals, low, high = np.zeros(len(keys), np.int64), np.full(len(keys), 2**63 - 1), np.full(len(keys), -(2**63))
        for text, first, second in _pairs(batches):
            words, n = np.unique(np.append(second, first[first == START]), return_counts=True)
            nothing = pa.nulls(len(words), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.zeros(len(words), bool)), pa.array(n), nothing, nothing], names)
            at, found = _find(_pair_keys(first, second), keys)
            at, text = at[found], text[found]
            totals += np.bincount(at, minlength=len(keys))
            np.minimum.at(low, at, text)
            np.maximum.at(high, at, text)
        seen = totals > 0
        columns = keys[seen], np.ones(seen.sum(), bool), totals[seen], low[seen], high[seen]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    parts = texts.mapInArrow(count, "ngram long, is_pair boolean, n long, low long, high long")
    return parts.groupBy("ngram", "is_pair").agg(F.sum("n").alias("n"), (F.min("low") < F.max("high")).alias("in_several"))


def common_scores(common: DataFrame, counts: DataFrame, total: int, backoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the common pairs and the log score of each."""
    pairs = counts.filter("is_pair").select(F.col("ngram").alias("key"), F.col("n").alias("together"), "in_several")
    pairs = common.join(pairs, "key").withColumn("needed", F.when(F.col("in_several"), F.col("first")).otherwise(F.col("second")))
    # There are at most as many as ``common_pairs`` was asked for, so they fit into every task.
    words = counts.filter("not is_pair").select("ngram", "n").join(F.broadcast(pairs), F.col("ngram") == F.col("needed"))
    share = F.when(F.col("in_several"), F.col("together") / F.col("n")).otherwise(backoff * F.col("n") / F.lit(float(total)))
    found = words.select("key", F.log(share).alias("log")).orderBy("key").toPandas()
    return found["key"].to_numpy(np.int64), found["log"].to_numpy(np.float64)


def bucketed_pairs(texts: DataFrame, numbered: np.ndarray, keys: np.ndarray, logs: np.ndarray, buckets: int) -> DataFrame:
    """The pairs of all texts, packed into one row for each bucket and some texts.

    ``texts`` has ``sizes`` pairs each, given by ``firsts`` and ``seconds``: the place of a word in ``numbered``, or
    -1 for the next of ``first_hashes`` or ``second_hashes``.  Pairs in ``keys`` are summed per text instead, in rows
    that have ``logs``.
    """
    known = texts.sparkSession.sparkContext.broadcast((numbered, keys, logs))
    none = np.zeros(0, np.int64)
    kinds = {
        "bucket": pa.int32(), "texts": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "firsts": pa.list_(pa.int32()),
        "first_hashes": pa.list_(pa.int64()), "seconds": pa.list_(pa.int32()), "second_hashes": pa.list_(pa.int64()), "logs": pa.list_(pa.float64()),
    }

    def row(bucket, text, first=none, second=none, log=None):
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        sizes = np.diff(np.append(starts, len(text)))
        sums = None if log is None else np.add.reduceat(log, starts)
        words = [part for word in (first, second) for part in (np.maximum(word, -1).astype(np.int32), word[word < 0])]
        values = bucket, text[starts], sizes.astype(np.int32), *words, sums
        columns = [pa.array([value], kind) for value, kind in zip(values, kinds.values(), strict=True)]
        return pa.RecordBatch.from_arrays(columns, list(kinds))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, keys, logs = known.value
        for text, first, second in _pairs(batches):
            mixed = _pair_keys(first, second)
            at, common = _find(mixed, keys)
            if common.any():
                yield row(int(mixed[0] % buckets), text[common], log=logs[at[common]])
            number, frequent = _find(second, numbered)
            second = np.where(frequent, number, second)
            first = np.where(first == START, len(numbered) - 1, np.roll(second, 1))
            rest = np.flatnonzero(~common)
            bucket = mixed[rest] % buckets
            order = np.argsort(bucket, kind="stable")
            rest, bucket = rest[order], bucket[order]
            for part in np.split(np.arange(len(rest)), np.flatnonzero(bucket[1:] != bucket[:-1]) + 1):
                if len(part):
                    chosen = rest[part]
                    yield row(int(bucket[part[0]]), text[chosen], first[chosen], second[chosen])

    return texts.mapInArrow(
        pack,
        "bucket int, texts array<long>, sizes array<int>, firsts array<int>, first_hashes array<long>,"
        " seconds array<int>, second_hashes array<long>, logs array<double>",
    )


def bucket_scores(pairs: DataFrame, word_counts: np.ndarray, total: int, backoff: float) -> DataFrame:
    """``text_hash, n, log, needed, sign``: the summed logs of ``n`` pairs of a text.

    Where ``needed`` is not null, the log of that word's count is missing, to be added with ``sign``.
    """
    known = pairs.sparkSession.sparkContext.broadcast(np.log(np.maximum(word_counts, 1)))

    def flat(table: pa.Table, column: str) -> np.ndarray:
        return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)

    def words(table: pa.Table, numbers: str, hashes: str) -> np.ndarray:
        found = flat(table, numbers).astype(np.int64)
        found[found < 0] = flat(table, hashes)
        return found

    def score(table: pa.Table) -> pa.Table:
        summed = table.column("logs").is_valid()
        sums, table = table.filter(summed), table.filter(pc.invert(summed))
        text = np.repeat(flat(table, "texts"), flat(table, "sizes"))
        first, second = words(table, "firsts", "first_hashes"), words(table, "seconds", "second_hashes")
        order = np.lexsort((second, first))
        text, first, second = text[order], first[order], second[order]
        starts = np.flatnonzero(np.append(len(text) > 0, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
        together = np.diff(np.append(starts, len(text)))
        if len(starts):
            several = np.minimum.reduceat(text, starts) < np.maximum.reduceat(text, starts)
        else:
            several = np.zeros(0, bool)
        needed = np.where(several, first[starts], second[starts])
        sign = np.where(several, -1, 1)
        log = np.where(several, np.log(together), np.log(backoff / total))
        frequent = needed >= 0
        log[frequent] += sign[frequent] * known.value[needed[frequent]]

        pair = np.repeat(np.arange(len(starts)), together)
        ready = frequent[pair]
        of, at = np.unique(np.append(text[ready], flat(sums, "texts")), return_inverse=True)
        n = np.bincount(at, np.append(np.ones(ready.sum()), flat(sums, "sizes")), len(of)).astype(np.int64)
        logs = np.bincount(at, np.append(log[pair[ready]], flat(sums, "logs")), len(of))
        open_pairs = pair[~ready]
        rows = len(of), len(open_pairs)
        return pa.table({
            "text_hash": np.append(of, text[~ready]).astype(np.int64),
            "n": np.append(n, np.ones(rows[1], np.int64)),
            "log": np.append(logs, log[open_pairs]),
            "needed": pa.array(np.append(np.zeros(rows[0], np.int64), needed[open_pairs]), mask=np.arange(sum(rows)) < rows[0]),
            "sign": np.append(np.zeros(rows[0], np.int64), sign[open_pairs]),
        })

    return pairs.groupBy("bucket").applyInArrow(score, "text_hash long, n long, log double, needed long, sign long")


def backoff_scores(
    texts: DataFrame, size: int = FREQUENT_WORDS, common_size: int = COMMON_PAIRS, bucket_pairs: int = BUCKET_PAIRS, backoff: float = BACKOFF
) -> DataFrame:
    """``text_hash, score`` for distinct texts with a word; ``score`` is the mean log per word.

    A word scores its count behind the word before it over that word's count.  A pair that no other text has
    scores ``backoff`` times the word's share of the corpus instead.  The first word of a text follows its start.
    Every row counts, copies too.  The three sizes do not change the scores.
    """
    common = common_pairs(texts, common_size)
    keys = np.sort(common.select("key").toPandas()["key"].to_numpy(np.int64))
    counts = written(ngram_counts(texts, keys), "ngram-counts")
    words = counts.filter("not is_pair").select("ngram", "n")
    total = words.filter(F.col("ngram") != START).agg(F.sum("n")).first()[0] or 1

    frequent = words.filter(F.col("ngram") != START).orderBy(F.desc("n"), "ngram").limit(size)
    frequent = frequent.union(words.filter(F.col("ngram") == START)).toPandas().sort_values("ngram")
    scores = common_scores(common, counts, total, backoff)
    buckets = max(total // bucket_pairs, default_parallelism(texts.sparkSession) if total > bucket_pairs else 1)
    pairs = bucketed_pairs(texts, frequent["ngram"].to_numpy(np.int64), *scores, buckets)
    parts = written(bucket_scores(pairs, frequent["n"].to_numpy(np.int64), total, backoff), "pair-scores")

    rare = parts.filter("needed is not null").join(words.select(F.col("ngram").alias("needed"), F.col("n").alias("of")), "needed")
    rare = rare.select("text_hash", "n", (F.col("log") + F.col("sign") * F.log("of")).alias("log"))
    scored = parts.filter("needed is null").select("text_hash", "n", "log").union(rare)
    # Copies of one text add up alike in both sums, so the mean is that of one copy.
    return scored.groupBy("text_hash").agg((F.sum("log") / F.sum("n")).alias("score"))


def score_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without ``text`` but with ``score``; see ``backoff_scores``.

    Null texts and those without a word have a null score.  Repeated rows score alike, and long texts are read
    whole.  Another column named ``score`` is replaced; all others stay as they are.
    """
    scores = backoff_scores(documents.select(F.xxhash64("text").alias("text_hash"), "text"), **options)
    replaced = ("text", "score")
    rows = documents.select(packed(documents, replaced), F.xxhash64("text").alias("text_hash"))
    return rows.join(scores, "text_hash", "left").select(*unpacked(documents, replaced), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document."""
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
