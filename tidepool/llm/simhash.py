"""Near-duplicate groups by SimHash fingerprints and pigeonring filtering.

Each text becomes one 64-bit fingerprint.  Two texts are linked when their fingerprints differ in few bits,
and a group is everything reachable over links.  Pairs are searched among distinct fingerprints only, so
exact copies cost one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.storage import written
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
# Segments on the ring; more segments give longer exact keys and more keys per fingerprint.
SEGMENTS = 16
# Fingerprints under one key that are still compared pair by pair.
PAIRWISE_KEY_SIZE = 64
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without a word.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text shorter than a shingle is one
    shingle.  A bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _BLOCK):  # bounds the unpacked bits of a very long text
        block = hashes[start : start + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a signed long column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def _rotated(value: Column, bits: int) -> Column:
    """``value`` turned left on a ring of 64 bits."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits)) if bits else value


def _chain_keys(fingerprints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """One row per fingerprint and chain start: the segments that must be equal along a viable chain.

    With at most ``max_bits`` differing bits over the ring there is a start from which the first k segments
    together differ in at most ``k * max_bits / segments`` bits, for every k.  While that budget is below
    one, the segments are equal, and together they form the join key.
    """
    width = BITS // segments
    equal = -(-segments // max_bits) - 1 if max_bits else segments
    keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.shiftrightunsigned(_rotated(F.col("fp"), start * width), BITS - equal * width).alias("chain"),
        )
        for start in range(segments)
    ]
    return fingerprints.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.*")


def _viable_chain(difference: Column, start: Column, max_bits: int, segments: int) -> Column:
    """Whether the cumulative differences from ``start`` stay within their proportional budgets."""
    width = BITS // segments
    turn = (start * width).cast("int")
    turned = F.call_function("shiftleft", difference, turn).bitwiseOR(
        F.call_function("shiftrightunsigned", difference, F.lit(BITS) - turn)
    )
    turned = F.when(turn == 0, difference).otherwise(turned)
    # The budget only changes at some lengths; the longest chain under each budget implies the shorter ones.
    longest: dict[int, int] = {}
    for length in range(1, segments + 1):
        longest[length * max_bits // segments] = length
    checks = [
        F.bit_count(F.shiftrightunsigned(turned, BITS - length * width)) <= budget for budget, length in longest.items()
    ]
    viable = checks[0]
    for check in checks[1:]:
        viable = viable & check
    return viable


def _common_neighbour_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded keys, without comparing pairs.

    Each fingerprint is sent to every value within half the distance; two that meet at a value are close
    enough, and all that meet there are linked to the smallest of them.  For two bits this finds every link.
    """
    near = [F.col("fp"), *(F.col("fp").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(BITS))]
    reached = fingerprints.select("fp", F.explode(F.array(*near)).alias("value"))
    least = reached.groupBy("value").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).filter("least < most")
    return reached.join(least, "value").filter("fp > least").select(F.col("least").alias("a"), F.col("fp").alias("b"))


def near_links(
    fingerprints: DataFrame,
    max_bits: int = MAX_BITS,
    segments: int = SEGMENTS,
    pairwise_key_size: int = PAIRWISE_KEY_SIZE,
) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints (column ``fp``) within ``max_bits`` bits.

    Under keys with up to ``pairwise_key_size`` fingerprints every close pair is returned.  Under crowded
    keys the links connect the same groups through their smallest members instead, so their number follows
    the number of fingerprints and not its square; this needs ``max_bits`` of 2.
    """
    keyed = _chain_keys(fingerprints, max_bits, segments)
    sizes = keyed.groupBy("start", "chain").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = written(keyed.join(sizes, ["start", "chain"]), "shared-chains")
    crowded = F.lit(False) if max_bits != 2 else F.col("n") > pairwise_key_size
    left = shared.filter(~crowded).select("start", "chain", F.col("fp").alias("a"))
    right = shared.filter(~crowded).select(F.col("start").alias("s"), F.col("chain").alias("c"), F.col("fp").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(
        right,
        (F.col("start") == F.col("s"))
        & (F.col("chain") == F.col("c"))
        & (F.col("a") < F.col("b"))
        & _viable_chain(difference, F.col("start"), max_bits, segments)
        & (F.bit_count(difference) <= max_bits),
    ).select("a", "b")
    dense = _common_neighbour_links(shared.filter(crowded).select("fp").distinct(), max_bits)
    return pairs.union(dense).distinct()


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    pairwise_key_size: int = PAIRWISE_KEY_SIZE,
) -> DataFrame:
    """``id, fingerprint, component_id`` for every row, the last being the smallest id of its group.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows are kept and
    share a group.  A null id is never the smallest; a group of null ids only has a null ``component_id``.
    Other columns are ignored, whatever their names.  An empty table gives an empty result.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp")
    )
    rows = written(rows, "fingerprints")
    distinct = written(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp"), max_bits, pairwise_key_size=pairwise_key_size))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "root").select("fp", "component_id")
    return rows.join(labels, "fp").select("id", F.col("fp").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
