"""Document fingerprints that stay alike when texts do, and a search for near ones.

The terms of a text are its words, each with the word behind it.  Every distinct term has a 128-bit hash and a weight
that grows with the logarithm of how often it occurs.  Each bit of the fingerprint is a vote: terms with the bit set
vote for it with their weight, all others against it.  For the search, fingerprints are cut into blocks.  Two that
differ in no more bits than the radius agree on at least one block, so one table per block, keyed by it, finds all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
# Differing bits up to which the search finds a fingerprint.
RADIUS = 3
# Two 32-bit counters in one long, which count the votes for bits i and i + 32.
_PAIR = (1 << 32) + 1
_LOW = (1 << 32) - 1


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with the value worked out once, also where the result uses it for every element of an array."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def weighted_terms(text: Column) -> Column:
    """``term, weight`` of every distinct word pair of the lower-cased text; the last word stands alone.

    Words are runs without white space.
    """

    def pairs(words: Column) -> Column:
        return F.array_sort(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)))

    def weighted(terms: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(terms) - 1), lambda i: (i == 0) | (F.get(terms, i) != F.get(terms, i - 1)))
        return _with(starts, lambda starts: F.zip_with(starts, F.slice(starts, 2, F.size(terms)), lambda i, following: run(terms, i, following)))

    def run(terms: Column, i: Column, following: Column) -> Column:
        count = F.coalesce(following, F.size(terms)) - i
        return F.struct(F.get(terms, i).alias("term"), (1 + F.floor(F.log2(count))).cast("long").alias("weight"))

    words = F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")
    return _with(_with(words, pairs), lambda terms: F.when(F.size(terms) > 0, weighted(terms)))


def fingerprints(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """``texts`` with ``fingerprint``, a struct of two longs, in place of the text column.

    Texts without a word, and nulls, have the fingerprint of zeros.  Equal texts have equal fingerprints, whatever
    their length, and repeated rows are kept.  Another column named ``fingerprint`` is replaced.
    """
    carried = [F.col(f"`{c}`") for c in texts.columns if c not in (text_column, "fingerprint")]
    rows = texts.select(F.struct(F.lit(0).alias("_"), *carried).alias("row"), F.col(f"`{text_column}`").alias("text"))
    rows = rows.select("row", F.xxhash64("text").alias("digest"), weighted_terms(F.col("text")).alias("terms"))
    terms = rows.select("row", "digest", F.posexplode_outer("terms").alias("place", "t"))
    terms = terms.select("row", "digest", "place", F.col("t.weight").alias("weight"), F.col("t.term").alias("first"), F.xxhash64("t.term").alias("second"))
    votes = {
        f"{half}{i}": F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(_PAIR)) * F.col("weight"))
        for half in ("first", "second") for i in range(32)
    }
    # One row per text leaves each task, however long the text is.
    counted = terms.groupBy("row", "digest").agg(
        F.sum("weight").alias("all"), F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("copies"), *[v.alias(name) for name, v in votes.items()]
    )

    def bits(half: str) -> Column:
        won = lambda votes: 2 * votes > F.col("all")
        set_bit = lambda wins, i: F.when(wins, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
        low = [set_bit(won(F.col(f"{half}{i}").bitwiseAND(F.lit(_LOW))), i) for i in range(32)]
        high = [set_bit(won(F.shiftrightunsigned(f"{half}{i}", 32)), i + 32) for i in range(32)]
        return reduce(Column.bitwiseOR, low + high).alias(half)

    found = counted.select("row", "copies", F.struct(bits("first"), bits("second")).alias("fingerprint"))
    found = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return found.select("row.*", "fingerprint").drop("_")


def as_hex(fingerprint: Column) -> Column:
    """The fingerprint as 32 hexadecimal digits; null stays null."""
    return F.concat(*[F.lpad(F.lower(F.hex(fingerprint[half])), 16, "0") for half in ("first", "second")])


def differing_bits(a: Column, b: Column) -> Column:
    return reduce(add, [F.bit_count(a[half].bitwiseXOR(b[half])) for half in ("first", "second")])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def _blocks(fingerprint: Column, count: int) -> list[Column]:
    """The fingerprint cut into ``count`` blocks of equal width."""
    width = BITS // count
    parts = [F.shiftrightunsigned(fingerprint[half], i) for half in ("first", "second") for i in range(0, 64, width)]
    return [part.bitwiseAND(F.lit((1 << width) - 1)) for part in parts] if width < 64 else parts


def near_fingerprints(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``query, fingerprint``: every distinct fingerprint of ``known`` within ``radius`` bits of each distinct query.

    Both tables have a column ``fingerprint``; nulls find nothing.  The radius is at most 7.
    """
    count = next(n for n in (2, 4, 8) if n > radius)
    tables = lambda frame, name: frame.select(F.col("fingerprint").alias(name)).dropna().distinct().select(
        name, F.posexplode(F.array(*_blocks(F.col(name), count))).alias("table", "block")
    )
    # A pair that agrees on several blocks counts in the first of them.
    equal = [a == b for a, b in zip(_blocks(F.col("query"), count), _blocks(F.col("fingerprint"), count), strict=True)]
    first = reduce(lambda found, i: found.when(equal[i], i), range(1, count), F.when(equal[0], 0))
    pairs = tables(queries, "query").join(tables(known, "fingerprint"), ["table", "block"])
    return pairs.filter((differing_bits(F.col("query"), F.col("fingerprint")) <= radius) & (F.col("table") == first)).select("query", "fingerprint")
