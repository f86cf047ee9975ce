"""Fingerprints and their search against plain Python versions."""

import math
import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tidepool.llm.fingerprints import as_hex, fingerprints, likeness, near_fingerprints

WORDS = "salt reef tide crab kelp gull sand foam wave boat".split()
TEXTS = [None, "", " \n ", "One", "one", "Tide pools, tide pools, tide pools", "čaj и 茶 x", "salt " * 5000, " ".join(WORDS * 700)]


def by_hand(text):
    words = (text or "").lower().split()
    digest = xxhash.xxh64_intdigest
    terms = Counter(digest(b.encode(), digest(a.encode(), 42)) for a, b in zip(words, words[1:]))
    if words:
        terms[digest(words[-1].encode(), 42)] += 1
    weights = {t: 1 + int(math.log2(n)) for t, n in terms.items()}
    halves = []
    for of in (lambda t: t, lambda t: digest(t.to_bytes(8, "little"), 42)):
        votes = [sum(w if of(t) >> i & 1 else -w for t, w in weights.items()) for i in range(64)]
        halves.append(sum(1 << i for i, v in enumerate(votes) if v > 0))
    return f"{halves[0]:016x}{halves[1]:016x}"


def test_votes_by_hand(spark):
    chance = random.Random(5)
    texts = TEXTS[:6] + TEXTS[7:] + [" ".join(chance.choices(WORDS, k=n)) for n in (2, 9, 80)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] * 2
    # The other columns are named like columns of the calculation.
    table = spark.createDataFrame(rows, "row long, text string, weight string")
    found = fingerprints(table).select("row", "weight", as_hex(F.col("fingerprint"))).collect()
    assert sorted(map(tuple, found)) == sorted((i, "x", by_hand(t)) for i, t, _ in rows)


def test_alike_texts_have_alike_fingerprints(spark):
    chance = random.Random(6)
    word = lambda: "".join(chance.choices("abcdefghij", k=5))
    text = [word() for _ in range(300)]
    texts = [" ".join(text), " ".join(text[:200] + [word() for _ in range(100)]), " ".join(word() for _ in range(300))]
    table = fingerprints(spark.createDataFrame(list(enumerate(texts)), "id int, text string"))
    a, b, c = [r.fingerprint for r in table.orderBy("id").collect()]
    pair = spark.createDataFrame([(a, b, c)], f"a {table.schema['fingerprint'].dataType.simpleString()}, b struct<first:bigint,second:bigint>, c struct<first:bigint,second:bigint>")
    near, far = pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.62 > far


def test_search_finds_all_within_the_radius(spark):
    chance = random.Random(7)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = {0, (1 << 128) - 1}
    for _ in range(40):
        value = chance.getrandbits(128)
        values |= {value} | {value ^ sum(1 << b for b in chance.sample(range(128), k)) for k in range(1, 9)}
    halves = {v: (signed(v >> 64), signed(v & (1 << 64) - 1)) for v in values}
    table = spark.createDataFrame([(h,) for h in halves.values()] * 2 + [(None,)], "fingerprint struct<first:long,second:long>")
    for radius in (0, 3, 7):
        found = [(tuple(r.query), tuple(r.fingerprint)) for r in near_fingerprints(table, table, radius).collect()]
        want = {(halves[a], halves[b]) for a in values for b in values if (a ^ b).bit_count() <= radius}
        assert len(found) == len(want) and set(found) == want


def test_empty_table(spark):
    table = fingerprints(spark.createDataFrame([], "doc_id long, text string"))
    assert table.collect() == [] and near_fingerprints(table, table).collect() == []
