"""Shards, URL rules and tokens against plain Python versions and the tokenizer library."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import bpe
from tidepool.llm.sharding import shard_by_size
from tidepool.llm.url_filters import judge_urls


def test_shards_are_even_and_slots_gapless(spark):
    random.seed(2)
    sizes = [(i, random.randrange(12) if i % 3 else 7, random.randrange(1, 900)) for i in range(3000)]
    rows = spark.createDataFrame(sizes, "id long, label long, size long").withColumn("shard", F.lit("old"))
    rows = rows.withColumn("group", F.xxhash64("label"))
    found = shard_by_size(rows, "group", "id", "size", shards=7, min_ranges=16).collect()
    assert sorted(r.id for r in found) == list(range(3000))
    total, slots = Counter(), defaultdict(list)
    for r in found:
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    fair = sum(s for _, _, s in sizes) / 7
    assert sorted(total) == list(range(7)) and all(abs(t - fair) <= 0.02 * fair + 900 for t in total.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_groups_stay_together_and_odd_rows_are_placed(spark):
    rows = [(i, i // 4, 10) for i in range(4000)] + [(None, None, 10), (None, None, 10), (5, 1, 10)]
    table = spark.createDataFrame(rows, "id long, label long, size long").withColumn("group", F.xxhash64("label"))
    found = shard_by_size(table, "group", "id", "size", shards=5).collect()
    homes = defaultdict(set)
    for r in found:
        homes[r.label].add(r.shard)
    assert len(found) == len(rows) and sum(len(h) > 1 for h in homes.values()) <= 5
    assert shard_by_size(table.limit(0), "group", "id", "size").count() == 0


def test_longest_fitting_url_rule_decides(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/a/"), ("allow", "b.example.com", "/a/x"), ("block", "com", "/a/xyz/very/long/"),
             ("block", "example-x.com", "/"), ("block", "org", "")]
    hosts = ["com", "example.com", "b.example.com", "c.b.example.com", "example-x.com", "xexample.com", "EXAMPLE.com", "", "a.org", "org", "example.com.", "net"]
    paths = ["", "/", "/a/", "/a/xyz/very/long/1", "/a/x?q=/a/", "?u=http://org/", "/A/#"]
    urls = [f"{s}://{h}{p}" for s in ("http", "x") for h in hosts for p in paths] + [None, "", "example.com/a/", "://", "a\nb://org"]
    table = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string").withColumn("rule", F.lit(1))
    found = judge_urls(table, spark.createDataFrame(rules, "verdict string, host string, path string"), ranges=5).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        rest = r.url.partition("://")[2] if r.url and "://" in r.url else ""
        host = rest.replace("?", "/").replace("#", "/").split("/")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want), r.url
    assert judge_urls(table.limit(0), spark.createDataFrame(rules, "verdict string, host string, path string")).count() == 0


PARTS = ["a", "b", "th", "ing", "'s", "'re", " ", "\n", "é", "́", "12", "!", "!!", "'", "<|endoftext|>", "漢字", "😀", "S", "Σ", "\t", " ", "zz", "er"]


def test_ids_equal_those_of_the_library(spark):
    random.seed(4)
    texts = ["".join(random.choices(PARTS if i % 2 else random.sample(PARTS, 3), k=random.randrange(600))) for i in range(120)]
    texts += [None, "", " ", "a" * 3000, texts[0]]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "n int, text string, ids int")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer = bpe.load_tokenizer(open(path, "rb").read())
        found = bpe.decode_ids(bpe.encode_texts(rows, tokenizer_file=path, piece_chars=90), path).collect()
        assert len(found) == len(texts)
        for r in found:
            ids = tokenizer.encode(texts[r.n] or "", add_special_tokens=False).ids
            assert (r.ids, r.text) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_joined_halves_of_one_long_word(spark):
    tokenizer = bpe.load_tokenizer(open(bpe.default_tokenizer(), "rb").read())
    random.seed(6)
    for letters in ("a", "ab", "then"):
        word = "".join(random.choices(letters, k=5000))
        pieces = [bpe.Encoded.of(word[i : i + 611], tokenizer) for i in range(0, len(word), 611)]
        assert np.array_equal(bpe.join_all(pieces, tokenizer).tokens[:, 0], tokenizer.encode(word, add_special_tokens=False).ids)
