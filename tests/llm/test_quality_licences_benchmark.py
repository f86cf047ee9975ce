"""Quality, licences, decontamination and scoring against small plain versions, with odd rows."""

import math
import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tidepool.llm import kneser_ney, quality_rules
from tidepool.llm.backoff_scoring import score_documents
from tidepool.llm.decontamination import mark_contaminated
from tidepool.llm.kneser_ney import assess_perplexity, fit
from tidepool.llm.licenses import scan_licenses
from tidepool.llm.line_dedup import remove_repeated_lines
from tidepool.llm.quality_rules import assess, repeated_words, text_measures, words_of, WordHashes
from tidepool.session import shared_dir

# Made-up documents: sentences of common words are good, strings of symbols are not.
WORDS = "the a crab shell tide rock pool water sand of in under over small old moves sleeps hides".split()


def good_text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def junk_text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"{rng.randrange(10**6)}##" for _ in range(n))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_measures_count_what_they_say():
    text = "a b c a b c\n\nx y\nx y\n # $z\n#\n#"
    hashes = WordHashes().of(words_of(text))
    assert text_measures(text, hashes) == (14, 15, 4, 2, 6)
    for seed in range(30):
        words = random.Random(seed).choices("abc", k=seed)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert repeated_words(WordHashes().of([w.encode() for w in words])) == len(covered)


def test_quality_rules_and_perplexity_separate_held_out_text(spark):
    rows = [(i, good_text(i) if i % 4 else junk_text(i), "en") for i in range(400)]
    rows += [(900, None, "en"), (901, "", None), (902, "a b", "en"), (1, good_text(1), "en"), (None, good_text(5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("kept", F.lit("x"))
    known = labels(spark, [(i, int(i % 4 > 0), 0) for i in range(200)] + [(None, 1, 0), (7, None, None)])
    for judge in (assess, assess_perplexity):
        found = judge(docs, known).select("doc_id", "kept").collect()
        assert len(found) == len(rows)
        held_out = [r for r in found if r.doc_id is not None and 200 <= r.doc_id < 400]
        assert sum(r.kept != (r.doc_id % 4 > 0) for r in held_out) <= 4
        assert not any(r.kept for r in found if r.doc_id in (900, 901))
        assert judge(docs.limit(0), known).count() == 0
        assert judge(docs.limit(20), known.limit(0)).count() == 20


def test_every_trusted_document_of_one_half_is_counted(spark, monkeypatch):
    docs = spark.range(21_000).selectExpr("id as doc_id", "'a crab' as text", "'en' as lang")
    known = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    half = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0).count()
    seen = []
    counts, model = quality_rules.feature_counts, kneser_ney.fit
    monkeypatch.setattr(quality_rules, "feature_counts", lambda texts: seen.append(texts.filter("trusted").count()) or counts(texts))
    monkeypatch.setattr(kneser_ney, "fit", lambda texts: seen.append(texts.count()) or model(texts))
    for judge in (assess, assess_perplexity):
        judge(docs, known)
    assert half > 10_000 and seen == [half, half]


def test_perplexity_needs_no_table_of_all_pairs_on_disk_or_in_memory(spark, monkeypatch):
    texts = [good_text(i, 30 + i) for i in range(40)] + [good_text(3, 33), junk_text(1, 9), "Crab crab", " a\tb ", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    folders = lambda: {p.name for p in Path(shared_dir(spark).removeprefix("file:")).iterdir()}
    before = folders()
    model = fit(docs.limit(20))
    assert {name.rsplit("-", 1)[0] for name in folders() - before} == {"pair-model"}  # the counts are gone
    whole = {r.text_hash: r.perplexity for r in kneser_ney.perplexities(docs, *model).collect()}
    assert len(whole) == len(set(texts))
    for sent in (0, 15, 100):
        monkeypatch.setattr(kneser_ney, "BROADCAST_NGRAMS", sent)
        found = {r.text_hash: r.perplexity for r in kneser_ney.perplexities(docs, *model).collect()}
        assert found.keys() == whole.keys() and all(math.isclose(found[k], whole[k]) for k in whole)


def test_word_pair_model_is_a_distribution(spark):
    texts = [good_text(i, 30) for i in range(40)]
    model, unknown, _ = fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    weights = {r.ngram: r.weight for r in model.collect()}
    hashes = dict(spark.createDataFrame([(w,) for w in [*WORDS, "</s>"]], "w string").select("w", F.xxhash64("w")).collect())
    v = hashes["crab"]
    pairs = {w: spark.range(1).select(F.xxhash64(F.lit(v), F.lit(h))).first()[0] for w, h in hashes.items()}
    # What a word adds as context is the same for all that follow; removing it leaves its probability.
    left = {w: weights[h] for w, h in hashes.items()}
    context = {r.word: r.left for r in _contexts(spark, texts).collect()}
    total = sum(math.exp(context[v] + left[w] - context.get(h, 0.0) + weights.get(pairs[w], 0.0)) for w, h in hashes.items())
    assert abs(total + math.exp(context[v] + unknown) - 1) < 1e-6


def _contexts(spark, texts):
    """The share each word leaves to pairs it was not seen in, from the same counts."""
    from tidepool.llm.kneser_ney import _discount, _discounts

    pairs = Counter()
    for text in texts:
        words = ["<s>", *text.split(), "</s>"]
        pairs.update(zip(words, words[1:]))
    table = spark.createDataFrame([(v, w, n) for (v, w), n in pairs.items()], "v string, w string, n long")
    held = F.sum(_discount(F.col("n"), _discounts(table)))
    return table.groupBy(F.xxhash64("v").alias("word")).agg(F.log(held / F.sum("n")).alias("left"))


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    rows = [("a/LICENSE", "some words\nReleased under the MIT License."), ("a/b/c/x.txt", "text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/y.txt", None), ("z.txt", ""), (None, "text"), ("a/b/own.txt", "first\nLicensed under CC BY-NC 4.0.\nlast"), ("a/y.txt", None), ("ab/q", "a licence to sing")]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string").withColumn("license", F.lit(0)))
    want = {"a/LICENSE": ("MIT", "own"), "a/b/c/x.txt": ("Apache-2.0", "directory"), "a/b/COPYING": ("Apache-2.0", "own"), "a/y.txt": ("MIT", "directory"),
            "z.txt": (None, None), None: (None, None), "a/b/own.txt": ("CC-BY-NC-4.0", "own"), "ab/q": (None, None)}
    got = found.collect()
    assert len(got) == len(rows) and all((r.license, r.origin) == want[r.path] for r in got)


def test_questions_with_other_numbers_and_names_are_found(spark, documents):
    item = "Anna has 12 red shells and gives 5 of them to Ben before the tide comes back so how many shells does Anna keep"
    changed = item.replace("12", "31").replace("5", "9").replace("Anna", "Mia").replace("Ben", "Tom")
    mixed = changed.replace("Mia keep", "Tom keep")
    around = lambda text: f"{good_text(1, 60)} {text} {good_text(2, 60)}"
    rows = [(1, around(item)), (2, around(changed)), (3, around(mixed)), (4, good_text(9)), (5, None), (6, ""), (1, around(item)), (None, around(item)),
            (8, around(changed.replace("shells", "SHELLS,").replace(" before", "... before")))]
    found = mark_contaminated(documents(rows), spark.createDataFrame([(7, item), (8, None), (None, "x")], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, False), (1, False), (1, False), (2, False), (3, True), (4, True), (5, True), (6, True), (8, False)]
    assert mark_contaminated(documents([]), spark.createDataFrame([(7, item)], "item_id long, text string")).count() == 0


def test_licence_headers_wrapped_over_lines_are_found(spark):
    mpl = ["This Source Code Form is subject to the terms of the Mozilla Public", "License, v. 2.0. If a copy of the MPL was not distributed with this",
           "file, You can obtain one at https://mozilla.org/MPL/2.0/."]
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions", "are met:"]
    rows = [("a.py", "#!/bin/python\n" + "\n".join(f"# {x}" for x in mpl) + "\nimport os"), ("b.c", "/* " + "\n".join(mpl) + " */\nint x;"),
            ("c.java", "/*\n" + "\n".join(f" * {x}" for x in bsd) + "\n */\nclass A {}"), ("d.py", "import os\n# no licence here\n")]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a.py": "MPL-2.0", "b.c": "MPL-2.0", "c.java": "BSD-3-Clause", "d.py": None}


def found_items(documents, rows, items):
    """Ids of the documents in which one of the items is found."""
    rows = documents(rows)
    items = rows.sparkSession.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {r.doc_id for r in mark_contaminated(rows, items).collect() if not r.kept}


def test_short_questions_and_names_are_found_at_every_place(documents):
    items = ["which shell does the old crab prefer", "Who wrote Hamlet?", " Who directed The Dark Knight and Inception and Dunkirk and Tenet\n", "Add 3 7 12 9 and 4 5 8"]
    rows = [(10 * k + n, f"{good_text(n, 20 + n)} \"{item.strip()}\" {good_text(k, 20)}") for k, item in enumerate(items) for n in range(6)]
    others = [(100, "who wrote this and who directed Hamlet"), (101, "add 3 7 12 9 and 4 5 9"), (102, "Hamlet")]
    assert found_items(documents, rows + others, items) == {i for i, _ in rows}


def test_questions_of_one_template_are_all_found(documents):
    item = "a baker sells 2 loaves before noon and {} loaves after it so how many loaves are sold"
    rows = [(n, f"{good_text(1, 20)} {item.format(n)} {good_text(2, 20)}") for n in (2, 3)]
    assert found_items(documents, rows, [item.format(2), item.format(3)]) == {2, 3}
    assert found_items(documents, rows, [item.format(2)]) == {2}


def test_questions_with_longer_names_and_other_words_between_are_found(documents):
    item = ("Tom has 12 red shells in a bucket and gives 5 of them to Ben before the tide comes back to the old "
            "harbour wall so how many shells does Tom keep for the winter")
    longer = item.replace("Tom", "Mary Ann").replace("Ben", "Old Uncle Joe")
    inserted = item.replace("bucket and", "bucket today and").replace("old harbour", "old stone harbour")
    removed = item.replace(" bucket and", " and").replace(" old harbour", " harbour")
    mixed = item.replace("does Tom", "does Ben")
    rows = [(n, f"{good_text(n, 20)} {text} {good_text(9, 20)}") for n, text in enumerate([item, longer, inserted, removed, mixed])]
    rows.append((5, f"{good_text(5, 20)} Professor Smith {item} {good_text(9, 20)}"))
    assert found_items(documents, rows, [item]) == {0, 1, 2, 3, 5}


def test_backoff_scores_equal_a_direct_count_of_all_words(spark, documents):
    texts = [good_text(i, 25) + (f" rare{i} rare{i // 4}" if i % 2 else "") for i in range(30)]
    rows = [*enumerate(texts), (90, None), (91, " "), (92, texts[3])]
    worded = [(doc, tuple(t.split())) for doc, t in rows if t and t.strip()]
    single, pairs, where = Counter(w for _, words in worded for w in words), Counter(), {}
    total = sum(single.values())
    single[None] = len(worded)
    for _, words in worded:
        for pair in zip((None, *words), words):
            pairs[pair] += 1
            where.setdefault(pair, set()).add(words)
    for size, common, bucket in ((0, 0, 50), (12, 30, 10**6), (1000, 5000, 100)):
        options = {"size": size, "common_size": common, "bucket_pairs": bucket}
        found = {r.doc_id: r.score for r in score_documents(documents(rows), **options).collect()}
        for doc, words in worded:
            logs = [math.log(pairs[p] / single[p[0]] if len(where[p]) > 1 else 0.4 * single[p[1]] / total) for p in zip((None, *words), words)]
            assert abs(found[doc] - sum(logs) / len(logs)) < 1e-9, (size, doc)
        assert found[90] is None and found[91] is None and len(found) == len(rows)


def test_texts_of_rare_words_score_below_all_others(documents):
    rows = [(i, good_text(i)) for i in range(40)] + [(100 + i, junk_text(i)) for i in range(40)]
    found = {r.doc_id: r.score for r in score_documents(documents(rows), size=10).collect()}
    assert max(s for i, s in found.items() if i >= 100) < min(s for i, s in found.items() if i < 100)


def test_columns_named_like_inner_ones_come_back_unchanged(spark):
    names = ["_", "_id", "_hash", "_text", "_n", "_m", "_path", "_own_hash", "_trusted", "_worded", "row", "text_hash", "measures", "trusted", "window", "ngram", "n", "limits"]
    rows = spark.createDataFrame([(i, f"a/{i}", "en", good_text(i)) for i in range(8)], "doc_id long, path string, lang string, text string")
    rows = rows.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    known = labels(spark, [(i, 1, 0) for i in range(6)])
    benchmark = spark.createDataFrame([(7, good_text(3))], "item_id long, text string")
    jobs = [scan_licenses(rows), assess(rows, known), assess_perplexity(rows, known), mark_contaminated(rows, benchmark), score_documents(rows), remove_repeated_lines(rows)]
    for found in jobs:
        found = found.select("doc_id", *names).collect()
        assert sorted(r.doc_id for r in found) == list(range(8))
        assert all(r[name] == f"{name} {r.doc_id}" for r in found for name in names)
