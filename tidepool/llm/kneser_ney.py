"""Quality by perplexity under a word-pair model of trusted text.

The model is interpolated modified Kneser-Ney over words and pairs.  The log probability of a text is a sum
of one weight per word and one per known pair, so the whole model is a single table from n-gram hash to
weight.  Documents are exploded to n-gram hashes, joined with that table and summed; each language has its own
limit of perplexity.

Frequent n-grams are sent to every executor, and only the others meet the table in a shuffle.  Large joins run in
parts one after another, so the disk holds a share of their shuffles at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import packed, unpacked
from tidepool.llm.quality_rules import trusted_documents
from tidepool.llm.storage import scratch, written, written_in_turn
from tidepool.operators.joins import checked_broadcast
from tidepool.sources.tables import read_table

# The most n-grams that are sent to every executor: the most frequent ones.
BROADCAST_NGRAMS = 500_000
# Joins of all word pairs run in so many parts.
PARTS = 6
# Share of held-out trusted documents of a language whose perplexity is within the limit.
TRUSTED_QUANTILE = 0.995
# Languages with fewer held-out documents use the limit of all languages.
MIN_HELD_OUT = 50

START, END = "<s>", "</s>"


def _positions(texts: DataFrame) -> DataFrame:
    """``text_hash, at, v, w``: the hashes of each two neighbouring lower-cased words, the text's edges included.

    Null texts have no words.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "")
    marked = F.concat(F.array(F.lit(START)), words, F.array(F.lit(END)))
    rows = texts.select(F.xxhash64("text").alias("text_hash"), marked.alias("words"))
    pairs = F.size("words") - 1
    neighbours = F.arrays_zip(F.slice("words", 1, pairs).alias("v"), F.slice("words", 2, pairs).alias("w"))
    return rows.select("text_hash", F.posexplode(neighbours).alias("at", "p")).select(
        "text_hash", "at", F.xxhash64("p.v").alias("v"), F.xxhash64("p.w").alias("w")
    )


def _pair_hash(v: Column, w: Column) -> Column:
    return F.xxhash64(v, w)


def _discounts(counts: DataFrame) -> dict[int, float]:
    """The three discounts of a table with a column ``n``, from how many n-grams occur one to four times."""
    n = {r.n: r["count"] for r in counts.filter("n <= 4").groupBy("n").count().collect()}
    if not all(n.get(i) for i in (1, 2, 3, 4)):
        return {1: 0.5, 2: 0.75, 3: 0.9}
    share = n[1] / (n[1] + 2 * n[2])
    found = {i: i - (i + 1) * share * n[i + 1] / n[i] for i in (1, 2, 3)}
    return {i: min(max(d, 0.05), i - 0.05) for i, d in found.items()}


def _discount(n: Column, discounts: dict[int, float]) -> Column:
    return F.when(n == 1, discounts[1]).when(n == 2, discounts[2]).otherwise(discounts[3])


def fit(texts: DataFrame) -> tuple[DataFrame, float, float]:
    """The model of the column ``text``: ``ngram, n, weight``, the weight of an unknown word and that of a start.

    ``n`` is how often the n-gram occurs.  A word's weight covers predicting it and leaving it as context; a pair's
    weight is what knowing the pair adds.  Without words every text has the same probability per word.
    """
    spark = texts.sparkSession
    with scratch(spark) as keep:
        pairs = keep(_positions(texts).groupBy("v", "w").agg(F.count(F.lit(1)).alias("n")), "pair-counts")

        discounts = _discounts(pairs)
        contexts = pairs.groupBy(F.col("v").alias("word")).agg(
            F.sum("n").alias("total"), F.sum(_discount(F.col("n"), discounts)).alias("held_back")
        ).withColumn("left", F.log(F.col("held_back") / F.col("total")))
        follows = keep(pairs.groupBy(F.col("w").alias("word")).agg(F.count(F.lit(1)).alias("n")), "follows")
        lower = _discounts(follows)
        words, types, held = follows.agg(F.count(F.lit(1)), F.sum("n"), F.sum(_discount(F.col("n"), lower))).first()
        if not words:
            return spark.createDataFrame([], "ngram long, n long, weight double"), 0.0, 0.0
        spread = held / types / (words + 1)
        unigrams = follows.select("word", ((F.col("n") - _discount(F.col("n"), lower)) / types + spread).alias("p"))
        known_words = keep(unigrams.join(contexts.select("word", "total", "left"), "word", "full"), "words")

        ngram = _pair_hash(F.col("v"), F.col("w"))
        first = known_words.select(F.col("word").alias("v"), "total", "left")
        second = known_words.select(F.col("word").alias("w"), "p")
        backed_off = F.exp("left") * F.col("p")
        direct = (F.col("n") - _discount(F.col("n"), discounts)) / F.col("total")
        pair_weight = F.log(direct + backed_off) - F.log(backed_off)
        word_weight = F.log(F.coalesce("p", F.lit(spread))) + F.coalesce("left", F.lit(0.0))
        model = written_in_turn([
            known_words.select(F.col("word").alias("ngram"), F.coalesce("total", F.lit(1)).alias("n"), word_weight.alias("weight")),
            *[
                pairs.filter(F.pmod(ngram, F.lit(PARTS)) == part).join(first, "v").join(second, "w")
                .select(ngram.alias("ngram"), "n", pair_weight.alias("weight"))
                for part in range(PARTS)
            ],
        ], "pair-model")
    start = model.filter(F.col("ngram") == F.xxhash64(F.lit(START))).agg(F.sum("weight")).first()[0]
    # The start is never predicted, so its weight as a word does not count.
    unknown = math.log(spread)
    return model, unknown, start - unknown


def _frequent_from(model: DataFrame) -> int:
    """The least count of n-grams that, with all more frequent ones, can be sent to every executor."""
    size = 0
    for row in model.groupBy("n").count().orderBy(F.desc("n")).collect():
        size += row["count"]
        if size > BROADCAST_NGRAMS:
            return row.n + 1
    return 0


def perplexities(documents: DataFrame, model: DataFrame, unknown: float, start: float) -> DataFrame:
    """``text_hash, perplexity`` of every distinct text."""
    least = _frequent_from(model)
    frequent = F.broadcast(model.filter(F.col("n") >= least).select("ngram", "weight"))
    pair = _pair_hash(F.col("v"), F.col("w"))
    of_words = frequent.select(F.col("ngram").alias("w"), F.col("weight").alias("of_word"))
    of_pairs = frequent.select(F.col("ngram").alias("pair"), F.col("weight").alias("of_pair"))
    weighed = _positions(documents).withColumn("pair", pair).join(F.broadcast(of_words), "w", "left").join(F.broadcast(of_pairs), "pair", "left")
    sums = [
        weighed.groupBy("text_hash").agg(
            F.sum(F.coalesce("of_word", F.lit(unknown)) + F.coalesce("of_pair", F.lit(0.0))).alias("log"),
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("at") == 0).alias("copies"),
        )
    ]
    if least:
        # What the other n-grams of the model add to that.
        others = model.filter(F.col("n") < least).select("ngram", "weight")
        ngrams = F.array(F.struct(F.col("w").alias("ngram"), F.lit(True).alias("word")), F.struct(pair.alias("ngram"), F.lit(False).alias("word")))
        added = F.col("weight") - F.when(F.col("word"), unknown).otherwise(0.0)
        none = F.lit(0).cast("long")
        for part in range(PARTS):
            texts = documents.filter(F.pmod(F.xxhash64("text"), F.lit(PARTS)) == part)
            rare = _positions(texts).select("text_hash", F.inline(ngrams)).join(frequent, "ngram", "left_anti")
            sums.append(rare.join(others, "ngram").groupBy("text_hash").agg(F.sum(added).alias("log"), none.alias("pairs"), none.alias("copies")))
    # Copies of one text add up alike in all sums, so their mean is that of one copy.
    sums = written_in_turn(sums, "text-sums").groupBy("text_hash").agg(*[F.sum(c).alias(c) for c in ("log", "pairs", "copies")])
    return sums.select("text_hash", F.exp(-(F.col("log") + F.col("copies") * start) / F.col("pairs")).alias("perplexity"))


def assess_perplexity(documents: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """``documents`` without ``text`` but with ``perplexity``, ``limit`` and ``kept``.

    Needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Half of the
    trusted documents train the model, the other half sets the limits.  Null and empty texts are not kept.
    A null language is a language of its own.  Repeated rows are judged alike.  Without trusted documents
    every text with a word is kept.  Long texts are read whole.  Columns named like a result are replaced.
    """
    replaced = ("perplexity", "limit", "kept", "text")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    training = checked_broadcast(trusted_documents(labels.filter(half == 0)))
    model = fit(documents.join(training, "doc_id", "left_semi").select("text"))
    scores = written(perplexities(documents.select("text"), *model), "perplexities")

    rows = documents.select(
        packed(documents, replaced), "doc_id", "lang", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("worded"),
    ).join(scores, "text_hash", "left")
    rows = written(rows, "document-perplexities")
    held_out = rows.join(trusted_documents(labels).filter(half == 1), "doc_id", "left_semi").filter("worded")
    at = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("of_limit")
    overall = held_out.agg(at).first()[0]
    limits = held_out.groupBy("lang").agg(at, F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_HELD_OUT)
    limits = limits.select(F.col("lang").alias("of_lang"), "of_limit")
    limit = F.coalesce("of_limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    return rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        *unpacked(documents, replaced), "perplexity", limit.alias("limit"),
        (F.col("worded") & (F.col("perplexity") <= limit)).alias("kept"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return assess_perplexity(documents, read_table(spark, data_dir, "labels"))
