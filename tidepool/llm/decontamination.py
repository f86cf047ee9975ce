"""Benchmark decontamination by templates: questions are found even when their numbers or names were changed.

Numbers, capitalised words and units become typed placeholders, and punctuation and case are dropped, so texts
that differ only there share one template.  Windows of template words are joined by hash.  Documents that meet an
item in any window are compared with it window by window.  The values behind the placeholders must then map one to
one between both texts.  Items that are too short for a window, or made of placeholders, are searched word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import packed, unpacked
from tidepool.llm.storage import written
from tidepool.sources.tables import read_table

WINDOW_WORDS = 6
# Words of a window that must not be placeholders.
LITERAL_WORDS = 3
# Share of an item's windows that a document must have at one place.
COVERAGE = 0.5
# Windows lie at one place although so many words were inserted or removed between them.
DRIFT_WORDS = 8
# Stands between the words of one name; it is no white space for patterns.
_TIE = "\u00a0"
UNITS = (
    "mm cm m km in ft mi inches feet yards miles mg g kg lb oz grams pounds ml l liters litres ms s min h "
    "seconds minutes hours days weeks months years percent % $ € £ dollars cents euros degrees"
).split()


def plain(text: Column) -> Column:
    """The text without punctuation around words."""
    return F.regexp_replace(text, r"(?<=[\p{L}\p{N}])[\p{P}\p{S}]++(?!\S)|(?<!\S)\p{P}++(?=[\p{L}\p{N}])", "")


def joined(text: Column) -> Column:
    """Plain text in which capitalised words in a row are one word, as names have any number of words."""
    name = r"\p{Lu}(?!\p{Lu})[^\s\d]*+"
    return F.regexp_replace(plain(text), rf"(?<!\S)({name})\s+(?={name}(?!\S))", f"$1{_TIE}")


def template(text: Column) -> Column:
    """Plain text with placeholders for numbers, units behind them and capitalised words; white space stays.

    Words in capitals only are no names, as whole texts may be written so; all others are lower-cased.
    """
    units = "|".join(unit.replace("$", r"\$") for unit in UNITS)
    numbers = F.regexp_replace(text, r"(?<!\S)[^\s\d]*+\d\S*", "<number>")
    measured = F.regexp_replace(numbers, rf"(?<=<number>)(\s+)(?:{units})(?!\S)", "$1<unit>")
    return F.lower(F.regexp_replace(measured, r"(?<!\S)\p{Lu}(?!\p{Lu})\S*", "<name>"))


def _words(text: Column) -> Column:
    return F.split(text, r"\s+")


def _starts(words: Column, size: int) -> Column:
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))


def _hashes(words: Column, size: int) -> Column:
    """The hash of every window of ``size`` words; null if there is none."""
    return F.transform(_starts(words, size), lambda i: F.xxhash64(F.slice(words, i + 1, size)))


def _window_hashes(words: Column, size: int, literal: int) -> Column:
    """``place, window`` of every window with enough words that are not placeholders."""
    windows = F.transform(_starts(words, size), lambda i: F.struct(i.alias("place"), F.slice(words, i + 1, size).alias("words")))
    enough = F.filter(windows, lambda w: F.size(F.filter(w["words"], lambda x: ~x.startswith("<"))) >= literal)
    return F.transform(enough, lambda w: F.struct(w["place"].alias("place"), F.xxhash64(w["words"]).alias("window")))


def _values(words: Column, raw: Column) -> Column:
    """The raw words that stand behind placeholders."""
    return F.array_compact(F.zip_with(words, raw, lambda word, value: F.when(word.startswith("<"), value)))


def _every_window(texts: DataFrame, keys: list[str], size: int, literal: int, prefix: str) -> DataFrame:
    """All windows of ``text`` with the values behind their placeholders, and whether each is inside the text."""
    rows = texts.select(*keys, joined(F.col("text")).alias("_plain"))
    rows = rows.select(*keys, _words(F.col("_plain")).alias("_raw"), _words(template(F.col("_plain"))).alias("_words"))
    rows = rows.select("*", F.explode(_window_hashes(F.col("_words"), size, literal)).alias("_w"))
    inside = F.transform("_words", lambda _, i: (i > 0) & (i < F.size("_words") - 1))
    within = lambda words: F.slice(words, F.col("_w.place") + 1, size)
    return rows.select(
        *keys, F.col("_w.window").alias("window"), F.col("_w.place").alias(f"{prefix}_place"),
        _values(within(F.col("_words")), within(F.col("_raw"))).alias(f"{prefix}_values"),
        _values(within(F.col("_words")), within(inside)).alias(f"{prefix}_inside"),
    )


def _value_pairs() -> Column:
    """Values of an item and a document behind the same placeholders.

    A name at the end of an item may have run into a name beside it in the document, and is then left out.
    """
    n_words = lambda value: F.size(F.split(value, _TIE))
    pairs = F.arrays_zip("item_values", "doc_values", "item_inside")
    clear = F.filter(pairs, lambda p: p["item_inside"] | (n_words(p["item_values"]) == n_words(p["doc_values"])))
    return F.transform(clear, lambda p: F.struct(p["item_values"].alias("item_values"), p["doc_values"].alias("doc_values")))


def _word_for_word(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id`` of texts that have all words of an item in a row, whatever their case."""
    words = _words(F.lower(plain(F.col("text"))))
    items = items.select("item_id", words.alias("words")).groupBy(F.size("words").alias("n"), F.xxhash64("words").alias("window"))
    items = written(items.agg(F.min("item_id").alias("item_id")), "short-benchmark-items")
    lengths = [r.n for r in items.select("n").distinct().collect()]
    windows = F.flatten(F.array_compact(F.array(*(_hashes(F.col("words"), n) for n in lengths)))) if lengths else F.array().cast("array<long>")
    texts = texts if lengths else texts.limit(0)
    found = texts.select("doc_id", "text_hash", words.alias("words")).select("doc_id", "text_hash", F.explode(windows).alias("window"))
    return found.join(items, "window").select("doc_id", "text_hash", "item_id")


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    literal_words: int = LITERAL_WORDS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """``doc_id, text_hash, item_id``: the benchmark items found in each document.

    Items are found when at least ``coverage`` of their windows lie in the document at one place and the
    values of their placeholders map one to one.  Items without a window of ``literal_words`` words that are no
    placeholders are found only word for word.  Nulls and empty texts contain nothing and are
    contained nowhere.  Items with one template and the same values equal count as the one with the smallest id.  Rows equal in id and
    text are one document; a null id is an id of its own.  Other columns are ignored.
    """
    size, literal = window_words, literal_words
    items = benchmark.filter(r"text rlike '\\S' and item_id is not null")
    items = items.select("item_id", F.regexp_replace("text", r"\A\s+|\s+\z", "").alias("text"))
    windowed = F.coalesce(F.size(_window_hashes(_words(template(joined(F.col("text")))), size, literal)) > 0, F.lit(False))
    short = items.filter(~windowed)
    items = items.withColumn("_t", template(joined(F.col("text"))))
    items = items.withColumn("_values", _values(_words(F.col("_t")), _words(joined(F.col("text")))))
    # A one-to-one check sees which values are equal, but not what they are.
    equal = F.transform("_values", lambda value: F.array_position("_values", value))
    items = items.groupBy("_t", equal.alias("_equal")).agg(F.min_by("text", "item_id").alias("text"), F.min("item_id").alias("item_id"))
    item_windows = written(_every_window(items, ["item_id"], size, literal, "item"), "benchmark-windows")
    totals = item_windows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_windows"))

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    words = texts.select("doc_id", "text_hash", _words(template(joined(F.col("text")))).alias("words"))
    looked_up = words.select("doc_id", "text_hash", F.explode(_hashes(F.col("words"), size)).alias("window"))
    # Both sides are written tables of known size, so Spark sends the smaller one around only while it is small.
    met = looked_up.join(item_windows.select("window", "item_id").distinct(), "window")
    met = written(met.select("doc_id", "text_hash", "item_id").distinct(), "benchmark-candidates")
    met = met.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "item_id")

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    candidates = texts.join(met.select("_id", "_hash").distinct(), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    doc_windows = _every_window(candidates, ["doc_id", "text_hash"], size, literal, "doc")
    aligned = doc_windows.join(item_windows, "window")
    # A place is one exact distance, or a range of them; ranges overlap, so near distances share one.
    shift = F.col("doc_place") - F.col("item_place")
    near = F.floor(shift / DRIFT_WORDS)
    at = [F.struct(F.lit(drift).alias("drift"), x.cast("long").alias("at")) for drift, x in ((False, shift), (True, near), (True, near + 1))]
    places = aligned.withColumn("place", F.explode(F.array(*at))).groupBy("doc_id", "text_hash", "item_id", "place").agg(
        F.size(F.collect_set("item_place")).alias("n"),
        F.array_distinct(F.flatten(F.collect_list(_value_pairs()))).alias("pairs"),
    )
    one_to_one = (F.size(F.array_distinct("pairs.item_values")) == F.size("pairs")) & (
        F.size(F.array_distinct("pairs.doc_values")) == F.size("pairs")
    )
    found = places.join(totals, "item_id").filter(one_to_one & (F.col("n") >= coverage * F.col("n_windows")))
    found = found.select("doc_id", "text_hash", "item_id").union(_word_for_word(texts, short))
    return written(found.distinct(), "benchmark-matches")


def mark_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` with ``n_items`` found and ``kept``, false where there is one; see ``contaminated``.

    Long texts are searched whole.  Columns named like a result are replaced; all others stay as they are.
    """
    found = contaminated(documents, benchmark, **options)
    found = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    replaced = ("n_items", "kept")
    rows = documents.select(packed(documents, replaced), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return rows.join(found, same, "left").select(
        *unpacked(documents, replaced), F.coalesce("_n", F.lit(0)).alias("n_items"), F.col("_n").isNull().alias("kept")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of benchmark items in it; those with any are not kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(documents, read_table(spark, data_dir, "benchmark")).drop("text")
