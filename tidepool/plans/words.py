"""Word counting jobs over lines of text files: totals, top-k, running counts and changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import tokens
from tidepool.operators.ordered import running_aggregates
from tidepool.session import prepare
from tidepool.sources.tables import table_path

LINES = "text_lines"
LINES_SCHEMA = "file_name string, line_no bigint, line string"

# Lines of a file are cut into blocks of this many for running counts, so that a frequent word
# is counted by many tasks.
LINE_BLOCK = 4096


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line table read with its declared schema; a repeated (file, line) is one line."""
    prepare(spark)
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, LINES)).dropDuplicates(["file_name", "line_no"])


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every token over all lines (map-side partial counts before the shuffle)."""
    return lines.select(F.explode(tokens(F.col(line))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_words_in_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read text files line by line, count words, and write ``word<TAB>count`` text files."""
    counts = word_counts(spark.read.text(input_path), "value")
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.text(output_path)
    return counts


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read counts written by :func:`count_words_in_files`."""
    parts = F.split(F.col("value"), "\t")
    n = F.size(parts)
    word = F.array_join(F.slice(parts, 1, n - 1), "\t")
    return spark.read.text(path).select(word.alias("word"), parts[n - 1].cast("long").alias("count"))


def word_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words (ties by word in code point order).

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a merge of k rows
    per partition, so no task sorts all words.
    """
    counts = word_counts(read_lines(spark, data_dir))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int").alias("rank"), "word", "count"
    )


def token_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, pos (from 0 within the line) and word."""
    return lines.select("file_name", "line_no", F.posexplode(tokens(F.col("line"))).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def _line_block(block: int) -> Column:
    return F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(block)).cast("long"))


def running_word_counts(lines: DataFrame, block: int = LINE_BLOCK, with_previous: bool = False) -> DataFrame:
    occ = token_occurrences(lines)
    return running_aggregates(
        occ, ["word"], ["file_name", "line_no", "pos"], [("count", "count", F.lit(1))], _line_block(block), with_previous=with_previous
    )


def word_running_counts(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """For every word occurrence, the count of that word so far in (file, line, position) order."""
    return running_word_counts(read_lines(spark, data_dir), block).select("file_name", "line_no", "pos", "word", "count")


def word_changes(lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """The updating word count as INSERT/DELETE change rows at every token occurrence."""
    run = running_word_counts(lines, block)
    change = F.when(
        F.col("count") == 1, F.array(F.struct(F.lit("INSERT").alias("type"), F.lit(1).cast("long").alias("count")))
    ).otherwise(
        F.array(
            F.struct(F.lit("DELETE").alias("type"), (F.col("count") - 1).alias("count")),
            F.struct(F.lit("INSERT").alias("type"), F.col("count").alias("count")),
        )
    )
    return run.select("file_name", "line_no", "pos", "word", F.explode(change).alias("c")).select(
        "file_name", "line_no", "pos", "c.type", "word", "c.count"
    )


def change_records(changes: DataFrame) -> DataFrame:
    """Change rows as JSON change records ``{"data": [{"word": .., "count": ..}], "type": ..}``."""
    return changes.select(
        F.to_json(F.struct(F.array(F.struct("word", "count")).alias("data"), F.col("type"))).alias("value")
    )


def word_count_changelog(spark: SparkSession, data_dir: str, block: int = LINE_BLOCK) -> DataFrame:
    """Word counts as a changelog, also written as JSON change records."""
    from tidepool.session import job_dir

    changes = word_changes(read_lines(spark, data_dir), block).persist()
    try:
        out = job_dir(spark, "word-changelog")
        change_records(changes).write.text(out)
        result = changes.select("file_name", "line_no", "pos", "type", "word", "count")
        path = job_dir(spark, "word-changes")
        result.write.parquet(path)
    finally:
        changes.unpersist()
    return spark.read.parquet(path)


# The fixed list of 18 words that generated word ids point into, in id order.
STREAM_WORDS = [
    "anemone", "barnacle", "blenny", "chiton", "clam", "cockle", "crab", "goby", "kelp",
    "limpet", "mussel", "nudibranch", "oyster", "prawn", "seagrass", "starfish", "urchin", "whelk",
]


def generated_words(numbers: DataFrame, seed: int) -> DataFrame:
    """A random word for each row number in ``value``; the same seed gives the same words, however rows are split."""
    word_id = F.pmod(F.xxhash64(F.lit(seed), F.col("value").cast("long")), F.lit(len(STREAM_WORDS))).cast("int")
    return numbers.select(id_to_word(word_id).alias("word"))


def id_to_word(word_id: Column) -> Column:
    return F.get(F.array(*[F.lit(w) for w in STREAM_WORDS]), word_id)


def generated_word_counts(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Batch form of the generated word stream: counts of as many random words as there are lines."""
    prepare(spark)
    lines = spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, LINES)).count()
    return generated_words(spark.range(lines).toDF("value"), seed).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
TOKENS_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM text_lines),
t AS (SELECT file_name, line_no, list_filter(regexp_split_to_array(line, '[\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda x: x <> '') AS toks FROM l),
o AS (SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM t)
"""
WORD_COUNTS_SQL = TOKENS_SQL + "SELECT word, COUNT(*) AS count FROM o GROUP BY word"
TOP_K_SQL = TOKENS_SQL + """, c AS (SELECT word, COUNT(*) AS count FROM o GROUP BY word)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c ORDER BY count DESC, word LIMIT 20"""
RUNNING_COUNTS_SQL = TOKENS_SQL + """SELECT file_name, line_no, pos, word,
  COUNT(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos ROWS UNBOUNDED PRECEDING) AS count FROM o"""
CHANGELOG_SQL = TOKENS_SQL + """, r AS (SELECT *, COUNT(*) OVER (PARTITION BY word ORDER BY file_name, line_no, pos ROWS UNBOUNDED PRECEDING) AS c FROM o)
SELECT file_name, line_no, pos, 'INSERT' AS type, word, c AS count FROM r
UNION ALL SELECT file_name, line_no, pos, 'DELETE', word, c - 1 FROM r WHERE c > 1"""

EXPECTED_SQL = {
    "word_top_k": (word_top_k, TOP_K_SQL),
    "word_running_counts": (word_running_counts, RUNNING_COUNTS_SQL),
    "word_count_changelog": (word_count_changelog, CHANGELOG_SQL),
}
