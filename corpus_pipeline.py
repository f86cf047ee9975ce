"""A training corpus from raw documents: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; ``run`` writes it and reads it back as the
next stage's documents, so a stage never recomputes those before it.  All but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.bpe import token_digests
from tidepool.llm.decontamination import mark_contaminated
from tidepool.llm.line_dedup import remove_repeated_lines
from tidepool.llm.quality_rules import assess
from tidepool.llm.simhash import near_duplicate_groups
from tidepool.llm.storage import written
from tidepool.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return assess(docs, read_table(spark, data_dir, "labels")).filter("kept").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents left without a word go."""
    # Written first: a filter on the shortened text would otherwise shorten it anew for every line.
    shortened = written(remove_repeated_lines(docs), "shortened-texts").filter(r"n_removed = 0 or text rlike '\\S'")
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return shortened.select(*docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; null ids count as one document."""
    groups = near_duplicate_groups(docs).filter("id <=> component_id").select(F.col("id").alias("_kept")).distinct()
    return docs.join(groups, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark")).filter("kept").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, per document."""
    return token_digests(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("simhash near-dedup", keep_one_per_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("bpe encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
