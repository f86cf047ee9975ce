"""Athlete roster table jobs: load once, count, preview, delete, branch and merge, and change
the partition layout with a full rewrite."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import job_dir
from tidepool.sources.tables import read_table
from tidepool.tables.catalog import Catalog, differences

ROSTER = "athlete_roster"
TABLE = "athletes"
COLUMNS = [
    "competitorId", "competitorName", "firstName", "lastName", "gender", "countryOfOriginCode",
    "countryOfOriginName", "affiliateName", "age", "height", "weight", "overallRank", "overallScore",
]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster as loaded from its CSV: every column text, repeated lines kept."""
    return read_table(spark, data_dir, ROSTER).select(*COLUMNS)


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an athlete CSV with a header; every column is text.

    A quoted empty field is an empty string and an unquoted empty field is null: the null marker
    is a NUL character, which no text field holds, so only truly empty fields read as null.  Quoted
    values may have line breaks, so each file is read by one task.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("nullValue", "\0")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .schema(SCHEMA)
        .csv(path)
    )


def load_table(catalog: Catalog, rows: DataFrame) -> bool:
    """``CREATE TABLE IF NOT EXISTS athletes AS SELECT * FROM csv``; a second call changes nothing."""
    return catalog.create_if_missing(TABLE, rows)


def athletes_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct athletes per country code, each spelling and null its own group."""
    return roster(spark, data_dir).groupBy("countryOfOriginCode").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("competitorId").alias("athletes")
    )


def athletes_first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview: any ``n`` rows of the table."""
    return roster(spark, data_dir).limit(n)


def country_is(code: str) -> Column:
    return F.col("countryOfOriginCode") == F.lit(code)


def athletes_delete_country(spark: SparkSession, data_dir: str, code: str = "FR") -> DataFrame:
    """Delete the rows of one country code (exact match); rows with a null code stay."""
    with Catalog(spark, job_dir(spark, "athletes-delete")) as catalog:
        load_table(catalog, roster(spark, data_dir))
        catalog.delete_where(TABLE, country_is(code))
        return catalog.read(TABLE)


def branch_delete_merge(catalog: Catalog, code: str, branch: str = "etl") -> tuple[int, int, int, int]:
    """Branch, delete one country on the branch, check main, merge; the four counts."""
    total_main = catalog.read(TABLE).count()
    catalog.create_branch(branch, [TABLE])
    catalog.delete_where(TABLE, country_is(code), branch=branch)
    total_branch = catalog.read(TABLE, branch).count()
    before = catalog.read(TABLE).count()
    catalog.merge_branch(branch, [TABLE])
    after = catalog.read(TABLE).count()
    return total_main, total_branch, before, after


def athletes_branch_delete_merge(spark: SparkSession, data_dir: str, code: str = "FR") -> DataFrame:
    """Row counts of main and a branch around deleting one country on the branch and merging it."""
    with Catalog(spark, job_dir(spark, "athletes-branch")) as catalog:
        load_table(catalog, roster(spark, data_dir))
        counts = branch_delete_merge(catalog, code)
    return spark.createDataFrame(
        [counts], "total_main bigint, total_branch bigint, total_main_before_merge bigint, total_main_after_merge bigint"
    )


def corrected_code(code: Column) -> Column:
    """The code without surrounding spaces and with a to z in upper case."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def review_branch(catalog: Catalog, code: str, branch: str = "review") -> DataFrame:
    """Correct all country codes and delete one country on a branch, and list what differs from main."""
    catalog.create_branch(branch, [TABLE])
    corrected = catalog.read(TABLE, branch).withColumn("countryOfOriginCode", corrected_code(F.col("countryOfOriginCode")))
    catalog.replace(TABLE, corrected, branch)
    catalog.delete_where(TABLE, country_is(code), branch)
    return differences(catalog.read(TABLE), catalog.read(TABLE, branch), "competitorId").select(
        "competitorId", "change", F.col("old.countryOfOriginCode").alias("old_code"), F.col("new.countryOfOriginCode").alias("new_code"), "lines"
    )


def athletes_branch_review(spark: SparkSession, data_dir: str, code: str = "FR") -> DataFrame:
    """Every difference that merging a branch with corrected codes and one country less would make; it is then merged."""
    base = job_dir(spark, "athletes-review")
    with Catalog(spark, base) as catalog:
        load_table(catalog, roster(spark, data_dir))
        review_branch(catalog, code).write.parquet(f"{base}/differences")
        catalog.merge_branch("review", [TABLE])
    return spark.read.parquet(f"{base}/differences")


def partition_value(column: str) -> str:
    """SQL for a column as text that names a folder: N for null, V and the value otherwise.

    Folder names cannot tell null from an empty text, and '007' would be read back as a number.
    """
    return f"IF({column} IS NULL, 'N', CONCAT('V', {column}))"


def athletes_partition_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition by country, add the first letter of firstName as a partition field, and rewrite all data.

    Between the last two steps the table has the new field while all files keep their old layout.
    """
    order = ["countryOfOriginCode", "competitorId"]
    with Catalog(spark, job_dir(spark, "athletes-layout")) as catalog:
        rows = roster(spark, data_dir).withColumn("name_prefix", F.substring("firstName", 1, 1))
        catalog.create_if_missing(TABLE, rows, {"_country": partition_value("countryOfOriginCode")}, sort_by=order)
        catalog.add_partition_field(TABLE, "_prefix", partition_value("name_prefix"))
        catalog.compact(TABLE, sort_by=order)
        return catalog.read(TABLE).groupBy("countryOfOriginCode", "name_prefix").agg(F.count(F.lit(1)).alias("rows"))


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
COUNTRY_COUNTS_SQL = """SELECT countryOfOriginCode, COUNT(*) AS rows, COUNT(DISTINCT competitorId) AS athletes
FROM athlete_roster GROUP BY countryOfOriginCode"""
DELETE_COUNTRY_SQL = "SELECT * FROM athlete_roster WHERE countryOfOriginCode IS DISTINCT FROM 'FR'"
BRANCH_DELETE_MERGE_SQL = """SELECT COUNT(*) AS total_main,
  COUNT(*) FILTER (WHERE countryOfOriginCode IS DISTINCT FROM 'FR') AS total_branch,
  COUNT(*) AS total_main_before_merge,
  COUNT(*) FILTER (WHERE countryOfOriginCode IS DISTINCT FROM 'FR') AS total_main_after_merge
FROM athlete_roster"""
PARTITION_REWRITE_SQL = """SELECT countryOfOriginCode, substr(firstName, 1, 1) AS name_prefix, COUNT(*) AS rows
FROM athlete_roster GROUP BY ALL"""
BRANCH_REVIEW_SQL = """
WITH a AS (SELECT competitorId, countryOfOriginCode AS old, translate(trim(countryOfOriginCode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
           FROM athlete_roster)
SELECT competitorId, IF(code = 'FR', 'deleted', 'changed') AS change, old AS old_code, NULLIF(code, 'FR') AS new_code, COUNT(*) AS lines
FROM a WHERE code = 'FR' OR code <> old GROUP BY competitorId, old, code"""
LOAD_TABLE_SQL = "SELECT * FROM athlete_roster"

EXPECTED_SQL = {
    "athletes_country_counts": (athletes_country_counts, COUNTRY_COUNTS_SQL),
    "athletes_delete_country": (athletes_delete_country, DELETE_COUNTRY_SQL),
    "athletes_branch_delete_merge": (athletes_branch_delete_merge, BRANCH_DELETE_MERGE_SQL),
    "athletes_branch_review": (athletes_branch_review, BRANCH_REVIEW_SQL),
    "athletes_partition_rewrite": (athletes_partition_rewrite, PARTITION_REWRITE_SQL),
}
