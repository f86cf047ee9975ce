"""Jobs over contact records: JSON fields, joins, groupings, changelogs, user functions and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.contacts import contact_fields
from tidepool.functions.user_functions import ContactCity, contact_row_to_country, increment_tel, mentions_land
from tidepool.operators.ordered import running_aggregates, seq_block
from tidepool.operators.user_aggregates import Largest, SignedTotals, aggregate_with
from tidepool.session import job_dir
from tidepool.sinks.console import printed
from tidepool.sinks.index import latest_documents, write_documents
from tidepool.sources.tables import read_table

CONTACTS = "contact_records"
AGES = "contact_ages"

# Ids are cut into blocks of this many consecutive values for running aggregates, so that a
# country holding a large share of contacts is scanned by many tasks.
ID_BLOCK = 1 << 20


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact id: a repeated id is an exact copy, so identical rows are merged."""
    return read_table(spark, data_dir, CONTACTS).distinct()


def parsed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contact_fields(contacts(spark, data_dir))


def contacts_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id with the nested country of each contact (null when the document has none)."""
    return printed(parsed_contacts(spark, data_dir).select("id", "country"), job_dir(spark, "contact-countries"))


PARSE_CONTACT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION parse_contact(data STRING)
RETURNS TABLE (name STRING, tel BIGINT, country STRING)
RETURN SELECT
  CASE WHEN schema_of_variant(try_variant_get(d, '$.name', 'variant')) = 'STRING'
       THEN try_variant_get(d, '$.name', 'string') END,
  CASE WHEN schema_of_variant(try_variant_get(d, '$.tel', 'variant')) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT')
       THEN try_variant_get(d, '$.tel', 'bigint')
       WHEN schema_of_variant(try_variant_get(d, '$.tel', 'variant')) = 'STRING'
            AND try_variant_get(d, '$.tel', 'string') RLIKE '^[0-9]+$'
       THEN try_cast(try_variant_get(d, '$.tel', 'string') AS BIGINT) END,
  CASE WHEN schema_of_variant(try_variant_get(d, '$.addr.country', 'variant')) = 'STRING'
       THEN try_variant_get(d, '$.addr.country', 'string') END
FROM (SELECT try_parse_json(data) AS d)
WHERE data RLIKE '^\\\\s*[{]' AND try_parse_json('{"v":' || data || '}') IS NOT NULL AND try_parse_json('[' || data || ']') IS NOT NULL
"""

LATERAL_QUERY_SQL = "SELECT c.id, t.name, t.tel, t.country FROM contacts c, LATERAL parse_contact(c.data) t"


def contacts_parse_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over a temporary view, with a SQL table function joined laterally to each contact."""
    contacts(spark, data_dir).createOrReplaceTempView("contacts")
    spark.sql(PARSE_CONTACT_SQL)
    return spark.sql(LATERAL_QUERY_SQL)


def contacts_tel_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one to the integer tel inside each document with a vectorized user function."""
    return contacts(spark, data_dir).select("id", increment_tel(F.col("data")).alias("data"))


def contacts_tel_increment_filter(spark: SparkSession, data_dir: str, needle: str = "land") -> DataFrame:
    """Parsed contacts with tel + 1 whose country contains ``needle`` (case-sensitive)."""
    return (
        parsed_contacts(spark, data_dir)
        .filter(F.col("country").contains(needle))
        .select("id", "name", F.try_add(F.col("tel"), F.lit(1).cast("long")).alias("tel"), "country")
    )


def contacts_id_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the id in place by ``<id>_<name>`` (null when the name is null)."""
    return parsed_contacts(spark, data_dir).select(
        F.concat(F.col("id").cast("string"), F.lit("_"), F.col("name")).alias("id"), "data"
    )


def contacts_join_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of contacts with their ages on id, keeping both keys."""
    ages = read_table(spark, data_dir, AGES).select(F.col("id").alias("r_id"), "age")
    people = contacts(spark, data_dir)
    return people.join(ages, people["id"] == ages["r_id"], "inner").select("id", "data", "r_id", "age")


def contacts_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each name on the letter ``i`` (empty pieces kept) with a lateral table function."""
    parsed_contacts(spark, data_dir).select("id", "name").createOrReplaceTempView("contact_names")
    return spark.sql(
        "SELECT id, CAST(pos AS INT) AS pos, token FROM contact_names "
        "LATERAL VIEW posexplode(split(name, 'i', -1)) pieces AS pos, token"
    )


def contacts_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_contacts(spark, data_dir).select("country").distinct()


def contacts_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts and largest tel per nested country (null country is its own group)."""
    return (
        parsed_contacts(spark, data_dir)
        .groupBy("country")
        .agg(F.count("id").alias("contacts"), F.max("tel").alias("max_tel"))
    )


def contacts_country_changelog(spark: SparkSession, data_dir: str, block: int = ID_BLOCK) -> DataFrame:
    """The grouped count and largest tel per country as a changelog, in id order.

    A country's first contact inserts (``+I``); each later contact retracts the previous values
    (``-U``) and inserts the new ones (``+U``) at its id.
    """
    running = running_aggregates(
        parsed_contacts(spark, data_dir).select("id", "country", "tel"),
        keys=["country"],
        order=["id"],
        aggs=[("cnt", "count", F.lit(1)), ("max_tel", "max", "tel")],
        block=seq_block("id", block),
        with_previous=True,
    )
    first = F.col("cnt_prev").isNull()
    changes = F.when(
        first, F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("cnt"), F.col("max_tel").alias("max_tel")))
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), F.col("cnt_prev").alias("cnt"), F.col("max_tel_prev").alias("max_tel")),
            F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("cnt"), F.col("max_tel").alias("max_tel")),
        )
    )
    return running.select("id", "country", F.explode(changes).alias("c")).select(
        "id", "c.op", "country", F.col("c.cnt").cast("long").alias("cnt"), "c.max_tel"
    )


def contacts_running_tel_sum(spark: SparkSession, data_dir: str, block: int = ID_BLOCK) -> DataFrame:
    """Per country, the running sum of tel after every contact in id order (0 when none yet)."""
    running = running_aggregates(
        parsed_contacts(spark, data_dir).select("id", "country", "tel"),
        keys=["country"],
        order=["id"],
        aggs=[("running_tel", "sum", "tel")],
        block=seq_block("id", block),
    )
    return running.select("id", "country", F.coalesce("running_tel", F.lit(0)).cast("long").alias("running_tel"))


def contacts_country_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and tel sum per country by the user's mergeable accumulator (partials merged per key)."""
    contacts = parsed_contacts(spark, data_dir).select("country", F.col("tel").alias("value"))
    return aggregate_with(contacts, ["country"], SignedTotals, "rows long, total long").toDF("country", "cnt", "total_tel")


def contacts_top2_tel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest tel values per country from a user table aggregate (several rows per group)."""
    contacts = parsed_contacts(spark, data_dir).select("country", F.col("tel").alias("value"))
    return aggregate_with(contacts, ["country"], Largest, "rank int, value long").toDF("country", "rank", "tel")


def contacts_flat_map_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(f0, f1) = (id, city) from a user table function; only its own columns are kept."""
    people = contacts(spark, data_dir)
    return people.lateralJoin(ContactCity(F.col("id").outer(), F.col("data").outer())).select("f0", "f1")


def contacts_row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each whole contact row through a user row function returning (id, country), flattened."""
    people = contacts(spark, data_dir)
    return people.select(contact_row_to_country(F.struct(*[F.col(c) for c in people.columns])).alias("r")).select("r.*")


def contacts_data_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """id plus the length of data in characters, computed in one job mixing row and table steps."""
    return contacts(spark, data_dir).transform(
        lambda df: df.withColumn("total", F.col("id") + F.length("data").cast("long"))
    )


def contacts_multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route contacts into two declared sink tables in one job; a contact may reach both.

    Route ``first`` takes tel above 500; route ``second`` takes contacts whose raw text contains
    ``land`` by a user predicate.  The parsed input is persisted so both routes read it once.
    """
    from tidepool.sinks.declared import declare_table, insert_into

    base = job_dir(spark, "contact-routes")
    first = declare_table(spark, "route_first", "id bigint, data string", f"{base}/first")
    second = declare_table(spark, "route_second", "id bigint, data string", f"{base}/second")
    parsed = parsed_contacts(spark, data_dir).select("id", "data", "tel").persist()
    try:
        insert_into(parsed.filter(F.col("tel") > 500).select("id", "data"), first)
        insert_into(parsed.filter(mentions_land(F.col("data"))).select("id", "data"), second)
    finally:
        parsed.unpersist()
    return (
        spark.table(first).select(F.lit("first").alias("route"), "id", "data")
        .unionByName(spark.table(second).select(F.lit("second").alias("route"), "id", "data"))
    )


def _documents(parsed: DataFrame) -> DataFrame:
    fields = [("name", F.col("name")), ("tel", F.col("tel").cast("string")), ("country", F.col("country")), ("city", F.col("city"))]
    entries = F.array(*[F.struct(F.lit(k).alias("k"), v.alias("v")) for k, v in fields])
    kept = F.filter(entries, lambda e: e["v"].isNotNull())
    return F.map_from_entries(kept)


def contact_documents(spark: SparkSession, data_dir: str, index: str | None = None) -> DataFrame:
    parsed = parsed_contacts(spark, data_dir)
    idx = F.lit(index) if index is not None else F.lower(F.col("country"))
    docs = parsed.select(idx.alias("index"), F.col("id").cast("string").alias("doc_id"), _documents(parsed).alias("doc"))
    return latest_documents(docs.filter(F.col("index").isNotNull()))


def _write_index(spark: SparkSession, docs: DataFrame, job: str) -> DataFrame:
    out = job_dir(spark, job)
    write_documents(docs, folder=out.removeprefix("file:"))
    return spark.read.schema("index string, doc_id string, doc map<string,string>").json(out)


def contacts_index_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts as keyed documents in the index ``contacts``; a repeated id replaces its document."""
    return _write_index(spark, contact_documents(spark, data_dir, index="contacts"), "index-contacts")


def contacts_index_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts as keyed documents in one index per lower-cased country; null countries skipped."""
    return _write_index(spark, contact_documents(spark, data_dir), "index-by-country")


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
CONTACT_FIELDS_SQL = """
WITH c AS (SELECT DISTINCT id, data FROM contact_records),
p AS (SELECT id, data, COALESCE(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, FALSE) AS obj FROM c),
f AS (SELECT id, data, obj,
  CASE WHEN obj AND json_type(data, '$.name') = 'VARCHAR' THEN json_extract_string(data, '$.name') END AS name,
  CASE WHEN obj AND json_type(data, '$.tel') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(data, '$.tel') AS BIGINT)
       WHEN obj AND json_type(data, '$.tel') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.tel'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(data, '$.tel') AS BIGINT) END AS tel,
  CASE WHEN obj AND json_type(data, '$.addr.country') = 'VARCHAR' THEN json_extract_string(data, '$.addr.country') END AS country,
  CASE WHEN obj AND json_type(data, '$.addr.city') = 'VARCHAR' THEN json_extract_string(data, '$.addr.city') END AS city
FROM p)
"""

JSON_FIELDS_SQL = CONTACT_FIELDS_SQL + "SELECT id, country FROM f"
PARSE_LATERAL_SQL = CONTACT_FIELDS_SQL + "SELECT id, name, tel, country FROM f WHERE obj"
TEL_INCREMENT_FILTER_SQL = CONTACT_FIELDS_SQL + "SELECT id, name, tel + 1 AS tel, country FROM f WHERE contains(country, 'land')"
ID_LABEL_SQL = CONTACT_FIELDS_SQL + "SELECT CAST(id AS VARCHAR) || '_' || name AS id, data FROM f"
JOIN_AGES_SQL = "SELECT c.id, c.data, a.id AS r_id, a.age FROM (SELECT DISTINCT id, data FROM contact_records) c JOIN contact_ages a ON c.id = a.id"
NAME_SPLIT_SQL = CONTACT_FIELDS_SQL + """, s AS (SELECT id, string_split(name, 'i') AS parts FROM f WHERE name IS NOT NULL)
SELECT id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS token FROM s"""
DISTINCT_COUNTRIES_SQL = CONTACT_FIELDS_SQL + "SELECT DISTINCT country FROM f"
COUNTRY_STATS_SQL = CONTACT_FIELDS_SQL + "SELECT country, COUNT(*) AS contacts, MAX(tel) AS max_tel FROM f GROUP BY country"
COUNTRY_CHANGELOG_SQL = CONTACT_FIELDS_SQL + """, r AS (
  SELECT id, country,
    COUNT(*) OVER w AS cnt, MAX(tel) OVER w AS max_tel,
    COUNT(*) OVER wp AS cnt_prev, MAX(tel) OVER wp AS max_tel_prev
  FROM f WINDOW w AS (PARTITION BY country ORDER BY id ROWS UNBOUNDED PRECEDING),
                wp AS (PARTITION BY country ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id, '+I' AS op, country, cnt, max_tel FROM r WHERE cnt = 1
UNION ALL SELECT id, '-U', country, cnt_prev, max_tel_prev FROM r WHERE cnt > 1
UNION ALL SELECT id, '+U', country, cnt, max_tel FROM r WHERE cnt > 1"""
RUNNING_TEL_SUM_SQL = CONTACT_FIELDS_SQL + """SELECT id, country,
  CAST(SUM(COALESCE(tel, 0)) OVER (PARTITION BY country ORDER BY id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_tel FROM f"""
COUNTRY_UDAF_SQL = CONTACT_FIELDS_SQL + "SELECT country, COUNT(*) AS cnt, CAST(COALESCE(SUM(tel), 0) AS BIGINT) AS total_tel FROM f GROUP BY country"
TOP2_TEL_SQL = CONTACT_FIELDS_SQL + """, r AS (SELECT country, tel, ROW_NUMBER() OVER (PARTITION BY country ORDER BY tel DESC) AS rank
  FROM f WHERE tel IS NOT NULL)
SELECT country, CAST(rank AS INTEGER) AS rank, tel FROM r WHERE rank <= 2"""
FLAT_MAP_CITIES_SQL = CONTACT_FIELDS_SQL + "SELECT id AS f0, city AS f1 FROM f WHERE obj"
ROW_MAP_SQL = CONTACT_FIELDS_SQL + "SELECT id, country FROM f"
DATA_LENGTH_SQL = "SELECT id, data, id + length(data) AS total FROM (SELECT DISTINCT id, data FROM contact_records)"
MULTI_SINK_SQL = CONTACT_FIELDS_SQL + """SELECT 'first' AS route, id, data FROM f WHERE tel > 500
UNION ALL SELECT 'second', id, data FROM f WHERE contains(data, 'land')"""

EXPECTED_SQL = {
    "contacts_json_fields": (contacts_json_fields, JSON_FIELDS_SQL),
    "contacts_parse_lateral": (contacts_parse_lateral, PARSE_LATERAL_SQL),
    "contacts_tel_increment_filter": (contacts_tel_increment_filter, TEL_INCREMENT_FILTER_SQL),
    "contacts_id_label": (contacts_id_label, ID_LABEL_SQL),
    "contacts_join_ages": (contacts_join_ages, JOIN_AGES_SQL),
    "contacts_name_split": (contacts_name_split, NAME_SPLIT_SQL),
    "contacts_distinct_countries": (contacts_distinct_countries, DISTINCT_COUNTRIES_SQL),
    "contacts_country_stats": (contacts_country_stats, COUNTRY_STATS_SQL),
    "contacts_country_changelog": (contacts_country_changelog, COUNTRY_CHANGELOG_SQL),
    "contacts_running_tel_sum": (contacts_running_tel_sum, RUNNING_TEL_SUM_SQL),
    "contacts_country_udaf": (contacts_country_udaf, COUNTRY_UDAF_SQL),
    "contacts_top2_tel": (contacts_top2_tel, TOP2_TEL_SQL),
    "contacts_flat_map_cities": (contacts_flat_map_cities, FLAT_MAP_CITIES_SQL),
    "contacts_row_map": (contacts_row_map, ROW_MAP_SQL),
    "contacts_data_length": (contacts_data_length, DATA_LENGTH_SQL),
    "contacts_multi_sink": (contacts_multi_sink, MULTI_SINK_SQL),
}
