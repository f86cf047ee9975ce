"""Jobs over the user event and country topics: decoding, dimension enrichment (fixed and
changing), event-time windows, sessions, distinct counts and re-encoding."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.topics import country_fields, user_event_fields
from tidepool.operators.dedup import latest_per_key
from tidepool.operators.joins import checked_broadcast
from tidepool.operators.ordered import running_aggregates, time_block
from tidepool.operators.sessions import sessionize
from tidepool.session import job_dir
from tidepool.sources.tables import read_spread, read_table
from tidepool.sources.topics import decoded_body, unique_messages
from tidepool.tables.catalog import Catalog

USERS = "user_feed"
COUNTRIES = "country_feed"
HOUR_BLOCK = 3600
DAY_BLOCK = 86400
MISSING_NAME = "Unknown"
MISSING_POPULATION = -1


def user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user event message with its decoded body and parsed fields."""
    frame = unique_messages(read_spread(spark, data_dir, USERS))
    return user_event_fields(frame.select("partition", "offset", "timestamp", "key", decoded_body("value").alias("body")))


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are JSON objects: the events."""
    return user_messages(spark, data_dir).filter("is_event")


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that carry a userId."""
    return user_events(spark, data_dir).filter(F.col("userId").isNotNull())


def country_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable country message: a JSON object with a string countryCode."""
    frame = unique_messages(read_table(spark, data_dir, COUNTRIES))
    parsed = country_fields(frame.select("partition", "offset", "timestamp", decoded_body("value").alias("body")))
    return parsed.filter(F.col("is_object") & F.col("countryCode").isNotNull()).select(
        "countryCode", "countryName", "population", "timestamp", "partition", "offset"
    )


def latest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest message per exact country code by (timestamp, partition, offset)."""
    return latest_per_key(country_versions(spark, data_dir), ["countryCode"], ["timestamp", "partition", "offset"])


def latest_country_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country dimension: latest row per code, nulls kept."""
    return latest_countries(spark, data_dir).select("countryCode", "countryName", "population", "timestamp")


def enrich_with_latest(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Left-join events to a latest-per-code dimension broadcast to every task (size checked).

    A matched row keeps the dimension's values, nulls included; a miss or a null code gives
    ``Unknown`` and ``-1``.
    """
    side = checked_broadcast(
        dim.select(
            F.col("countryCode").alias("_code"),
            F.col("countryName").alias("_name"),
            F.col("population").alias("_pop"),
            F.lit(True).alias("_hit"),
        )
    )
    joined = events.join(side, events["countryCode"] == side["_code"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[F.col(c) for c in events.columns],
        F.when(hit, F.col("_name")).otherwise(F.lit(MISSING_NAME)).alias("countryName"),
        F.when(hit, F.col("_pop")).otherwise(F.lit(MISSING_POPULATION).cast("long")).alias("countryPopulation"),
    )


def enrich_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user event with its country's name and population from the full, latest dimension."""
    events = user_events(spark, data_dir).select("partition", "offset", "userId", "countryCode")
    return enrich_with_latest(events, latest_countries(spark, data_dir))


def enrich_as_of(events: DataFrame, versions: DataFrame, block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """Attach to each event the latest dimension version published at or before it.

    Versions and events are put in one stream per country code ordered by (time, dimension
    first, partition, offset); each event takes the last version seen so far.  That running "last
    value" is computed per time block with carries between blocks, so a country with a large
    share of events is still spread over many tasks.
    """
    ev = events.select(
        "*",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<name:string,population:bigint>").alias("_dim"),
    )
    dims = versions.select(
        F.col("timestamp"),
        F.col("partition"),
        F.col("offset"),
        F.col("countryCode"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("countryName").alias("name"), F.col("population").alias("population")).alias("_dim"),
    )
    for c in events.columns:
        if c not in dims.columns:
            dims = dims.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    both = ev.unionByName(dims.select(*ev.columns))
    seen = running_aggregates(
        both,
        ["countryCode"],
        ["timestamp", "_kind", "partition", "offset"],
        [("_ver", "last", "_dim")],
        time_block("timestamp", block_seconds),
    )
    hit = F.col("_ver").isNotNull()
    return seen.filter(F.col("_kind") == 1).select(
        *[F.col(c) for c in events.columns],
        F.when(hit, F.col("_ver.name")).otherwise(F.lit(MISSING_NAME)).alias("countryName"),
        F.when(hit, F.col("_ver.population")).otherwise(F.lit(MISSING_POPULATION).cast("long")).alias("countryPopulation"),
    )


def enrich_user_events_updating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event enriched with the latest country row published at or before the event."""
    events = user_events(spark, data_dir).select("partition", "offset", "timestamp", "userId", "countryCode")
    return enrich_as_of(events, country_versions(spark, data_dir))


def country_event_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events and distinct users per country name and UTC hour."""
    events = user_events(spark, data_dir).select("timestamp", "userId", "countryCode")
    enriched = enrich_with_latest(events, latest_countries(spark, data_dir))
    return (
        enriched.groupBy(F.window("timestamp", "1 hour").alias("w"), "countryName")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "countryName", "events", "users")
    )


def user_country_switches(spark: SparkSession, data_dir: str, block_seconds: int = DAY_BLOCK) -> DataFrame:
    """Events from another country than the user's event before, which point to shared or moved accounts.

    Codes are compared without surrounding spaces and in upper case.  Events without a known country neither switch
    nor count as the event before.
    """
    code = F.translate(F.trim("countryCode"), ascii_lowercase, ascii_uppercase)
    events = identified_events(spark, data_dir).select("partition", "offset", "timestamp", "userId", code.alias("country_code"))
    known = events.filter(~F.col("country_code").isin("", "XX"))
    seen = F.struct("country_code", "timestamp")
    order = ["timestamp", "partition", "offset"]
    both = running_aggregates(known, ["userId"], order, [("last", "last", seen)], time_block("timestamp", block_seconds), with_previous=True)
    return both.filter(F.col("last_prev.country_code") != F.col("country_code")).select(
        *known.columns, F.col("last_prev.country_code").alias("previous_code"), F.col("last_prev.timestamp").alias("previous_timestamp")
    )


def approx_distinct_users_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog-estimated distinct users per country code and UTC hour.

    Each task keeps a fixed-size sketch per group and sketches are merged after the shuffle, so
    the cost does not grow with the number of distinct users.
    """
    return (
        user_events(spark, data_dir)
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "countryCode")
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("userId", rsd).alias("users_approx"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "countryCode", "events", "users_approx")
    )


def user_events_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode events into a typed table; write non-object messages to a quarantine beside it."""
    msgs = user_messages(spark, data_dir).persist()
    try:
        out = job_dir(spark, "user-events")
        msgs.filter("is_event").select("partition", "offset", "timestamp", "userId", "countryCode").write.parquet(f"{out}/events")
        msgs.filter(~F.col("is_event")).select("partition", "offset", F.col("body").alias("raw_data")).write.parquet(f"{out}/quarantine")
    finally:
        msgs.unpersist()
    return spark.read.parquet(f"{out}/events")


EVENTS = "user_events"


def land_user_events(catalog: Catalog, messages: DataFrame) -> None:
    """Add the events of a batch of messages to the event table; those that the table has already are left out."""
    bodies = unique_messages(messages).select("partition", "offset", "timestamp", decoded_body("value").alias("body"))
    events = user_event_fields(bodies).filter("is_event").drop("body", "is_event")
    if not catalog.create_if_missing(EVENTS, events):
        catalog.append(EVENTS, events.join(catalog.read(EVENTS).select("partition", "offset"), ["partition", "offset"], "left_anti"))


def daily_event_table(catalog: Catalog, batches: list[DataFrame], max_rows: int = 1_000_000) -> DataFrame:
    """Land batches in a table that is partitioned by day from the second on, then compact its files.

    Gives ``day, events, users, files`` per day, with at most ``max_rows`` events in a file.
    """
    for number, batch in enumerate(batches):
        land_user_events(catalog, batch)
        if not number:
            catalog.add_partition_field(EVENTS, "day", "to_date(timestamp)")
    catalog.compact(EVENTS, max_rows=max_rows)
    days = catalog.read(EVENTS).groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users"))
    return days.join(catalog.file_counts(EVENTS), "day").select("day", "events", "users", "files")


# CSV writing options: keep spaces, quote with double quotes and double inner quotes.  Spark
# writes a null as an empty unquoted field and an empty string as a quoted empty field.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def user_events_csv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each event as a CSV message value ``userId,countryCode`` in a topic-shaped folder."""
    encoded = user_events(spark, data_dir).select(
        "partition", "offset", "key", F.to_csv(F.struct("userId", "countryCode"), CSV_OPTIONS).alias("value")
    )
    out = job_dir(spark, "user-events-csv")
    encoded.write.parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "value")


def _counts(events: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    w = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return (
        events.groupBy("userId", w.alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select("userId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    )


def user_tumble_counts(spark: SparkSession, data_dir: str, size: str = "5 minutes") -> DataFrame:
    """Events per user in tumbling event-time windows."""
    return _counts(identified_events(spark, data_dir), size)


def user_slide_counts(spark: SparkSession, data_dir: str, size: str = "5 minutes", slide: str = "2 minutes") -> DataFrame:
    """Events per user in sliding event-time windows."""
    return _counts(identified_events(spark, data_dir), size, slide)


def user_session_counts(spark: SparkSession, data_dir: str, gap: str = "5 minutes", block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """Sessions of each user's events separated by more than ``gap`` of inactivity."""
    return sessionize(
        identified_events(spark, data_dir),
        keys=["userId"],
        ts="timestamp",
        gap=gap,
        partial_aggs=[F.count(F.lit(1)).alias("events")],
        final_aggs={"events": F.sum("events")},
        block=lambda c: time_block(c, block_seconds),
    ).select("userId", "session_start", "session_end", "events")


def enriched_user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes", block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """User sessions (30-minute gap) with the country of the session's last event and its name."""
    # The greatest of these is the last event, and carries its country.
    event = F.struct("timestamp", "partition", "offset", "countryCode")
    sessions = sessionize(
        identified_events(spark, data_dir),
        keys=["userId"],
        ts="timestamp",
        gap=gap,
        partial_aggs=[F.count(F.lit(1)).alias("events"), F.max(event).alias("last")],
        final_aggs={"events": F.sum("events"), "last": F.max("last")},
        block=lambda c: time_block(c, block_seconds),
        shuffle_rows=True,
    ).withColumn("countryCode", F.col("last.countryCode")).drop("last")
    enriched = enrich_with_latest(sessions, latest_countries(spark, data_dir))
    return enriched.select("userId", "session_start", "session_end", "countryCode", "countryName", "events")


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
USER_EVENTS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS body FROM user_feed),
mo AS (SELECT *, COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) AS ok FROM m),
e AS (SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN json_extract_string(body, '$.userId') END AS userId,
             CASE WHEN ok THEN json_extract_string(body, '$.countryCode') END AS countryCode
      FROM mo WHERE ok),
cm AS (SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS body FROM country_feed),
co AS (SELECT *, COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) AS ok FROM cm),
ct AS (SELECT *, CASE WHEN ok THEN json_type(body, '$.countryCode') END AS code_type,
              CASE WHEN ok THEN json_type(body, '$.countryName') END AS name_type,
              CASE WHEN ok THEN json_type(body, '$.population') END AS pop_type FROM co),
v AS (SELECT "partition", "offset", "timestamp", CASE WHEN ok THEN json_extract_string(body, '$.countryCode') END AS countryCode,
             CASE WHEN name_type = 'VARCHAR' THEN json_extract_string(body, '$.countryName') END AS countryName,
             CASE WHEN pop_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.population') AS BIGINT) END AS population
      FROM ct WHERE ok AND code_type = 'VARCHAR'),
d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY countryCode ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS k FROM v) WHERE k = 1)
"""

LATEST_DIM_SQL = USER_EVENTS_SQL + "SELECT countryCode, countryName, population, \"timestamp\" FROM d"
ENRICH_SQL = USER_EVENTS_SQL + """SELECT e."partition", e."offset", e.userId, e.countryCode,
  CASE WHEN d.countryCode IS NULL THEN 'Unknown' ELSE d.countryName END AS countryName,
  CASE WHEN d.countryCode IS NULL THEN -1 ELSE d.population END AS countryPopulation
FROM e LEFT JOIN d ON e.countryCode = d.countryCode"""
ENRICH_UPDATING_SQL = USER_EVENTS_SQL + """, last_at AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY countryCode, "timestamp" ORDER BY "partition" DESC, "offset" DESC) AS j FROM v) WHERE j = 1)
SELECT e."partition", e."offset", e."timestamp", e.userId, e.countryCode,
  CASE WHEN x.countryCode IS NULL THEN 'Unknown' ELSE x.countryName END AS countryName,
  CASE WHEN x.countryCode IS NULL THEN -1 ELSE x.population END AS countryPopulation
FROM e ASOF LEFT JOIN last_at x ON e.countryCode = x.countryCode AND e."timestamp" >= x."timestamp\""""
COUNTRY_HOURLY_SQL = USER_EVENTS_SQL + """, en AS (
  SELECT e.*, CASE WHEN d.countryCode IS NULL THEN 'Unknown' ELSE d.countryName END AS countryName
  FROM e LEFT JOIN d ON e.countryCode = d.countryCode)
SELECT to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600 + 3600) AS window_end,
       countryName, COUNT(*) AS events, COUNT(DISTINCT userId) AS users
FROM en GROUP BY ALL"""
DECODE_SQL = USER_EVENTS_SQL + "SELECT \"partition\", \"offset\", \"timestamp\", userId, countryCode FROM e"
COUNTRY_SWITCHES_SQL = USER_EVENTS_SQL + """, k AS (
  SELECT "partition", "offset", "timestamp", userId, translate(trim(countryCode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country_code
  FROM e WHERE userId IS NOT NULL AND countryCode IS NOT NULL),
p AS (SELECT *, LAG(country_code) OVER w AS previous_code, LAG("timestamp") OVER w AS previous_timestamp
      FROM k WHERE country_code NOT IN ('', 'XX') WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", "partition", "offset"))
SELECT * FROM p WHERE previous_code <> country_code"""
DAILY_TABLE_SQL = USER_EVENTS_SQL + """SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS events, COUNT(DISTINCT userId) AS users,
  CAST(ceil(COUNT(*) / 1000000) AS BIGINT) AS files FROM e GROUP BY day"""
TUMBLE_COUNTS_SQL = USER_EVENTS_SQL + """SELECT userId, to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300) AS window_start,
  to_timestamp(floor(epoch_us("timestamp") / 300000000) * 300 + 300) AS window_end, COUNT(*) AS events
FROM e WHERE userId IS NOT NULL GROUP BY ALL"""
SLIDE_COUNTS_SQL = USER_EVENTS_SQL + """, w AS (SELECT userId, UNNEST(generate_series(
    CAST(floor((epoch_us("timestamp") - 300000000) / 120000000) AS BIGINT) + 1, CAST(floor(epoch_us("timestamp") / 120000000) AS BIGINT))) AS k
  FROM e WHERE userId IS NOT NULL)
SELECT userId, to_timestamp(k * 120) AS window_start, to_timestamp(k * 120 + 300) AS window_end, COUNT(*) AS events FROM w GROUP BY ALL"""
SESSION_COUNTS_SQL = USER_EVENTS_SQL + """, m2 AS (SELECT *, MAX("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp", "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM e WHERE userId IS NOT NULL),
f AS (SELECT *, SUM(CASE WHEN prev_max IS NULL OR "timestamp" > prev_max + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY userId ORDER BY "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM m2)
SELECT userId, MIN("timestamp") AS session_start, MAX("timestamp") + INTERVAL 5 MINUTE AS session_end, COUNT(*) AS events
FROM f GROUP BY userId, sid"""
ENRICHED_SESSIONS_SQL = USER_EVENTS_SQL + """, m2 AS (SELECT *, MAX("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp", "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM e WHERE userId IS NOT NULL),
f AS (SELECT *, SUM(CASE WHEN prev_max IS NULL OR "timestamp" > prev_max + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY userId ORDER BY "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM m2),
s AS (SELECT userId, MIN("timestamp") AS session_start, MAX("timestamp") + INTERVAL 30 MINUTE AS session_end,
             arg_max_null(countryCode, ("timestamp", "partition", "offset")) AS countryCode, COUNT(*) AS events
      FROM f GROUP BY userId, sid)
SELECT s.userId, s.session_start, s.session_end, s.countryCode,
  CASE WHEN d.countryCode IS NULL THEN 'Unknown' ELSE d.countryName END AS countryName, s.events
FROM s LEFT JOIN d ON s.countryCode = d.countryCode"""

EXPECTED_SQL = {
    "latest_country_dim": (latest_country_dim, LATEST_DIM_SQL),
    "enrich_user_events": (enrich_user_events, ENRICH_SQL),
    "enrich_user_events_updating": (enrich_user_events_updating, ENRICH_UPDATING_SQL),
    "country_event_counts_hourly": (country_event_counts_hourly, COUNTRY_HOURLY_SQL),
    "user_events_decode": (user_events_decode, DECODE_SQL),
    "user_country_switches": (user_country_switches, COUNTRY_SWITCHES_SQL),
    "user_tumble_counts": (user_tumble_counts, TUMBLE_COUNTS_SQL),
    "user_slide_counts": (user_slide_counts, SLIDE_COUNTS_SQL),
    "user_session_counts": (user_session_counts, SESSION_COUNTS_SQL),
    "enriched_user_sessions": (enriched_user_sessions, ENRICHED_SESSIONS_SQL),
}
