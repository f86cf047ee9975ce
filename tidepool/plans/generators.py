"""Producers of invented topic messages and rows, drawing realistic values from landed topics.

Each generator is a ``spark.range`` projection, so it scales to any row count, and every random
choice is a seeded hash of the row id, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.contacts import text_at
from tidepool.functions.json_fields import with_json_object
from tidepool.functions.text import stripped
from tidepool.session import job_dir
from tidepool.sinks.folders import write_topic_folder
from tidepool.sources.generated import draw_from_pool, indexed_pool, indexed_pools, random_digits, random_text, uniform_long
from tidepool.sources.tables import read_table
from tidepool.sources.topics import decoded_body, unique_messages

# Stand-in values used only when a source topic holds no usable value for a field.
FALLBACK_TEXT = {"name": "Alex", "surname": "Smith", "job": "Engineer", "company": "Acme Ltd"}
STREETS = ["Main Street", "Oak Avenue", "River Road", "Hill Lane", "Park Way"]
DOMAINS = ["example.com", "example.org", "example.net"]

# The dimension rows every country topic starts with: code, name and population.
FIXED_COUNTRIES = [("US", "United States", 331002651), ("DE", "Germany", 83783942), ("FR", "France", 67084000)]

# The user events every user event topic starts with; XX is a code no country has.
FIXED_USER_EVENTS = [("user1", "US"), ("user2", "DE"), ("user3", "XX")]


def _object_bodies(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    frame = unique_messages(read_table(spark, data_dir, topic))
    return with_json_object(frame.select(decoded_body("value").alias("body")), "body", "doc").where(F.col("doc").isNotNull())


def _pick(items: list[str], seed: int, field: str) -> F.Column:
    return F.get(F.array(*[F.lit(x) for x in items]), uniform_long(seed, field, F.col("seq"), 0, len(items) - 1).cast("int"))


def _write_topic(spark: SparkSession, messages: DataFrame, job: str) -> DataFrame:
    out = job_dir(spark, job)
    write_topic_folder(messages.select("seq", F.col("value").cast("binary").alias("value")), out)
    return spark.read.parquet(out).select("seq", F.col("value").cast("string").alias("value"))


def person_records(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 1) -> DataFrame:
    """``n`` person messages with names, jobs and companies drawn from the person topic."""
    bodies = _object_bodies(spark, data_dir, "person_feed")
    fields = ("name", "surname", "job", "company")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), stripped(text_at(F.col("doc"), f"$.{f}")).alias("value")) for f in fields])
    )
    values = bodies.select(pairs.alias("p")).select("p.field", "p.value").where(F.length("value") > 0)
    pools, sizes = indexed_pools(spark, values, seed)
    rows = spark.range(n).select(F.col("id").alias("seq"))
    for field in fields:
        pool = pools.where(F.col("field") == field).select("value", "idx")
        rows = draw_from_pool(rows, pool, sizes.get(field, 0), seed, field, field, F.lit(FALLBACK_TEXT[field]))
    seq = F.col("seq")
    age_days = uniform_long(seed, "age", seq, 18 * 366, 90 * 365)
    salary_cents = uniform_long(seed, "salary", seq, 3_000_000, 12_000_000)
    local = F.lower(F.regexp_replace(F.concat_ws(".", "name", "surname"), r"\s+", ""))
    person = F.struct(
        uniform_long(seed, "id", seq, 0, 99999).alias("id"),
        F.col("name"),
        F.col("surname"),
        F.concat(local, uniform_long(seed, "mail", seq, 1, 99).cast("string"), F.lit("@"), _pick(DOMAINS, seed, "domain")).alias("email"),
        F.concat(F.lit("+"), uniform_long(seed, "cc", seq, 1, 99).cast("string"), F.lit(" "), random_digits(seed, "tel", seq, 3), F.lit("-"), random_digits(seed, "tel2", seq, 4)).alias("phone"),
        F.concat_ws(", ", F.concat(uniform_long(seed, "no", seq, 1, 9999).cast("string"), F.lit(" "), _pick(STREETS, seed, "street")), random_digits(seed, "zip", seq, 5)).alias("address"),
        F.date_format(F.date_sub(F.current_date(), age_days.cast("int")), "yyyy-MM-dd").alias("birthdate"),
        F.col("job"),
        F.col("company"),
        random_digits(seed, "card", seq, 16).alias("credit_card"),
        (salary_cents / F.lit(100)).cast("decimal(9,2)").alias("salary"),
    )
    return rows.select("seq", F.to_json(person).alias("value"))


def generate_persons_topic(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 1) -> DataFrame:
    """Write ``n`` invented person messages to a person-topic-shaped folder and return them."""
    return _write_topic(spark, person_records(spark, data_dir, n, seed), "persons-topic")


def sensor_records(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 1) -> DataFrame:
    """``n`` sensor messages: JSON readings for sensor ids seen in the person topic, or compact strings."""
    bodies = _object_bodies(spark, data_dir, "person_feed")
    ids = bodies.select(text_at(F.col("doc"), "$.sensor_id").alias("v")).where(F.col("v").rlike(r"^sensor[0-9]+$"))
    pool, size = indexed_pool(spark, ids, "v", seed)
    rows = spark.range(n).select(F.col("id").alias("seq"))
    rows = draw_from_pool(rows, pool, size, seed, "sensor", "sensor_id", F.concat(F.lit("sensor"), uniform_long(seed, "sid", F.col("seq"), 1, 99).cast("string")))
    seq = F.col("seq")
    is_json = uniform_long(seed, "kind", seq, 0, 1) == 0
    reading = (uniform_long(seed, "reading", seq, 1500, 4000) / F.lit(100)).cast("decimal(5,2)")
    moment = F.timestamp_seconds(F.lit(1772323200) + uniform_long(seed, "time", seq, 0, 30 * 86400))
    as_json = F.to_json(
        F.struct(F.col("sensor_id"), reading.alias("reading"), F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"))
    )
    compact = F.format_string(
        "sensor_%d:%.2f", uniform_long(seed, "k", seq, 1, 5), (uniform_long(seed, "t", seq, 2000, 3500) / F.lit(100)).cast("double")
    )
    return rows.select("seq", F.when(is_json, "json").otherwise("compact").alias("kind"), F.when(is_json, as_json).otherwise(compact).alias("value"))


def generate_sensor_readings_topic(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 1) -> DataFrame:
    """Write ``n`` invented sensor messages to a person-topic-shaped folder and return them."""
    records = sensor_records(spark, data_dir, n, seed)
    out = job_dir(spark, "sensor-topic")
    write_topic_folder(records.select("seq", "kind", F.col("value").cast("binary").alias("value")), out)
    return spark.read.parquet(out).select("seq", "kind", F.col("value").cast("string").alias("value"))


def _country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    bodies = _object_bodies(spark, data_dir, "country_feed")
    code = F.upper(F.trim(text_at(F.col("doc"), "$.countryCode")))
    name = text_at(F.col("doc"), "$.countryName")
    return bodies.select(F.struct(code.alias("code"), name.alias("name")).alias("v")).where(
        F.col("v.code").rlike(r"^[A-Za-z]{2}$") & (F.length(F.trim(F.col("v.name"))) > 0)
    )


def _fixed(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ddl)


def generate_country_topic(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 1) -> DataFrame:
    """Three fixed countries, then ``n`` countries drawn from the country topic, as JSON messages."""
    pool, size = indexed_pool(spark, _country_pairs(spark, data_dir), "v", seed)
    rows = spark.range(n).select((F.col("id") + 3).alias("seq"))
    fallback = F.struct(F.lit("ZZ").alias("code"), F.lit("Zedland").alias("name"))
    rows = draw_from_pool(rows, pool, size, seed, "country", "pick", fallback)
    drawn = rows.select("seq", F.col("pick.code").alias("countryCode"), F.col("pick.name").alias("countryName"), uniform_long(seed, "pop", F.col("seq"), 100000, 999999).alias("population"))
    fixed = _fixed(spark, FIXED_COUNTRIES, "seq long, countryCode string, countryName string, population long")
    both = fixed.unionByName(drawn)
    return _write_topic(spark, both.select("seq", F.to_json(F.struct("countryCode", "countryName", "population")).alias("value")), "country-topic")


def generate_user_event_topic(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 1) -> DataFrame:
    """Three fixed user events, then ``n`` events with codes found in the country topic."""
    codes = _country_pairs(spark, data_dir).select(F.col("v.code").alias("code"))
    pool, size = indexed_pool(spark, codes, "code", seed)
    rows = spark.range(n).select((F.col("id") + 3).alias("seq"))
    rows = draw_from_pool(rows, pool, size, seed, "code", "countryCode", F.lit("ZZ"))
    drawn = rows.select("seq", F.concat(F.lit("user"), uniform_long(seed, "user", F.col("seq"), 0, 9).cast("string")).alias("userId"), "countryCode")
    fixed = _fixed(spark, FIXED_USER_EVENTS, "seq long, userId string, countryCode string")
    both = fixed.unionByName(drawn)
    return _write_topic(spark, both.select("seq", F.to_json(F.struct("userId", "countryCode")).alias("value")), "user-event-topic")


def generate_random_rows(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    seed: int = 1,
    id_min: int | None = None,
    id_max: int | None = None,
    data_length: int = 100,
) -> DataFrame:
    """``n`` random rows shaped like contact records: id within bounds, data of a fixed length.

    By default the id bounds are the smallest and largest id of the contact records.
    """
    if id_min is None or id_max is None:
        bounds = read_table(spark, data_dir, "contact_records").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        id_min = bounds["lo"] if id_min is None else id_min
        id_max = bounds["hi"] if id_max is None else id_max
    seq = F.col("id")
    return spark.range(n).select(
        uniform_long(seed, "id", seq, int(id_min), int(id_max)).cast("long").alias("id"),
        random_text(seed, "data", seq, data_length).alias("data"),
    )


def random_row_stream(spark: SparkSession, rows_per_second: int, seed: int, id_min: int, id_max: int, data_length: int = 100):
    """Unbounded form: the rate source drives the same field rules at a fixed rate."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return ticks.select(
        uniform_long(seed, "id", F.col("value"), id_min, id_max).cast("long").alias("id"),
        random_text(seed, "data", F.col("value"), data_length).alias("data"),
    )
