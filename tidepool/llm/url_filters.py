"""URL rules by reversed host: prefixes become intervals, and a sorted sweep finds the active rules.

``blog.example.com`` becomes the key ``com/example/blog/``, so a host and all its subdomains are one
interval of keys, and the intervals of rules nest.  The start and the end of each interval carry the stack
of rules active from there on.  Hosts and interval bounds are sorted together in key ranges; each host takes
the stack of the last bound before it, and each URL the longest rule of that stack that fits its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import written
from tidepool.sources.tables import read_table

# Verdict, host and path prefix of each rule.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
DEFAULT_VERDICT = "allow"
# Key ranges that are swept independently, and the sampled hosts per range that place their bounds.
RANGES = 128
SAMPLES_PER_RANGE = 32

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _ASCII_UPPER, _ASCII_UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by ``/``, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _rules_by_key(rules: DataFrame) -> DataFrame:
    """``key, rules``: all rules of one host, longest last when sorted."""
    rule = F.concat("host", "path")
    fields = [F.length(rule).alias("length"), F.length("host").alias("host_length"), rule.alias("rule"), "path", "verdict"]
    return rules.select(host_key("host").alias("key"), F.struct(*fields).alias("rule")).groupBy("key").agg(
        F.collect_set("rule").alias("rules")
    )


def _enclosing(keys: DataFrame, own: DataFrame) -> DataFrame:
    """``key, outer, rules``: the rules of every interval that ``key`` lies in, its own included."""
    labels = F.split(F.expr("left(key, length(key) - 1)"), "/")
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "/"), F.lit("/"))
    )
    return keys.select("key", F.explode(prefixes).alias("outer")).join(own.withColumnRenamed("key", "outer"), "outer")


def interval_bounds(own: DataFrame) -> DataFrame:
    """``key, stack``: the stack of active rules from each start or end of an interval on.

    At an interval's end its own rules leave the stack, and those around it stay.
    """
    outside = F.when(F.col("outer") != F.col("key"), F.col("rules"))
    stacks = _enclosing(own.select("key"), own).groupBy("key").agg(
        F.flatten(F.collect_list("rules")).alias("inside"), F.flatten(F.collect_list(outside)).alias("after")
    )
    # "0" follows "/" directly, so this is the first key behind the interval.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("0"))
    return stacks.select("key", F.col("inside").alias("stack")).union(stacks.select(end, "after"))


def _key_ranges(hosts: DataFrame, ranges: int) -> list[str]:
    """Bounds that cut the sorted hosts into ranges, from a sample of fixed size."""
    wanted = ranges * SAMPLES_PER_RANGE
    every = max(1, hosts.count() // wanted)
    sampled = hosts.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).orderBy(F.xxhash64("key")).limit(2 * wanted)
    keys = sorted(r.key for r in sampled.select("key").collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def sweep(hosts: DataFrame, rules: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``key, stack`` for every row of ``hosts``: the stack of the last bound at or before its key.

    Each range of keys is sorted and swept on its own, starting from the stack active at its first key.
    """
    own = _rules_by_key(rules)
    starts = _key_ranges(hosts, ranges)
    first = hosts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, starts)).cast("array<string>")).alias("key"))
    open_stacks = _enclosing(first, own).groupBy("key").agg(F.flatten(F.collect_list("rules")).alias("stack"))
    bounds = interval_bounds(own).union(open_stacks).withColumn("is_host", F.lit(False))
    events = bounds.unionByName(hosts.select("key", F.lit(True).alias("is_host")), allowMissingColumns=True)
    number = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("key"))) if starts else F.lit(0)
    order = Window.partitionBy("range").orderBy("key", "is_host")
    swept = events.withColumn("range", number).withColumn("stack", F.last("stack", ignorenulls=True).over(order))
    return swept.filter("is_host").select("key", "stack")


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = DEFAULT_VERDICT, ranges: int = RANGES
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains when the URL's path starts with the rule's.  The longest fitting
    rule decides, the one with the longer host between equals; without one ``rule`` is null and ``verdict`` is
    ``default``.  Null URLs and those without ``://`` have an empty host and path.  Repeated rows are judged
    alike, and columns named like a result are replaced.  Without rules every URL gets the default.
    """
    results = ("host", "path", "rule", "verdict")
    carried = [F.col(f"`{c}`") for c in pages.columns if c not in results]
    located = pages.select(
        F.struct(*carried).alias("_page"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    )
    hosts = written(located.select("host").distinct().select("host", host_key(F.col("host")).alias("key")), "url-hosts")
    stacks = hosts.join(sweep(hosts.select("key"), rules, ranges), "key").select("host", "stack")
    fitting = F.array_max(F.filter("stack", lambda rule: F.col("path").startswith(rule["path"])))
    return located.join(stacks, "host", "left").withColumn("_best", fitting).select(
        "_page.*",
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in RULES))))
    rules = rules.toDF("verdict", "host", "path")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
