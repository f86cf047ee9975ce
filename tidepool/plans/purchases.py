"""Jobs over the purchase log: event-time windows, sessions, ordered per-buyer aggregates,
changelogs, late-row detection, user aggregates and encodings."""

from __future__ import annotations

from itertools import pairwise
from statistics import median

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.avro import from_avro_seq_name, to_avro_seq_name
from tidepool.operators.ordered import preceding_window, running_aggregates, seq_block, time_block
from tidepool.operators.sessions import sessionize
from tidepool.operators.user_aggregates import BatchAggregate, aggregate_with
from tidepool.session import job_dir
from tidepool.sources.tables import read_table
from tidepool.streaming.windows import closed_windows, describe_windows

PURCHASES = "purchase_log"

# Arrival-order blocks for per-buyer scans and event-time blocks for windows over time; each
# bounds the rows one task handles for a single buyer.
SEQ_BLOCK = 1 << 20
HOUR_BLOCK = 3600

def _price():
    """The 32-bit price widened to double before any sum."""
    return F.col("price").cast("double")


def purchases(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("ts", "name", "price")) -> DataFrame:
    """One row per purchase with ``seq`` and ``columns``.

    Rows sharing a seq are identical copies, so identical (seq, columns) rows are merged: a hash
    aggregate with a map-side partial step, reading only the columns the job needs.
    """
    return read_table(spark, data_dir, PURCHASES).select("seq", *columns).distinct()


def _windowed(df: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (
        df.groupBy("name", w.alias("w"))
        .agg(F.sum(_price()).alias("total"), F.count(F.lit(1)).alias("n"))
        .select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "n")
    )


def purchases_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of each buyer's purchases in 5-second tumbling event-time windows."""
    return _windowed(purchases(spark, data_dir), "5 seconds")


def purchases_slide_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count per buyer in 5-second windows starting every 2 seconds."""
    return _windowed(purchases(spark, data_dir), "5 seconds", "2 seconds")


def purchases_session_sum(spark: SparkSession, data_dir: str, block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """Sessions per buyer closed by more than 5 seconds without a purchase: sum and count."""
    return sessionize(
        purchases(spark, data_dir),
        keys=["name"],
        ts="ts",
        gap="5 seconds",
        partial_aggs=[F.sum(_price()).alias("total"), F.count(F.lit(1)).alias("n")],
        final_aggs={"total": F.sum("total"), "n": F.sum("n")},
        block=lambda c: time_block(c, block_seconds),
    ).select("name", "session_start", "session_end", "total", "n")


def purchases_session_dynamic(spark: SparkSession, data_dir: str, block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """Sessions per buyer where each purchase carries its own gap of 1 + (seq mod 12) minutes."""
    gap = F.concat((F.lit(1) + F.pmod(F.col("seq"), F.lit(12))).cast("string"), F.lit(" minutes"))
    return sessionize(
        purchases(spark, data_dir),
        keys=["name"],
        ts="ts",
        gap=gap,
        partial_aggs=[F.count(F.lit(1)).alias("n")],
        final_aggs={"n": F.sum("n")},
        block=lambda c: time_block(c, block_seconds),
        longest_gap="12 minutes",
    ).select("name", "session_start", "session_end", "n")


def purchases_over_max(spark: SparkSession, data_dir: str, block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """Largest price among each purchase and the buyer's two before it in (ts, seq) order."""
    return preceding_window(
        purchases(spark, data_dir).select("seq", "name", "ts", "price"),
        keys=["name"],
        order=["ts", "seq"],
        value="price",
        preceding=2,
        out="max_price",
        kind="max",
        block=time_block("ts", block_seconds),
    )


class MeanPrice(BatchAggregate):
    """The mean of the non-null prices, null when there is none."""

    state_ddl = "total double, cnt long"

    def start(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        prices = rows["price"].astype("float64")
        return rows[keys].assign(total=prices.fillna(0.0), cnt=prices.notna().astype("int64"))

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        return states.groupby(keys, dropna=False, sort=False, as_index=False)[["total", "cnt"]].sum()

    def finish(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        known = states["cnt"] > 0
        return states[keys].assign(mean_price=(states["total"] / states["cnt"].where(known, 1)).astype(object).where(known, None))


def purchases_window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per buyer and 5-second tumbling window, by a user vectorized aggregate."""
    windowed = purchases(spark, data_dir).select(
        "name",
        F.window("ts", "5 seconds").start.alias("window_start"),
        F.window("ts", "5 seconds").end.alias("window_end"),
        "price",
    )
    return aggregate_with(windowed, ["name", "window_start", "window_end"], MeanPrice, "mean_price double")


def running_totals(df: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Per buyer, in arrival order, the sum of non-null prices so far (0 before any); extra
    columns of ``df`` are kept."""
    staged = df.withColumn("_p", F.coalesce(_price(), F.lit(0.0)))
    out = running_aggregates(staged, ["name"], ["seq"], [("total", "sum", "_p")], seq_block("seq", block))
    return out.drop("_p")


def purchases_running_total(spark: SparkSession, data_dir: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per-buyer running total in arrival order, one row per purchase."""
    return running_totals(purchases(spark, data_dir, ("name", "price")), block).select("seq", "name", "total")


def purchases_running_total_ttl(spark: SparkSession, data_dir: str, ttl_seconds: float = 1.0, block: int = SEQ_BLOCK) -> DataFrame:
    """Per-buyer running total whose state expires after ``ttl_seconds`` of event time without a purchase.

    In arrival order, a purchase more than the TTL after the buyer's previous purchase restarts the
    total at its own price; a late purchase (earlier than the previous one) never restarts it.
    """
    return expiring_totals(purchases(spark, data_dir), ttl_seconds, block).select("seq", "name", "total")


def expiring_totals(df: DataFrame, ttl_seconds: float = 1.0, block: int = SEQ_BLOCK) -> DataFrame:
    """Per buyer in arrival order, the total since the buyer's last restart (see
    :func:`purchases_running_total_ttl`); extra columns of ``df`` are kept."""
    blk = seq_block("seq", block)
    base = df.withColumn("_p", F.coalesce(_price(), F.lit(0.0)))
    prev = running_aggregates(base, ["name"], ["seq"], [("_last_ts", "last", "ts")], blk, with_previous=True)
    gap_us = F.unix_micros("ts") - F.unix_micros("_last_ts_prev")
    flagged = prev.withColumn(
        "_restart", (F.col("_last_ts_prev").isNull() | (gap_us > F.lit(int(ttl_seconds * 1_000_000)))).cast("long")
    ).drop("_last_ts", "_last_ts_prev")
    segments = running_aggregates(flagged, ["name"], ["seq"], [("_segment", "sum", "_restart")], blk)
    totals = running_aggregates(segments, ["name", "_segment"], ["seq"], [("total", "sum", "_p")], blk)
    return totals.drop("_segment", "_p")


def purchases_count_window_sum(spark: SparkSession, data_dir: str, size: int = 2, block: int = SEQ_BLOCK) -> DataFrame:
    """Sums over count windows of ``size`` consecutive purchases per buyer; incomplete tails dropped."""
    base = purchases(spark, data_dir, ("name", "price"))
    numbered = running_aggregates(base, ["name"], ["seq"], [("_k", "count", F.lit(1))], seq_block("seq", block))
    return (
        numbered.withColumn("window_index", F.floor((F.col("_k") - 1) / F.lit(size)).cast("long"))
        .groupBy("name", "window_index")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum(_price()).alias("total"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") == size)
        .drop("_n")
    )


def purchases_max_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final largest price and purchase count per buyer."""
    return purchases(spark, data_dir, ("name", "price")).groupBy("name").agg(
        F.max("price").alias("max_price"), F.count(F.lit(1)).alias("purchases")
    )


def purchases_total_changelog(spark: SparkSession, data_dir: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Each buyer's updating total as changes: ``+I`` first, then ``-U``/``+U`` pairs when it changes."""
    base = purchases(spark, data_dir, ("name", "price")).select("seq", "name", F.coalesce(_price(), F.lit(0.0)).alias("_p"))
    run = running_aggregates(base, ["name"], ["seq"], [("t", "sum", "_p")], seq_block("seq", block), with_previous=True)
    changes = (
        F.when(F.col("t_prev").isNull(), F.array(F.struct(F.lit("+I").alias("op"), F.col("t").alias("total"))))
        .when(
            F.col("t") != F.col("t_prev"),
            F.array(
                F.struct(F.lit("-U").alias("op"), F.col("t_prev").alias("total")),
                F.struct(F.lit("+U").alias("op"), F.col("t").alias("total")),
            ),
        )
        .otherwise(F.array().cast("array<struct<op:string,total:double>>"))
    )
    return run.select("name", "seq", F.explode(changes).alias("c")).select("name", "seq", "c.op", "c.total")


def late_purchases(df: DataFrame, delay_seconds: int = 3, window_seconds: int = 5, block: int = SEQ_BLOCK) -> DataFrame:
    """Mark purchases whose tumbling window had closed under the watermark when they arrived.

    The watermark before a purchase is the largest event time among earlier arrivals minus the
    delay: a running maximum over the whole log in arrival order, computed per block of arrivals
    with carries between blocks.
    """
    staged = df.withColumn("_one", F.lit(1))
    running = running_aggregates(staged, [], ["seq"], [("_max_ts", "max", "ts")], seq_block("seq", block), with_previous=True)
    window_us = window_seconds * 1_000_000
    start_us = F.floor(F.unix_micros("ts") / F.lit(window_us)) * F.lit(window_us)
    return running.drop("_one", "_max_ts").select(
        "*",
        F.timestamp_micros((start_us + F.lit(window_us)).cast("long")).alias("window_end"),
        (F.col("_max_ts_prev") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark"),
    ).drop("_max_ts_prev").withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def purchases_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases too late for their 5-second window under a watermark 3 s behind the latest event.

    The window sums of the on-time purchases are written alongside; the late purchases are the
    side output returned here.
    """
    marked = late_purchases(purchases(spark, data_dir)).persist()
    try:
        out = job_dir(spark, "purchase-window-sums")
        _windowed(marked.filter(~F.col("late")), "5 seconds").write.parquet(f"{out}/window_sums")
        marked.filter(F.col("late")).select("seq", "name", "ts", "window_end", "watermark").write.parquet(f"{out}/late")
    finally:
        marked.unpersist()
    return spark.read.parquet(f"{out}/late")


def purchases_daily_top_buyers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` buyers with the largest totals (ties by name).

    The per-day ranking is a window limited to ``k`` rows, which Spark plans as a group limit that
    keeps only the top ``k`` of each day before and after the shuffle.
    """
    daily = (
        purchases(spark, data_dir)
        .filter(F.col("name").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "name")
        .agg(F.coalesce(F.sum(_price()), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("total").desc(), F.col("name").asc()))
    return daily.withColumn("rank", rank).filter(F.col("rank") <= k).select("day", "rank", "name", "total", "n")


def _identity_batches(batches):
    """User code over column batches: each Arrow record batch is passed on unchanged."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(batch.columns, schema=batch.schema)


def purchases_batch_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass the whole purchase log through user code as Arrow column batches and back."""
    log = read_table(spark, data_dir, PURCHASES)
    return log.mapInArrow(_identity_batches, log.schema)


def purchases_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro-encode (seq, name) of every purchase as message values and decode them back."""
    encoded = purchases(spark, data_dir, ("name",)).select("seq", to_avro_seq_name("seq", "name").alias("value"))
    return encoded.select("seq", "value", from_avro_seq_name("value")["name"].alias("decoded"))


def profile_day(window: dict) -> tuple[int, float | None, int]:
    """Purchases of one window, their middle price, and the longest time without one in microseconds."""
    prices = [p["price"] for p in window["rows"] if p["price"] is not None]
    bounds = (window["window_start"].value // 1000, window["window_end"].value // 1000)
    times = sorted([*bounds, *(p["at"] for p in window["rows"])])
    return len(window["rows"]), float(median(prices)) if prices else None, max(b - a for a, b in pairwise(times))


def window_profiles(log: DataFrame, size: str = "1 day") -> DataFrame:
    """``name, window_start, window_end, purchases, median_price, longest_pause_us`` of a purchase stream in time order."""
    rows = log.dropDuplicates(["seq"]).withColumns({"at": F.unix_micros("ts"), "price": _price()})
    windows = closed_windows(rows, ["name"], "ts", size, ["at", "price"])
    return describe_windows(windows, profile_day, "purchases long, median_price double, longest_pause_us long")


WINDOW_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT seq, ts, name, price, to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS w FROM purchase_log),
g AS (SELECT *, epoch_us(ts) - COALESCE(epoch_us(LAG(ts) OVER (PARTITION BY name, w ORDER BY ts, seq)), epoch_us(w)) AS pause FROM p)
SELECT name, w AS window_start, w + INTERVAL 1 DAY AS window_end, COUNT(*) AS purchases, median(CAST(price AS DOUBLE)) AS median_price,
       CAST(GREATEST(MAX(pause), epoch_us(w) + 86400000000 - epoch_us(MAX(ts))) AS BIGINT) AS longest_pause_us
FROM g GROUP BY name, w
"""


def with_latest_times(df: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """``df`` with the latest event time of the whole log before and after each purchase, in arrival order."""
    marked = running_aggregates(df, [], ["seq"], [("latest", "max", "ts")], seq_block("seq", block), with_previous=True)
    return marked.withColumnRenamed("latest_prev", "latest_before")


MAX_SEQ = 9223372036854775807


def timer_firings(df: DataFrame, delay_seconds: int = 2, block: int = SEQ_BLOCK, value_block_seconds: int = HOUR_BLOCK) -> DataFrame:
    """Event-time timers: each purchase asks for a timer at ts + delay for its buyer.

    In arrival order the watermark after a purchase is the largest ts so far minus the delay and
    1 ms.  A distinct (buyer, timer time) fires right after the first purchase, at or after the one
    that asked for it, whose watermark reaches the timer time; timers still waiting fire at the end
    of input.  Each firing reports the buyer's total over the purchases processed until then.

    Everything is expressed as blocked running aggregates: the watermark is a running maximum in
    arrival order; the firing purchase of a timer is a running minimum over watermark steps taken
    in descending time; the total is a running sum per buyer in arrival order.
    """
    delay = F.expr(f"INTERVAL {delay_seconds} SECONDS") + F.expr("INTERVAL 1 MILLISECOND")
    base = df.select("seq", "name", "ts", F.coalesce(_price(), F.lit(0.0)).alias("_p"))

    marks = running_aggregates(base, [], ["seq"], [("_top", "max", "ts")], seq_block("seq", block), with_previous=True)
    steps = marks.where(F.col("_top_prev").isNull() | (F.col("_top") > F.col("_top_prev"))).select(
        (F.col("_top") - delay).alias("_at"), F.col("seq").alias("_s"), F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("_ask")
    )
    timers = base.groupBy("name", (F.col("ts") + F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("_at")).agg(F.min("seq").alias("_ask"))
    probes = timers.select("_at", F.lit(None).cast("long").alias("_s"), F.lit(1).alias("_kind"), "name", "_ask")
    both = steps.unionByName(probes).withColumn("_neg", -F.unix_micros("_at"))
    scanned = running_aggregates(
        both,
        [],
        ["_neg", "_kind"],
        [("_first", "min", "_s")],
        F.floor(F.col("_neg") / F.lit(value_block_seconds * 1_000_000)).cast("long"),
    )
    fired = scanned.where(F.col("_kind") == 1).select(
        "name",
        F.col("_at").alias("timer_time"),
        F.when(F.col("_first").isNull(), F.lit(MAX_SEQ)).otherwise(F.greatest("_ask", "_first")).alias("seq"),
        F.lit(1).alias("_kind"),
        F.lit(0.0).alias("_p"),
    )
    buys = base.select("name", F.lit(None).cast("timestamp").alias("timer_time"), "seq", F.lit(0).alias("_kind"), "_p")
    totals = running_aggregates(buys.unionByName(fired), ["name"], ["seq", "_kind"], [("total", "sum", "_p")], seq_block("seq", block))
    return totals.where(F.col("_kind") == 1).select("name", "timer_time", "total")


def purchases_timer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct (buyer, ts + 2 s) timer, the buyer's total when the timer fires."""
    return timer_firings(purchases(spark, data_dir))


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
PURCHASES_SQL = "(SELECT DISTINCT * FROM purchase_log)"

TUMBLE_SUM_SQL = f"""
SELECT name, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
       SUM(CAST(price AS DOUBLE)) AS total, COUNT(*) AS n
FROM {PURCHASES_SQL} GROUP BY ALL
"""

SLIDE_SUM_SQL = f"""
WITH w AS (
  SELECT name, price, UNNEST(generate_series(CAST(floor((epoch_us(ts) - 5000000) / 2000000) AS BIGINT) + 1,
                                             CAST(floor(epoch_us(ts) / 2000000) AS BIGINT))) AS k
  FROM {PURCHASES_SQL})
SELECT name, to_timestamp(k * 2) AS window_start, to_timestamp(k * 2 + 5) AS window_end,
       SUM(CAST(price AS DOUBLE)) AS total, COUNT(*) AS n
FROM w GROUP BY ALL
"""

SESSION_SUM_SQL = f"""
WITH p AS (SELECT * FROM {PURCHASES_SQL}),
m AS (SELECT *, MAX(ts) OVER (PARTITION BY name ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM p),
f AS (SELECT *, SUM(CASE WHEN prev_max IS NULL OR ts > prev_max + INTERVAL 5 SECOND THEN 1 ELSE 0 END)
                 OVER (PARTITION BY name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT name, MIN(ts) AS session_start, MAX(ts) + INTERVAL 5 SECOND AS session_end,
       SUM(CAST(price AS DOUBLE)) AS total, COUNT(*) AS n
FROM f GROUP BY name, sid
"""

SESSION_DYNAMIC_SQL = f"""
WITH p AS (SELECT *, ts + to_minutes(CAST(1 + seq % 12 AS BIGINT)) AS fin FROM {PURCHASES_SQL}),
m AS (SELECT *, MAX(fin) OVER (PARTITION BY name ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM p),
f AS (SELECT *, SUM(CASE WHEN prev_end IS NULL OR ts > prev_end THEN 1 ELSE 0 END)
                 OVER (PARTITION BY name ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT name, MIN(ts) AS session_start, MAX(fin) AS session_end, COUNT(*) AS n
FROM f GROUP BY name, sid
"""

OVER_MAX_SQL = f"""
SELECT seq, name, ts, price,
       MAX(price) OVER (PARTITION BY name ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS max_price
FROM {PURCHASES_SQL}
"""

WINDOW_MEAN_SQL = f"""
SELECT name, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
       AVG(CAST(price AS DOUBLE)) AS mean_price
FROM {PURCHASES_SQL} GROUP BY ALL
"""

RUNNING_TOTAL_SQL = f"""
SELECT seq, name, SUM(COALESCE(CAST(price AS DOUBLE), 0)) OVER (PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total
FROM {PURCHASES_SQL}
"""

RUNNING_TOTAL_TTL_SQL = f"""
WITH p AS (SELECT *, LAG(ts) OVER (PARTITION BY name ORDER BY seq) AS prev_ts FROM {PURCHASES_SQL}),
f AS (SELECT *, SUM(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 1 SECOND THEN 1 ELSE 0 END)
                 OVER (PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS seg FROM p)
SELECT seq, name, SUM(COALESCE(CAST(price AS DOUBLE), 0)) OVER (PARTITION BY name, seg ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total
FROM f
"""

COUNT_WINDOW_SUM_SQL = f"""
WITH p AS (SELECT *, (ROW_NUMBER() OVER (PARTITION BY name ORDER BY seq) - 1) // 2 AS window_index FROM {PURCHASES_SQL})
SELECT name, window_index, MIN(seq) AS first_seq, MAX(seq) AS last_seq, SUM(CAST(price AS DOUBLE)) AS total
FROM p GROUP BY name, window_index HAVING COUNT(*) = 2
"""

MAX_BY_BUYER_SQL = f"SELECT name, MAX(price) AS max_price, COUNT(*) AS purchases FROM {PURCHASES_SQL} GROUP BY name"

TOTAL_CHANGELOG_SQL = f"""
WITH p AS (SELECT name, seq, COALESCE(CAST(price AS DOUBLE), 0) AS pr FROM {PURCHASES_SQL}),
r AS (SELECT *, SUM(pr) OVER (PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS t,
             SUM(pr) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_prev,
             ROW_NUMBER() OVER (PARTITION BY name ORDER BY seq) AS k FROM p)
SELECT name, seq, '+I' AS op, t AS total FROM r WHERE k = 1
UNION ALL SELECT name, seq, '-U', t_prev FROM r WHERE k > 1 AND pr <> 0
UNION ALL SELECT name, seq, '+U', t FROM r WHERE k > 1 AND pr <> 0
"""

LATE_ROWS_SQL = f"""
WITH p AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS watermark,
                  to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end FROM {PURCHASES_SQL})
SELECT seq, name, ts, window_end, watermark FROM p WHERE window_end <= watermark
"""

DAILY_TOP_BUYERS_SQL = f"""
WITH d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, name, COALESCE(SUM(CAST(price AS DOUBLE)), 0) AS total, COUNT(*) AS n
           FROM {PURCHASES_SQL} WHERE name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY total DESC, encode(name) ASC) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, name, total, n FROM r WHERE rank <= 10
"""

BATCH_ROUNDTRIP_SQL = "SELECT seq, ts, name, price FROM purchase_log"


def purchases_on_time_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, 5-second tumbling window sums of the purchases that arrived on time under a
    watermark 3 s behind the latest event time: what a streaming window sum reports once late
    purchases are dropped."""
    marked = late_purchases(purchases(spark, data_dir))
    return _windowed(marked.filter(~F.col("late")), "5 seconds")


ON_TIME_WINDOW_SUMS_SQL = f"""
WITH p AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS watermark,
                  to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end FROM {PURCHASES_SQL})
SELECT name, window_end - INTERVAL 5 SECOND AS window_start, window_end, SUM(CAST(price AS DOUBLE)) AS total, COUNT(*) AS n
FROM p WHERE watermark IS NULL OR window_end > watermark GROUP BY ALL
"""


def purchases_hourly_buyer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring of the device feed: per buyer and UTC hour of event time, the purchases, their
    total and largest price, and how many of them arrived too late for their 5-second window
    (watermark 3 s behind the latest event time in arrival order)."""
    marked = late_purchases(purchases(spark, data_dir))
    return (
        marked.groupBy("name", F.window("ts", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(_price()).alias("total"),
            F.max("price").alias("max_price"),
            F.sum(F.col("late").cast("long")).alias("late"),
        )
        .select("name", F.col("w.start").alias("hour_start"), "purchases", "total", "max_price", "late")
    )


HOURLY_BUYER_STATS_SQL = f"""
WITH p AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS watermark,
                  to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end FROM {PURCHASES_SQL})
SELECT name, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, COUNT(*) AS purchases,
       SUM(CAST(price AS DOUBLE)) AS total, MAX(price) AS max_price,
       CAST(SUM(CASE WHEN window_end <= watermark THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM p GROUP BY ALL
"""
