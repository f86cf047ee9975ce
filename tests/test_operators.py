from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators.ordered import running_aggregates, seq_block, time_block
from tidepool.operators.sessions import sessionize
from tidepool.operators.windows import process_windows
from tidepool.session import shared_dir


def test_process_windows_sees_bounds(spark):
    # made-up sightings of one crab, in milliseconds
    rows = [("crab", t) for t in (2, 3, 7, 11, 12, 13, 22)]
    df = spark.createDataFrame(rows, "key string, t long").withColumn("ts", F.timestamp_millis("t"))

    def count(key, start, end, pdf):
        return pd.DataFrame({"key": [key[0]], "start": [start], "end": [end], "n": [len(pdf)]})

    out = process_windows(df, ["key"], "ts", "5 milliseconds", count, "key string, start timestamp, end timestamp, n long")
    got = sorted((r.start.microsecond // 1000, r.end.microsecond // 1000, r.n) for r in out.collect())
    assert got == [(0, 5, 2), (5, 10, 1), (10, 15, 3), (20, 25, 1)]


def test_csv_value_round_trip(spark):
    from tidepool.functions.json_fields import from_csv_value
    from tidepool.plans.users import CSV_OPTIONS

    # made-up values with commas, quotes, spaces, an empty string and a null
    rows = [("a,b", ' "q" '), ("", None), ("ß x", "ok")]
    df = spark.createDataFrame(rows, "u string, c string")
    enc = df.select(F.to_csv(F.struct("u", "c"), CSV_OPTIONS).alias("v"))
    back = enc.select(from_csv_value(F.col("v"), "u string, c string").alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_register_functions(spark):
    from tidepool.functions.user_functions import register_functions

    register_functions(spark)
    row = spark.sql("""SELECT increment_tel('{"tel": 1}') AS d, mentions_land('Finland') AS m""").first()
    assert '"tel": 2' in row.d and row.m is True


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))


def test_running_totals_never_copy_the_blocks_to_every_task(spark):
    df = spark.range(10).selectExpr("id % 2 as key", "id as seq")
    totals = running_aggregates(df, ["key"], ["seq"], [("total", "sum", "seq")], seq_block("seq", 3))
    assert "Broadcast" not in totals._jdf.queryExecution().executedPlan().toString()
    assert {r.seq: r.total for r in totals.collect()} == {s: sum(range(s % 2, s + 1, 2)) for s in range(10)}


def test_sessions_across_blocks(spark):
    # made-up sightings: crab, time in seconds, gap in seconds; blocks are 10 seconds long
    rows = [
        ("crab", 1, 2), ("crab", 3, 1), ("crab", 5, 2),  # the second touches the first, the third is alone
        ("crab", 8, 30), ("crab", 12, 1), ("crab", 38, 2), ("crab", 40, 1),  # one long gap spans three blocks
        ("crab", 42, 1), ("crab", 49, 1), ("crab", 50, 1),  # the last two touch on the edge of a block
        (None, 9, 1), (None, 11, 1), (None, None, 1),  # a missing key is a key, a missing time is no sighting
    ]
    df = spark.createDataFrame(rows, "key string, t long, gap long").withColumn("ts", F.timestamp_seconds("t"))
    gap = F.concat(F.col("gap").cast("string"), F.lit(" seconds"))
    count, total = [F.count(F.lit(1)).alias("n")], {"n": F.sum("n")}
    out = sessionize(df, ["key"], "ts", gap, count, total, lambda c: time_block(c, 10), longest_gap="30 seconds")
    got = out.select("key", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("crab", 1, 4, 2), ("crab", 5, 7, 1), ("crab", 8, 41, 4), ("crab", 42, 43, 1), ("crab", 49, 51, 2), (None, 9, 10, 1), (None, 11, 12, 1)],
        key=str,
    )
    with pytest.raises(ValueError, match="longest_gap"):
        sessionize(df, ["key"], "ts", gap, count, total, lambda c: time_block(c, 10))
