"""Per-buyer state on streams that arrive in several micro-batches.  All purchases are made up for the tests."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.plans.purchases import with_latest_times
from tidepool.streaming.state import RunningTotal, TimerTotals, running_total_stream, start_with_state, timer_total_stream

NOON = dt.datetime(2026, 3, 1, 12)


def at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


@pytest.fixture
def run(spark, tmp_path):
    """Feed the batches one by one, with a restart after each, and collect what the stream gives."""

    def feed(batches, results):
        for k, batch in enumerate(batches):
            batch.write.parquet(f"{tmp_path}/in/{k}")
            stream = spark.readStream.schema(batch.schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
            start_with_state(results(stream), f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        return [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").collect()]

    return feed


@pytest.fixture
def log(spark):
    return lambda rows: spark.createDataFrame(rows, "seq long, ts timestamp, name string, price float")


def test_totals_go_on_after_a_restart_and_late_purchases_are_added(run, log):
    first = log([(1, at(0), "ada", 1.0), (2, at(1), None, 5.0), (4, at(2), "ada", 2.0), (4, at(2), "ada", 2.0)])
    second = log([(3, at(1), "ada", 10.0), (4, at(2), "ada", 2.0), (5, at(3), "ada", None), (6, at(3), "", 3.0), (7, at(4), None, 1.0)])
    got = run([first, second], running_total_stream)
    assert sorted(got) == [
        (1, "ada", 1.0, False), (2, None, 5.0, False), (3, "ada", 13.0, True), (4, "ada", 3.0, False), (5, "ada", 13.0, False),
        (6, "", 3.0, False), (7, None, 6.0, False),
    ]


def test_totals_store_entries_per_buyer_and_not_per_purchase(spark, log, tmp_path):
    spark.range(6000).selectExpr(
        "id seq", "timestamp '2026-03-01 12:00:00' ts", "get(array('ada', 'bob'), int(id % 3)) name", "1f price"
    ).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(log([]).schema).parquet(f"{tmp_path}/in")
    query = start_with_state(running_total_stream(stream), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert sum(o.numRowsUpdated for p in query.recentProgress for o in p.stateOperators) < 50
    last = spark.read.parquet(f"{tmp_path}/out").groupBy("name").agg(F.count("seq"), F.max("total"))
    assert {tuple(r) for r in last.collect()} == {(name, 2000, 2000.0) for name in ("ada", "bob", None)}


@pytest.mark.parametrize("cut", [1, 3, 4])
def test_expiry_does_not_depend_on_micro_batches(run, log, cut):
    rows = [(1, at(0), "ada", 1.0), (2, at(1), "ada", 2.0), (3, at(2.5), "ada", 4.0), (4, at(0), "ada", 8.0), (5, at(1), "ada", 16.0), (6, at(2.001), "ada", 32.0)]
    got = run([log(rows[:cut]), log(rows[cut:])], lambda stream: running_total_stream(stream, ttl_seconds=1))
    assert [r[2] for r in sorted(got)] == [1.0, 3.0, 4.0, 12.0, 28.0, 32.0]


def test_a_timer_that_waits_across_micro_batches_gives_the_total_when_it_fires(run, log):
    rows = with_latest_times(log([
        (1, at(0), "ada", 10.0),  # its timer for second 2 fires when the time passes second 4
        (2, at(3), "bob", 1.0),
        (3, at(1), "ada", 5.0),
        (4, at(9), "bob", 1.0),
        (5, at(9), "ada", 7.0),
        (6, at(0), "ada", 1.0),  # asks again for a timer that has fired
        (7, at(99), "end", 0.0),
    ]))
    batches = [rows.filter(F.col("seq").between(a, b)) for a, b in ((1, 2), (3, 3), (4, 6), (7, 7))]
    got = run(batches, timer_total_stream)
    assert sorted(got) == [
        ("ada", at(2), 15.0), ("ada", at(3), 15.0), ("ada", at(11), 23.0), ("bob", at(5), 2.0), ("bob", at(11), 2.0),
    ]


class Store:
    """The state of one buyer, kept in memory for tests that need no stream."""

    def __init__(self):
        self.values = []

    def getValueState(self, name, schema):
        return Store()

    getListState = getValueState

    def exists(self):
        return bool(self.values)

    def update(self, value):
        self.values = [value]

    def appendList(self, values):
        self.values += values

    def listTimers(self):
        return iter(())

    def registerTimer(self, time):
        pass


def bytes_per_purchase(processor, count=200_000):
    """The most memory that the processor takes for each of a busy buyer's purchases."""
    def rows():
        for start in range(0, count, 1000):
            seq = np.arange(start, start + 1000)
            at = seq * 1_000_000
            yield pd.DataFrame({"seq": seq, "at": at, "price": 1.0, "before": at - 1_000_000, "after": at})

    processor.init(Store())
    tracemalloc.start()
    try:
        given = sum(len(part) for part in processor.handleInputRows((True, "ada"), rows(), None))
        return given, tracemalloc.get_traced_memory()[1] / count
    finally:
        tracemalloc.stop()


def test_running_totals_of_a_busy_buyer_take_little_memory():
    given, size = bytes_per_purchase(RunningTotal(ttl_us=2_000_000))
    assert given == 200_000
    assert size < 150


def test_timers_of_a_busy_buyer_take_little_memory():
    given, size = bytes_per_purchase(TimerTotals(2_000_000))
    assert given == 200_000 - 5  # the last ones wait
    assert size < 250
