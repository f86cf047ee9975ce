"""Per-buyer state on streams, kept in Spark's state store: running totals, totals that expire, and timers.

Spark hands the new purchases of a buyer to a processor together with what the processor has stored for that buyer,
and saves the changes with the checkpoint, so a restarted query goes on where it stopped.  Purchases are counted once,
however often their row arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the stored rows would read each before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


# Rows of one buyer that are handed back to Spark at once, and times that are stored in one entry of the state.
SLICE = 1 << 17

# Purchases that one task packs together, and the most of one buyer in a packed row.
PACKED_TOGETHER = 1 << 18
PACKED_ROW = 1 << 10


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for many purchases of a buyer: ``name``, and a list of each other column."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= PACKED_TOGETHER:
            yield _packed_rows(waiting)
            waiting, count = [], 0
    if count:
        yield _packed_rows(waiting)


def _packed_rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    names = rows["name"].combine_chunks()
    buyer = names.dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.argsort(buyer, kind="stable")
    first = np.flatnonzero(np.diff(buyer[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    starts = np.flatnonzero(place % PACKED_ROW == 0)
    bounds = pa.array(np.append(starts, len(order)), pa.int32())
    lists = {c: pa.ListArray.from_arrays(bounds, rows[c].combine_chunks().take(pa.array(order))) for c in rows.column_names if c != "name"}
    return pa.RecordBatch.from_pydict({"name": names.take(pa.array(order[starts])), **lists})


def _in_order(rows: Iterator[pd.DataFrame], columns: list[str]) -> list[np.ndarray]:
    """The purchases of one call as one array per column, in order of the first column.

    A buyer may have a large share of all purchases, so they are kept as packed numbers.  A row may hold one purchase or
    a list of them.
    """
    numbers = lambda column: np.concatenate(column.to_numpy()) if column.dtype == object else np.array(column)
    parts = list(zip(*([numbers(part[c]) for c in columns] for part in rows), strict=True))
    arrays = [np.concatenate(parts.pop(0)) for _ in columns]
    if (arrays[0][1:] < arrays[0][:-1]).any():
        order = np.argsort(arrays[0], kind="stable")
        for k, array in enumerate(arrays):
            arrays[k] = array[order]
    return arrays


def _slices(key: tuple, columns: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    """Results of one buyer with its name, a part at a time."""
    count = len(next(iter(columns.values())))
    for start in range(0, max(count, 1), SLICE):
        part = pd.DataFrame({name: values[start : start + SLICE] for name, values in columns.items()})
        part["name"] = pd.Series([key[1] if key[0] else None] * len(part), dtype=object)
        yield part


class RunningTotal(StatefulProcessor):
    """The buyer's total after each purchase; it restarts when the buyer was idle longer than ``ttl_us``."""

    def __init__(self, ttl_us: int | None = None):
        self.ttl_us = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("total", "total double, at long, seq long")
        # Each ``seq`` that was counted; an entry holds many, as packed 64-bit numbers.
        self.counted = handle.getListState("counted", "seqs binary")

    def _new(self, seq: np.ndarray, last_seq: int | None) -> np.ndarray:
        """Which of the ordered purchases were not counted before, each once."""
        new = np.append(True, seq[1:] != seq[:-1])
        # Those after the last one must be new, so what was counted is seldom read.
        if last_seq is not None and (known := int(np.searchsorted(seq, last_seq, "right"))):
            for (seqs,) in self.counted.get():
                new[:known] &= ~np.isin(seq[:known], np.frombuffer(seqs, dtype="int64"))
        return new

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        seq, at, totals = _in_order(rows, ["seq", "at", "price"])
        stored = self.state.get() if self.state.exists() else None
        new = self._new(seq, stored[2] if stored else None)
        if not new.all():
            seq, at, totals = seq[new], at[new], totals[new]
        if not len(seq):
            return
        self.counted.appendList([(seq[k : k + SLICE].tobytes(),) for k in range(0, len(seq), SLICE)])
        total, last_at, last_seq = stored or (0.0, int(at[0]), int(seq[0]))
        late = seq < last_seq
        on_time = int(late.sum())  # the first that is not late
        starts = np.array([], dtype="int64")
        if self.ttl_us is not None:
            # Late purchases do not change the time that the next one is compared with.
            before = np.concatenate([np.full(on_time + 1, last_at), at[on_time:-1]])[: len(at)]
            starts = np.flatnonzero(at - before > self.ttl_us)
        if not len(starts) or starts[0]:
            totals[0] += total
        bounds = np.unique(np.concatenate([[0], starts, [len(seq)]])).astype("int64")
        longer = np.flatnonzero(np.diff(bounds) > 1)
        for start, end in zip(bounds[longer].tolist(), bounds[longer + 1].tolist(), strict=True):
            np.cumsum(totals[start:end], out=totals[start:end])
        if on_time < len(seq):
            last_at, last_seq = int(at[-1]), int(seq[-1])
        self.state.update((float(totals[-1]), last_at, last_seq))
        yield from _slices(key, {"seq": seq, "total": totals, "late": late})

    def close(self) -> None:
        pass


class TimerTotals(StatefulProcessor):
    """The buyer's total whenever one of its timers fires; each purchase asks for a timer ``delay_us`` later."""

    def __init__(self, delay_us: int):
        self.delay_us = delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.total = handle.getValueState("total", "total double")
        # Times that timers were ever asked for, as each fires once; an entry holds many, as packed 64-bit numbers.
        self.asked = handle.getListState("asked", "times binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        _, at, price, before, after = _in_order(rows, ["seq", "at", "price", "before", "after"])
        totals = np.cumsum(np.concatenate([[self.total.get()[0] if self.total.exists() else 0.0], price]))
        stored = set(self.handle.listTimers())
        timers, row = np.unique(at + self.delay_us, return_index=True)
        if self.asked.exists():
            known = np.concatenate([np.frombuffer(times, dtype="int64") for (times,) in self.asked.get()])
            new = ~np.isin(timers, known)
            timers, row = timers[new], row[new]
        self.total.update((float(totals[-1]),))
        if len(timers):
            self.asked.appendList([(timers[k : k + SLICE].tobytes(),) for k in range(0, len(timers), SLICE)])

        # The latest time of the whole log rises before and after each purchase.  A timer fires at the first such step
        # that reaches it, but not before the purchase that asked for it.
        steps = np.column_stack([before, after]).ravel() - self.delay_us - 1000
        waiting = np.array(sorted(stored), dtype="int64") * 1000
        due = np.concatenate([np.searchsorted(steps, waiting), np.maximum(np.searchsorted(steps, timers), 2 * row + 1)])
        timers = np.concatenate([waiting, timers])
        fired = due < len(steps)
        left = set((timers[~fired] // 1000).tolist())
        for time in left - stored:
            self.handle.registerTimer(time)
        for time in stored - left:
            self.handle.deleteTimer(time)
        yield from _slices(key, {"at": timers[fired], "total": totals[(due[fired] + 1) // 2]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs() * 1000
        yield from _slices(key, {"at": np.array([at]), "total": np.array([self.total.get()[0]])})

    def close(self) -> None:
        pass


def _fields(purchases: DataFrame, *columns: Column) -> DataFrame:
    """What processors need of purchases; null prices count as 0."""
    price = F.coalesce(F.col("price").cast("double"), F.lit(0.0))
    return purchases.select("name", F.col("seq").cast("long"), F.unix_micros("ts").alias("at"), price.alias("price"), *columns)


def _by_buyer(fields: DataFrame):
    """Purchases grouped by buyer; null names are a group of their own."""
    others = [c for c in fields.columns if c != "name"]
    named = fields.select(F.col("name").isNotNull().alias("named"), F.coalesce("name", F.lit("")).alias("buyer"), *others)
    return named.groupBy("named", "buyer")


def running_total_stream(purchases: DataFrame, ttl_seconds: float | None = None) -> DataFrame:
    """``seq, name, total, late``: the buyer's total after each purchase, in order of ``seq``.

    With ``ttl_seconds`` the total restarts at a purchase that is later than the buyer's previous one by more than
    that, in event time.  A purchase that arrives in a later micro-batch than one with a higher ``seq`` is ``late``:
    it is added to the total as it then stands, and the totals already given are not corrected.
    """
    ttl = None if ttl_seconds is None else int(ttl_seconds * 1_000_000)
    # Spark hands rows to a processor one by one, so many purchases travel in one row.
    packed = _fields(purchases).mapInArrow(_pack, "name string, seq array<long>, at array<long>, price array<double>")
    return _by_buyer(packed).transformWithStateInPandas(
        RunningTotal(ttl), "seq long, name string, total double, late boolean", "append", "none"
    )


def timer_total_stream(purchases: DataFrame, delay_seconds: int = 2) -> DataFrame:
    """``name, timer_time, total``: the buyer's total when the timer of a purchase fires.

    A timer is due ``delay_seconds`` after its purchase.  It fires as soon as the latest event time of all purchases
    is past it by more than the delay, once per buyer and time.  Besides the log's columns, ``purchases`` needs the
    latest event time of the whole log before and after each purchase, ``latest_before`` (null for the first) and
    ``latest``; see ``plans.purchases.with_latest_times``.  Timers that no later purchase reaches wait in the state.
    """
    timed = purchases.withWatermark("latest", f"{delay_seconds * 1000 + 1} milliseconds")
    before = F.coalesce(F.unix_micros("latest_before"), F.lit(0)).alias("before")
    fields = _fields(timed.dropDuplicates(["seq"]), before, F.unix_micros("latest").alias("after"), F.col("latest"))
    fired = _by_buyer(fields).transformWithStateInPandas(
        TimerTotals(delay_seconds * 1_000_000), "name string, at long, total double", "append", "eventTime"
    )
    return fired.select("name", F.timestamp_micros("at").alias("timer_time"), "total")


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB: on disk, and not whole in memory.  Processors with state need it."""
    before = {name: spark.conf.get(name, None) for name in STORE_SETTINGS}
    try:
        for name, value in STORE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_with_state(results: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the results of a stream with per-buyer state to a Parquet folder."""
    writer = results.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with state_on_disk(results.sparkSession):
        return writer.start()
