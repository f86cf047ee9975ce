import json
from collections import Counter, defaultdict

from helpers import decode, load_rows, unique_messages
from tidepool.plans import relays
from tidepool.sources.streams import MESSAGE_SCHEMA, landed_topic_stream, pulsar_messages
from tidepool.streaming.enrichment import start_dimension_updates, start_event_enrichment
from tidepool.streaming.relays import start_classified_relay, start_ledger_landing, start_round_robin_relay, start_uppercase_relay
from tidepool.streaming.windows import start_window_counts, user_window_counts_stream
from tidepool.streaming.words import word_count_file_stream


def test_uppercase_relay(spark, odd_dir):
    msgs = {(m["partition"], m["offset"]): m for m in unique_messages(load_rows(odd_dir, "user_feed"))}
    out = relays.relay_topic_uppercase(spark, odd_dir).collect()
    assert len(out) == len(msgs)
    for r in out:
        m = msgs[(r.source_partition, r.source_offset)]
        body = decode(m["value"])
        assert r.value == (body.upper() if body is not None else None)
        assert (bytes(r.key) if r.key is not None else None) == m["key"]


def test_round_robin_copy(spark, odd_dir):
    msgs = unique_messages(load_rows(odd_dir, "person_feed"))
    out = relays.relay_topic_copy(spark, odd_dir, partitions=3).collect()
    assert len(out) == len(msgs)
    per = defaultdict(Counter)
    for r in out:
        per[r.source_partition][r.out_partition] += 1
    for counts in per.values():
        values = [counts.get(p, 0) for p in range(3)]
        assert max(values) - min(values) <= 1


def test_landing_gives_stable_offsets_and_starts_where_asked(spark, tmp_path):
    schema = "topic string, partition int, ledger_id long, entry_id long, key binary, value binary, timestamp timestamp"
    # Made-up messages; one arrives again after the restart.
    row = lambda ledger, entry: ("t", 0, ledger, entry, None, b"x", None)
    batches = [[row(1, 5), row(1, 5), row(2, 0)], [row(1, 5), row(1, 900), row(2, 1)]]
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).write.parquet(f"{tmp_path}/in/{k}")
        stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        for start in ("earliest", "latest"):
            start_ledger_landing(stream(), f"{tmp_path}/{start}", f"{tmp_path}/checkpoint-{start}", start).awaitTermination()
    places = lambda start: {(r.ledger_id, r.entry_id): r.offset for r in spark.read.parquet(f"{tmp_path}/{start}").collect()}
    every, late = places("earliest"), places("latest")
    assert list(every) and sorted(every, key=every.get) == [(1, 5), (1, 900), (2, 0), (2, 1)]
    assert late == {place: every[place] for place in [(1, 900), (2, 1)]}


def test_pulsar_message_ids(spark):
    # Ledger 300, entry 7; one with partition 2, one with partition -1.
    ids = [bytes([8, 0xAC, 2, 16, 7, 24, 2]), bytes([8, 0xAC, 2, 16, 7, 24, *[0xFF] * 9, 1])]
    rows = spark.createDataFrame([(i, "k", "v", None) for i in ids], "__messageId binary, __key string, value string, __publishTime timestamp")
    found = pulsar_messages(rows, "t").select("partition", "ledger_id", "entry_id").collect()
    assert [tuple(r) for r in found] == [(2, 300, 7), (0, 300, 7)]


def _topic_of_small_files(spark, folder):
    # Made-up messages, one in each file.
    for offset in range(3):
        row = ("t", 0, offset, None, b'{"id": 1}', None, 0)
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/small.parquet")
    return landed_topic_stream(spark, str(folder), "small")


def test_round_robin_relay_takes_small_files_together(spark, tmp_path):
    messages = _topic_of_small_files(spark, tmp_path)
    start_round_robin_relay(messages, f"{tmp_path}/out", f"{tmp_path}/checkpoint", 3, start="earliest").awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/out/data").collect()
    assert sorted((r.batch_id, r.out_partition) for r in found) == [(0, 0), (0, 1), (0, 2)]


def _batches(query):
    query.awaitTermination()
    return [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]


def test_classified_relay_takes_small_files_together(spark, tmp_path):
    assert _batches(start_classified_relay(_topic_of_small_files(spark, tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint")) == [3]


def test_uppercase_relay_takes_small_files_together(spark, tmp_path):
    assert _batches(start_uppercase_relay(_topic_of_small_files(spark, tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoint")) == [3]


def test_word_count_stream_takes_small_files_together(spark, tmp_path):
    spark.createDataFrame([("a b",), ("b",), ("c",)], "value string").repartition(3).write.text(f"{tmp_path}/in")
    assert _batches(word_count_file_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")) == [3]


def test_places_of_messages_are_kept_on_disk(spark, tmp_path):
    messages = _topic_of_small_files(spark, tmp_path)
    queries = [
        start_dimension_updates(messages, f"{tmp_path}/versions", f"{tmp_path}/dim-checkpoint"),
        start_event_enrichment(spark, messages, f"{tmp_path}/none", f"{tmp_path}/out", f"{tmp_path}/checkpoint"),
        start_window_counts(user_window_counts_stream(messages), f"{tmp_path}/counts", f"{tmp_path}/counts-checkpoint"),
    ]
    for query in queries:
        query.awaitTermination()
        stores = [o for p in query.recentProgress for o in p.stateOperators]
        assert stores and all(any(m.startswith("rocksdb") for m in o.customMetrics) for o in stores)
