import csv
import datetime as dt
import io
from collections import defaultdict

import pytest

from helpers import decode, json_object, load_rows, rows_of, unique_messages
from tidepool.plans import users as U


def naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


def text(v):
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module")
def events(odd_dir):
    out = []
    for m in unique_messages(load_rows(odd_dir, "user_feed")):
        obj = json_object(decode(m["value"]))
        if obj is not None:
            out.append({"p": m["partition"], "o": m["offset"], "ts": naive(m["timestamp"]), "user": obj.get("userId"), "code": obj.get("countryCode")})
    return out


@pytest.fixture(scope="module")
def versions(odd_dir):
    out = []
    for m in unique_messages(load_rows(odd_dir, "country_feed")):
        obj = json_object(decode(m["value"]))
        if obj is not None and isinstance(obj.get("countryCode"), str):
            pop = obj.get("population")
            pop = pop if isinstance(pop, int) and not isinstance(pop, bool) else None
            out.append({"ord": (naive(m["timestamp"]), m["partition"], m["offset"]), "code": obj["countryCode"], "name": text(obj.get("countryName")), "pop": pop})
    return out


def test_latest_and_enrich(spark, odd_dir, events, versions):
    latest = {}
    for v in versions:
        if v["code"] not in latest or v["ord"] > latest[v["code"]]["ord"]:
            latest[v["code"]] = v
    dim = {r["countryCode"]: (r["countryName"], r["population"]) for r in rows_of(U.latest_country_dim(spark, odd_dir))}
    assert dim == {k: (v["name"], v["pop"]) for k, v in latest.items()}
    got = {(r["partition"], r["offset"]): (r["countryName"], r["countryPopulation"]) for r in rows_of(U.enrich_user_events(spark, odd_dir))}
    exp = {(e["p"], e["o"]): ((latest[e["code"]]["name"], latest[e["code"]]["pop"]) if e["code"] in latest else ("Unknown", -1)) for e in events}
    assert got == exp


def test_enrich_as_of(spark, odd_dir, events, versions):
    by_code = defaultdict(list)
    for v in versions:
        by_code[v["code"]].append(v)
    exp = {}
    for e in events:
        cands = [v for v in by_code.get(e["code"], []) if v["ord"][0] <= e["ts"]]
        best = max(cands, key=lambda v: v["ord"]) if cands else None
        exp[(e["p"], e["o"])] = (best["name"], best["pop"]) if best else ("Unknown", -1)
    events_df = U.user_events(spark, odd_dir).select("partition", "offset", "timestamp", "userId", "countryCode")
    for block in (3600, 600):
        out = U.enrich_as_of(events_df, U.country_versions(spark, odd_dir), block_seconds=block)
        got = {(r["partition"], r["offset"]): (r["countryName"], r["countryPopulation"]) for r in rows_of(out)}
        assert got == exp


def test_csv_round_trip(spark, odd_dir, events):
    got = {(r["partition"], r["offset"]): r["value"] for r in rows_of(U.user_events_csv_encode(spark, odd_dir))}
    assert len(got) == len(events)
    for e in events:
        value = got[(e["p"], e["o"])]
        assert "\n" not in value or '"' in value
        fields = next(csv.reader(io.StringIO(value)))
        for field, want, raw in zip(fields, (e["user"], e["code"]), value.split(",")):
            if want is None:
                assert field == ""
            else:
                assert field == str(want)


def test_counts_and_approx(spark, odd_dir, events):
    exact = defaultdict(set)
    n = defaultdict(int)
    for e in events:
        hour = e["ts"].replace(minute=0, second=0, microsecond=0)
        n[(hour, e["code"])] += 1
        if e["user"] is not None:
            exact[(hour, e["code"])].add(e["user"])
    for r in rows_of(U.approx_distinct_users_hourly(spark, odd_dir)):
        k = (r["window_start"], r["countryCode"])
        u = len(exact[k])
        assert r["events"] == n[k]
        assert abs(r["users_approx"] - u) <= max(1, 0.05 * u)


def test_user_sessions(spark, odd_dir, events):
    per = defaultdict(list)
    for e in events:
        if isinstance(e["user"], str):
            per[e["user"]].append(e["ts"])
    exp = {}
    for user, times in per.items():
        cur = None
        for t in sorted(times):
            if cur is None or t > cur[1]:
                cur = [t, t + dt.timedelta(minutes=5), 0]
                exp[(user, t)] = cur
            cur[1] = max(cur[1], t + dt.timedelta(minutes=5))
            cur[2] += 1
    got = {(r["userId"], r["session_start"]): [r["session_start"], r["session_end"], r["events"]] for r in rows_of(U.user_session_counts(spark, odd_dir, block_seconds=600))}
    assert got == exp


def test_enriched_sessions_take_the_last_event(spark, tmp_path):
    def write(name, messages):
        rows = [(name, p, o, None, bytearray(body.encode()), dt.datetime(2024, 5, 1, 9, minute), 0) for p, o, minute, body in messages]
        schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    # made-up messages: partition, offset, minute, body
    write("country_feed", [(0, 0, 0, '{"countryCode": "AA", "countryName": "Aland"}'), (0, 1, 1, '{"countryCode": "BB", "countryName": "Bland"}')])
    write("user_feed", [
        (0, 0, 1, '{"userId": "eel", "countryCode": "AA"}'),
        (1, 0, 20, '{"userId": "eel", "countryCode": "BB"}'),  # the last: same time, higher partition
        (1, 0, 20, '{"userId": "eel", "countryCode": "BB"}'),  # a copy
        (0, 9, 20, '{"userId": "eel", "countryCode": "AA"}'),
        (0, 1, 1, '{"userId": "cod", "countryCode": "AA"}'),
        (0, 2, 2, '{"userId": "cod"}'),  # the last has no country
        (0, 3, 3, '{"userId": "ray", "countryCode": "AA"}'),
        (0, 4, 40, '{"userId": "ray", "countryCode": "ZZ"}'),  # a new session, in a country without a name
        (0, 5, 5, '{"countryCode": "AA"}'),
    ])
    for block_seconds in (3600, 60):
        found = U.enriched_user_sessions(spark, str(tmp_path), block_seconds=block_seconds).collect()
        assert sorted((r.userId, r.session_start.minute, r.countryCode, r.countryName, r.events) for r in found) == [
            ("cod", 1, None, "Unknown", 2), ("eel", 1, "BB", "Bland", 3), ("ray", 3, "AA", "Aland", 1), ("ray", 40, "ZZ", "Unknown", 1),
        ]
