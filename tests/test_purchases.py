import datetime as dt
from collections import defaultdict

import pytest

from helpers import close, load_rows, rows_of
from tidepool.plans import purchases as P

US = dt.timedelta(microseconds=1)


def naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module")
def log(odd_dir):
    seen = {}
    for r in load_rows(odd_dir, "purchase_log"):
        seen.setdefault(r["seq"], {**r, "ts": naive(r["ts"])})
    return [seen[s] for s in sorted(seen)]


def by_name(log):
    out = defaultdict(list)
    for r in log:
        out[r["name"]].append(r)
    return out


def test_running_total_and_changelog(spark, odd_dir, log):
    for block in (1 << 20, 97):
        got = {r["seq"]: r["total"] for r in rows_of(P.purchases_running_total(spark, odd_dir, block=block))}
        totals = defaultdict(float)
        changes = []
        for r in log:
            prev = totals.get(r["name"])
            totals[r["name"]] += r["price"] or 0.0
            assert close(got[r["seq"]], totals[r["name"]], 1e-9)
            if prev is None:
                changes.append((r["seq"], "+I"))
            elif (r["price"] or 0.0) != 0.0:
                changes += [(r["seq"], "-U"), (r["seq"], "+U")]
        log_rows = rows_of(P.purchases_total_changelog(spark, odd_dir, block=block))
        assert sorted((r["seq"], r["op"]) for r in log_rows) == sorted(changes)


def test_ttl_total(spark, odd_dir, log):
    got = {r["seq"]: r["total"] for r in rows_of(P.purchases_running_total_ttl(spark, odd_dir, block=53))}
    state = {}
    for r in log:
        price = r["price"] or 0.0
        prev = state.get(r["name"])
        if prev is None or (r["ts"] - prev[0]) > dt.timedelta(seconds=1):
            total = price
        else:
            total = prev[1] + price
        state[r["name"]] = (r["ts"], total)
        assert close(got[r["seq"]], total, 1e-9), r


def test_count_windows(spark, odd_dir, log):
    exp = {}
    for name, rows in by_name(log).items():
        for i in range(0, len(rows) - 1, 2):
            pair = rows[i : i + 2]
            if len(pair) == 2:
                prices = [p["price"] for p in pair if p["price"] is not None]
                exp[(name, i // 2)] = (pair[0]["seq"], pair[1]["seq"], sum(prices) if prices else None)
    got = {(r["name"], r["window_index"]): (r["first_seq"], r["last_seq"], r["total"]) for r in rows_of(P.purchases_count_window_sum(spark, odd_dir, block=101))}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k][:2] == v[:2] and close(got[k][2], v[2], 1e-9)


def sessions(rows, gap_of):
    rows = sorted(rows, key=lambda r: (r["ts"], r["seq"]))
    out, cur = [], None
    for r in rows:
        end = r["ts"] + gap_of(r)
        if cur is None or r["ts"] > cur["end"]:
            cur = {"start": r["ts"], "end": end, "rows": [r]}
            out.append(cur)
        else:
            cur["end"] = max(cur["end"], end)
            cur["rows"].append(r)
    return out


@pytest.mark.parametrize("block_seconds", [3600, 7])
def test_sessions(spark, odd_dir, log, block_seconds):
    exp = {}
    dyn = {}
    for name, rows in by_name(log).items():
        for s in sessions(rows, lambda r: dt.timedelta(seconds=5)):
            prices = [r["price"] for r in s["rows"] if r["price"] is not None]
            exp[(name, s["start"])] = (s["end"], sum(prices) if prices else None, len(s["rows"]))
        for s in sessions(rows, lambda r: dt.timedelta(minutes=1 + r["seq"] % 12)):
            dyn[(name, s["start"])] = (s["end"], len(s["rows"]))
    got = {(r["name"], r["session_start"]): (r["session_end"], r["total"], r["n"]) for r in rows_of(P.purchases_session_sum(spark, odd_dir, block_seconds=block_seconds))}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k][0] == v[0] and got[k][2] == v[2] and close(got[k][1], v[1], 1e-9)
    got = {(r["name"], r["session_start"]): (r["session_end"], r["n"]) for r in rows_of(P.purchases_session_dynamic(spark, odd_dir, block_seconds=block_seconds))}
    assert got == dyn


@pytest.mark.parametrize("block_seconds", [3600, 3])
def test_over_max(spark, odd_dir, log, block_seconds):
    exp = {}
    for name, rows in by_name(log).items():
        rows = sorted(rows, key=lambda r: (r["ts"], r["seq"]))
        for i, r in enumerate(rows):
            vals = [x["price"] for x in rows[max(0, i - 2) : i + 1] if x["price"] is not None]
            exp[r["seq"]] = max(vals) if vals else None
    got = {r["seq"]: r["max_price"] for r in rows_of(P.purchases_over_max(spark, odd_dir, block_seconds=block_seconds))}
    assert got == exp


def test_late_rows(spark, odd_dir, log):
    exp = {}
    top = None
    for r in log:
        if top is not None:
            wm = top - dt.timedelta(seconds=3)
            start = r["ts"].replace(microsecond=0) - dt.timedelta(seconds=(r["ts"].replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds() % 5)
            end = start + dt.timedelta(seconds=5)
            if end <= wm:
                exp[r["seq"]] = (end, wm)
        top = r["ts"] if top is None else max(top, r["ts"])
    got = {r["seq"]: (r["window_end"], r["watermark"]) for r in rows_of(P.purchases_late_rows(spark, odd_dir))}
    assert got == exp


def test_windows_and_mean(spark, odd_dir, log):
    tumble = defaultdict(list)
    for r in log:
        epoch = (r["ts"] - dt.datetime(1970, 1, 1)) // US
        start = dt.datetime(1970, 1, 1) + US * (epoch - epoch % 5_000_000)
        tumble[(r["name"], start)].append(r["price"])
    got = {(r["name"], r["window_start"]): r for r in rows_of(P.purchases_tumble_sum(spark, odd_dir))}
    means = {(r["name"], r["window_start"]): r["mean_price"] for r in rows_of(P.purchases_window_mean(spark, odd_dir))}
    assert set(got) == set(tumble) == set(means)
    for k, prices in tumble.items():
        vals = [p for p in prices if p is not None]
        assert got[k]["n"] == len(prices)
        assert close(got[k]["total"], sum(vals) if vals else None, 1e-9)
        assert close(means[k], sum(vals) / len(vals) if vals else None, 1e-9)


def test_top_buyers(spark, odd_dir, log):
    daily = defaultdict(lambda: [0.0, 0])
    for r in log:
        if r["name"] is not None:
            d = daily[(r["ts"].date(), r["name"])]
            d[0] += r["price"] or 0.0
            d[1] += 1
    per_day = defaultdict(list)
    for (day, name), (t, n) in daily.items():
        per_day[day].append((-t, name.encode("utf-8"), name, n))
    exp = {(day, i + 1): v[2] for day, vs in per_day.items() for i, v in enumerate(sorted(vs)[:10])}
    got = {(r["day"], r["rank"]): r["name"] for r in rows_of(P.purchases_daily_top_buyers(spark, odd_dir))}
    assert got == exp


def test_round_trips(spark, odd_dir, log):
    raw = load_rows(odd_dir, "purchase_log")
    back = P.purchases_batch_roundtrip(spark, odd_dir)
    assert back.schema.simpleString() == "struct<seq:bigint,ts:timestamp,name:string,price:float>"
    assert back.count() == len(raw)
    avro = rows_of(P.purchases_avro_encode(spark, odd_dir))
    from tidepool.functions.avro import decode_record

    names = {r["seq"]: r["name"] for r in log}
    assert len(avro) == len(names)
    for r in avro:
        assert decode_record(bytes(r["value"])) == (r["seq"], names[r["seq"]]) and r["decoded"] == names[r["seq"]]


@pytest.mark.parametrize("block", [1 << 20, 61])
def test_timer_totals(spark, odd_dir, log, block):
    two = dt.timedelta(seconds=2)
    top = None
    totals = defaultdict(float)
    pending = {}
    fired = {}
    for r in log:
        totals[r["name"]] += r["price"] or 0.0
        top = r["ts"] if top is None else max(top, r["ts"])
        wm = top - two - dt.timedelta(milliseconds=1)
        key = (r["name"], r["ts"] + two)
        if key not in fired and key not in pending:
            pending[key] = True
        for k in [k for k in pending if k[1] <= wm]:
            fired[k] = totals[k[0]]
            del pending[k]
    for k in pending:
        fired[k] = totals[k[0]]
    from tidepool.plans.purchases import timer_firings

    got = {(r["name"], r["timer_time"]): r["total"] for r in rows_of(timer_firings(P.purchases(spark, odd_dir), block=block, value_block_seconds=600))}
    assert set(got) == set(fired)
    for k, v in fired.items():
        assert close(got[k], v, 1e-9), k
