import json
from collections import defaultdict

import pytest

from helpers import load_rows, rows_of
from tidepool.plans import contacts as C


def parse(data):
    try:
        doc = json.loads(data) if data is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return {"name": None, "tel": None, "country": None, "city": None, "obj": False}
    addr = doc.get("addr") if isinstance(doc.get("addr"), dict) else {}
    tel = doc.get("tel")
    if isinstance(tel, bool) or not (isinstance(tel, int) or (isinstance(tel, str) and tel.isascii() and tel.isdigit())):
        tel = None
    else:
        tel = int(tel)

    def text(v):
        return v if isinstance(v, str) else None

    return {"name": text(doc.get("name")), "tel": tel, "country": text(addr.get("country")), "city": text(addr.get("city")), "obj": True}


@pytest.fixture(scope="module")
def contacts(odd_dir):
    rows = {}
    for r in load_rows(odd_dir, "contact_records"):
        rows.setdefault(r["id"], r)
    return {i: {**parse(r["data"]), "data": r["data"]} for i, r in sorted(rows.items())}


def test_json_fields(spark, odd_dir, contacts):
    got = {r["id"]: r["country"] for r in rows_of(C.contacts_json_fields(spark, odd_dir))}
    assert got == {i: c["country"] for i, c in contacts.items()}


def test_parse_lateral(spark, odd_dir, contacts):
    got = {r["id"]: (r["name"], r["tel"], r["country"]) for r in rows_of(C.contacts_parse_lateral(spark, odd_dir))}
    assert got == {i: (c["name"], c["tel"], c["country"]) for i, c in contacts.items() if c["obj"]}


def test_country_stats_and_udaf(spark, odd_dir, contacts):
    acc = defaultdict(list)
    for c in contacts.values():
        acc[c["country"]].append(c["tel"])
    stats = {r["country"]: (r["contacts"], r["max_tel"]) for r in rows_of(C.contacts_country_stats(spark, odd_dir))}
    assert stats == {k: (len(v), max([t for t in v if t is not None], default=None)) for k, v in acc.items()}
    udaf = {r["country"]: (r["cnt"], r["total_tel"]) for r in rows_of(C.contacts_country_udaf(spark, odd_dir))}
    assert udaf == {k: (len(v), sum(t for t in v if t is not None)) for k, v in acc.items()}


def test_top2(spark, odd_dir, contacts):
    acc = defaultdict(list)
    for c in contacts.values():
        if c["tel"] is not None:
            acc[c["country"]].append(c["tel"])
    expected = {(k, i + 1): t for k, v in acc.items() for i, t in enumerate(sorted(v, reverse=True)[:2])}
    got = {(r["country"], r["rank"]): r["tel"] for r in rows_of(C.contacts_top2_tel(spark, odd_dir))}
    assert got == expected


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_running_and_changelog(spark, odd_dir, contacts, block):
    run = defaultdict(int)
    cnt = defaultdict(int)
    mx = {}
    exp_run, exp_log = {}, []
    for i, c in contacts.items():
        k = c["country"]
        prev = (cnt[k], mx.get(k))
        run[k] += c["tel"] or 0
        cnt[k] += 1
        if c["tel"] is not None:
            mx[k] = max(mx.get(k, c["tel"]), c["tel"])
        exp_run[i] = run[k]
        if cnt[k] == 1:
            exp_log.append((i, "+I", k, 1, mx.get(k)))
        else:
            exp_log += [(i, "-U", k) + prev, (i, "+U", k, cnt[k], mx.get(k))]
    got = {r["id"]: r["running_tel"] for r in rows_of(C.contacts_running_tel_sum(spark, odd_dir, block=block))}
    assert got == exp_run
    log = sorted((r["id"], r["op"], r["country"], r["cnt"], r["max_tel"]) for r in rows_of(C.contacts_country_changelog(spark, odd_dir, block=block)))
    assert log == sorted(exp_log, key=lambda t: (t[0], t[1]))


def test_user_functions(spark, odd_dir, contacts):
    inc = {r["id"]: r["data"] for r in rows_of(C.contacts_tel_increment(spark, odd_dir))}
    for i, c in contacts.items():
        try:
            doc = json.loads(c["data"]) if c["data"] is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and isinstance(doc.get("tel"), int) and not isinstance(doc.get("tel"), bool):
            doc["tel"] += 1
            assert json.loads(inc[i]) == doc
        else:
            assert inc[i] == c["data"]
    cities = {r["f0"]: r["f1"] for r in rows_of(C.contacts_flat_map_cities(spark, odd_dir))}
    assert cities == {i: c["city"] for i, c in contacts.items() if c["obj"]}
    rowmap = {r["id"]: r["country"] for r in rows_of(C.contacts_row_map(spark, odd_dir))}
    assert rowmap == {i: c["country"] for i, c in contacts.items()}


def test_name_split_and_label(spark, odd_dir, contacts):
    got = sorted((r["id"], r["pos"], r["token"]) for r in rows_of(C.contacts_name_split(spark, odd_dir)))
    exp = sorted((i, p, t) for i, c in contacts.items() if c["name"] is not None for p, t in enumerate(c["name"].split("i")))
    assert got == exp
    labels = sorted((r["id"] or "", r["data"] or "") for r in rows_of(C.contacts_id_label(spark, odd_dir)))
    assert labels == sorted((f"{i}_{c['name']}" if c["name"] is not None else "", c["data"] or "") for i, c in contacts.items())


def test_routes_and_documents(spark, odd_dir, contacts):
    routes = {(r["route"], r["id"]) for r in rows_of(C.contacts_multi_sink(spark, odd_dir))}
    exp = {("first", i) for i, c in contacts.items() if c["tel"] is not None and c["tel"] > 500}
    exp |= {("second", i) for i, c in contacts.items() if c["data"] is not None and "land" in c["data"]}
    assert routes == exp
    docs = {r["doc_id"]: (r["index"], r["doc"]) for r in rows_of(C.contacts_index_dynamic(spark, odd_dir))}
    for i, c in contacts.items():
        if c["country"] is None:
            assert str(i) not in docs
        else:
            want = {k: (str(c[k]) if k == "tel" else c[k]) for k in ("name", "tel", "country", "city") if c[k] is not None}
            assert docs[str(i)] == (c["country"].lower(), want)


def test_join_and_length(spark, odd_dir, contacts):
    ages = load_rows(odd_dir, "contact_ages")
    exp = sorted((a["id"], a["age"] if a["age"] is not None else -1) for a in ages if a["id"] in contacts)
    got = sorted((r["id"], r["age"] if r["age"] is not None else -1) for r in rows_of(C.contacts_join_ages(spark, odd_dir)))
    assert got == exp
    lengths = {r["id"]: r["total"] for r in rows_of(C.contacts_data_length(spark, odd_dir))}
    assert lengths == {i: (i + len(c["data"]) if c["data"] is not None else None) for i, c in contacts.items()}


CLIENTS = """
import os
from tidepool.sinks.index import FolderIndex

class Flaky(FolderIndex):
    # Made up for the test: the first try of every request fails.
    def bulk(self, name, documents):
        mark = os.path.join(self.folder, name + ".tried")
        if not os.path.exists(mark):
            open(mark, "w").close()
            raise ConnectionError(name)
        super().bulk(name, documents)

class Down(FolderIndex):
    def bulk(self, name, documents):
        if any(d["doc_id"] == "7" for d in documents):
            raise ConnectionError(name)
        super().bulk(name, documents)
"""


def test_failed_bulk_requests_are_repeated_or_undone(spark, tmp_path):
    from tidepool.sinks.index import write_documents

    (tmp_path / "index_clients.py").write_text(CLIENTS)
    spark.sparkContext.addPyFile(str(tmp_path / "index_clients.py"))
    docs = spark.createDataFrame([("i", str(n), {"n": str(n)}) for n in range(10)], "index string, doc_id string, doc map<string,string>")
    for name in ("flaky", "down"):
        (tmp_path / name).mkdir()
    options = {"bulk_size": "3", "retries": "1", "pause": "0"}
    write_documents(docs.repartition(2), "index_clients:Flaky", folder=str(tmp_path / "flaky"), **options)
    found = spark.read.json(str(tmp_path / "flaky" / "*.json"))
    assert sorted(r.doc_id for r in found.collect()) == [str(n) for n in range(10)]
    with pytest.raises(Exception, match="ConnectionError"):
        write_documents(docs.repartition(2), "index_clients:Down", folder=str(tmp_path / "down"), **options)
    assert not list((tmp_path / "down").glob("*.json"))
