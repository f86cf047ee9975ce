import json
import re

from helpers import decode, json_object, load_rows, unique_messages
from tidepool.plans import generators as G


def test_persons_deterministic_and_valid(spark, odd_dir):
    a = sorted(map(tuple, G.person_records(spark, odd_dir, n=50, seed=5).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, G.person_records(spark, odd_dir, n=50, seed=5).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = sorted(map(tuple, G.person_records(spark, odd_dir, n=50, seed=6).collect()))
    assert a == b and a != c
    names = set()
    for m in unique_messages(load_rows(odd_dir, "person_feed")):
        obj = json_object(decode(m["value"]))
        if obj and isinstance(obj.get("name"), str) and obj["name"].strip():
            names.add(obj["name"].strip())
    for seq, value in a:
        doc = json.loads(value)
        assert list(doc) == ["id", "name", "surname", "email", "phone", "address", "birthdate", "job", "company", "credit_card", "salary"]
        assert 0 <= doc["id"] <= 99999 and 30000 <= doc["salary"] <= 120000
        assert round(doc["salary"], 2) == doc["salary"]
        assert doc["name"] in names
        assert re.match(r"^\d{4}-\d{2}-\d{2}$", doc["birthdate"]) and "\n" not in doc["address"]


def test_country_and_user_topics(spark, odd_dir):
    rows = sorted(G.generate_country_topic(spark, odd_dir, n=30, seed=2).collect())
    assert len(rows) == 33
    fixed = [json.loads(r.value) for r in rows[:3]]
    assert [(d["countryCode"], d["countryName"]) for d in fixed] == [("US", "United States"), ("DE", "Germany"), ("FR", "France")]
    for r in rows[3:]:
        d = json.loads(r.value)
        assert re.match(r"^[A-Z]{2}$", d["countryCode"]) and 100000 <= d["population"] <= 999999 and d["countryName"]
    users = sorted(G.generate_user_event_topic(spark, odd_dir, n=30, seed=2).collect())
    assert [json.loads(r.value) for r in users[:3]] == [{"userId": "user1", "countryCode": "US"}, {"userId": "user2", "countryCode": "DE"}, {"userId": "user3", "countryCode": "XX"}]
    assert all(re.match(r"^user\d$", json.loads(r.value)["userId"]) for r in users[3:])


def test_sensor_and_random_rows(spark, odd_dir):
    for r in G.sensor_records(spark, odd_dir, n=40, seed=3).collect():
        if r.kind == "json":
            d = json.loads(r.value)
            assert list(d) == ["sensor_id", "reading", "timestamp"] and re.match(r"^sensor\d+$", d["sensor_id"]) and d["timestamp"].endswith("Z")
        else:
            assert re.match(r"^sensor_[1-5]:\d{2}\.\d{2}$", r.value) and 20 <= float(r.value.split(":")[1]) <= 35
    rows = G.generate_random_rows(spark, odd_dir, n=25, seed=4, data_length=130).collect()
    ids = [r["id"] for r in load_rows(odd_dir, "contact_records")]
    assert len(rows) == 25 and all(min(ids) <= r.id <= max(ids) and len(r.data) == 130 for r in rows)
