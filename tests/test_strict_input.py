"""JSON recognition and topic streams on input that is easy to lose or to misread."""

from pyspark.sql import functions as F

from tidepool.functions.contacts import contact_fields
from tidepool.functions.json_fields import is_json_object
from tidepool.functions.topics import user_event_fields
from tidepool.plans import relays
from tidepool.sources.tables import read_table

# Made-up message bodies and whether each is one JSON object.
BODIES = [
    ('{"userId": "u1"}', True), (' {"userId": "u1", "userId": "u2"}\n', True), ("{}", True),
    ("{'userId': 'u1'}", False), ('{"userId": "u1"} x', False), ('{"userId": "u1"}{"userId": "u2"}', False),
    ('{"userId": "u1"}, {"userId": "u2"}', False), ('{"userId": "u1"}, "w": 1', False), ('["a"]', False), ("null", False), ("", False), (None, False),
    ('{"userId": "u1"', False),
]


def test_only_one_whole_object_is_accepted(spark, odd_dir):
    read_table(spark, odd_dir, "user_feed")  # applies the session settings that every job relies on
    df = spark.createDataFrame(BODIES, "body string, want boolean")
    assert df.filter(is_json_object(F.col("body")) != F.col("want")).collect() == []
    assert contact_fields(df, "body").filter("is_object != want").collect() == []
    assert user_event_fields(df).filter("is_event != want").collect() == []


def test_numeric_user_ids_are_not_text(spark):
    df = spark.createDataFrame([('{"userId": 42, "countryCode": "FR"}',)], "body string")
    assert user_event_fields(df).select("is_event", "userId", "countryCode").first() == (True, None, "FR")


def test_relays_lose_no_message_of_a_topic_in_several_files(spark, odd_dir, tmp_path):
    for name in ("person_feed", "user_feed"):
        read_table(spark, odd_dir, name).repartition(4, "offset").write.parquet(f"{tmp_path}/{name}.parquet")
    for relay, name in ((relays.relay_classified_persons, "person_feed"), (relays.relay_topic_uppercase, "user_feed"), (relays.relay_topic_copy, "person_feed")):
        want = read_table(spark, odd_dir, name).select("topic", "partition", "offset").distinct().count()
        assert relay(spark, str(tmp_path)).count() == want
