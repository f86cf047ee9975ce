"""Settings that the jobs give their session."""

import pytest

from tidepool import session
from tidepool.plans.users import enriched_user_sessions, user_session_counts
from tidepool.session import byte_size, prepare


@pytest.fixture
def settings(spark):
    """The session's settings, put back after the test."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    yield names
    for name, value in before.items():
        spark.conf.set(name, value)


def test_large_tasks_are_made_smaller_and_small_ones_stay(spark, settings):
    files, shuffled = settings
    spark.conf.set(files, "1m")
    spark.conf.set(shuffled, "64MB")
    prepare(spark)
    assert spark.conf.get(files) == "1m"
    assert byte_size(spark.conf.get(shuffled)) == 16 << 20


def test_tasks_of_sessions_are_smaller_than_those_of_other_jobs(spark, small_dir, settings):
    for name in settings:
        spark.conf.set(name, "64MB")
    enriched_user_sessions(spark, small_dir)
    assert [byte_size(spark.conf.get(name)) for name in settings] == [8 << 20, 8 << 20]


@pytest.mark.parametrize(("setting", "size"), [("1024", 1024), ("67108864b", 64 << 20), ("16k", 16 << 10), ("64MB", 64 << 20), ("1g", 1 << 30)])
def test_size_settings_are_read_with_their_units(setting, size):
    assert byte_size(setting) == size


@pytest.mark.parametrize("job", [user_session_counts, enriched_user_sessions])
def test_shuffles_of_sessions_begin_with_more_partitions_for_a_larger_table(spark, small_dir, monkeypatch, job):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.unset(name)
    try:
        job(spark, small_dir)
        assert spark.conf.get(name, None) is None  # the session's own number is enough
        monkeypatch.setattr(session, "STORED_SHARE", 10_000)
        job(spark, small_dir)
        assert spark.conf.get(name) == "30"  # the table has 294,619 bytes
    finally:
        spark.conf.unset(name)
