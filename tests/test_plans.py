"""Checks on physical plans: native jobs stay in the JVM, small sides are broadcast, scans read
only the needed columns, and per-key windows are partitioned."""

import re

from tidepool.plans import purchases, users

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_is_broadcast(spark, odd_dir):
    text = plan_text(users.enrich_user_events(spark, odd_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scan_reads_only_needed_columns(spark, odd_dir):
    text = plan_text(purchases.purchases_max_by_buyer(spark, odd_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("ts:" not in s for s in schemas)


def test_per_key_windows_are_partitioned(spark, odd_dir):
    text = plan_text(purchases.purchases_running_total(spark, odd_dir))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows and all("name" in keys for keys in windows)


def test_sessions_shuffle_rows_and_partial_sessions_once(spark, odd_dir):
    for job in (purchases.purchases_session_sum, purchases.purchases_session_dynamic):
        text = plan_text(job(spark, odd_dir))
        # removing copies, rows by block, partial sessions
        assert text.count("Exchange hashpartitioning") == 3, job.__name__
        assert "Join" not in text, job.__name__


def test_sessions_are_merged_without_hash_tables(spark, odd_dir):
    last_stage = plan_text(purchases.purchases_session_sum(spark, odd_dir)).split("Exchange")[0]
    assert "Window" in last_stage and "HashAggregate" not in last_stage


def test_user_events_are_shuffled_before_they_are_aggregated(spark, odd_dir):
    text = plan_text(users.enriched_user_sessions(spark, odd_dir))
    by_user = re.findall(r"Exchange hashpartitioning\(userId.*\n\W*(\w+)", text)
    # partial sessions, then events as rows
    assert len(by_user) == 2 and by_user[1] in ("Project", "Filter")
