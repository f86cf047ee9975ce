"""Every job that has expected-result SQL must return the same rows as DuckDB running that SQL."""

import os
import sys

import pytest

from oracle import duckdb_rows, same_rows
from tidepool.plans import athletes, contacts, purchases, users, words

CASES = {
    "purchases_tumble_sum": (purchases.purchases_tumble_sum, purchases.TUMBLE_SUM_SQL),
    "purchases_slide_sum": (purchases.purchases_slide_sum, purchases.SLIDE_SUM_SQL),
    "purchases_session_sum": (purchases.purchases_session_sum, purchases.SESSION_SUM_SQL),
    "purchases_session_dynamic": (purchases.purchases_session_dynamic, purchases.SESSION_DYNAMIC_SQL),
    "purchases_over_max": (purchases.purchases_over_max, purchases.OVER_MAX_SQL),
    "purchases_window_mean": (purchases.purchases_window_mean, purchases.WINDOW_MEAN_SQL),
    "purchases_running_total": (purchases.purchases_running_total, purchases.RUNNING_TOTAL_SQL),
    "purchases_running_total_ttl": (purchases.purchases_running_total_ttl, purchases.RUNNING_TOTAL_TTL_SQL),
    "purchases_count_window_sum": (purchases.purchases_count_window_sum, purchases.COUNT_WINDOW_SUM_SQL),
    "purchases_max_by_buyer": (purchases.purchases_max_by_buyer, purchases.MAX_BY_BUYER_SQL),
    "purchases_total_changelog": (purchases.purchases_total_changelog, purchases.TOTAL_CHANGELOG_SQL),
    "purchases_late_rows": (purchases.purchases_late_rows, purchases.LATE_ROWS_SQL),
    "purchases_daily_top_buyers": (purchases.purchases_daily_top_buyers, purchases.DAILY_TOP_BUYERS_SQL),
    "purchases_batch_roundtrip": (purchases.purchases_batch_roundtrip, purchases.BATCH_ROUNDTRIP_SQL),
    "purchases_on_time_window_sums": (purchases.purchases_on_time_window_sums, purchases.ON_TIME_WINDOW_SUMS_SQL),
    "purchases_hourly_buyer_stats": (purchases.purchases_hourly_buyer_stats, purchases.HOURLY_BUYER_STATS_SQL),
}
for _mod in (athletes, contacts, users, words):
    CASES.update(getattr(_mod, "EXPECTED_SQL", {}))


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root, scale)
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in df.select(*df.columns).collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    ok, why = same_rows(got, expected)
    assert ok, why
