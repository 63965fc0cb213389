"""Window counts and rankings against their SQL statements."""

import re

import pytest

from evflow.operators.windows import START, window_distinct
from evflow.plans import click_windows as cw
from tests.conftest import assert_same, plan_text

CASES = [
    (cw.sliding_top_urls, cw.SLIDING_TOP_URLS_SQL),
    (cw.sliding_top_users, cw.SLIDING_TOP_USERS_SQL),
    (cw.tumbling_top_users, cw.TUMBLING_TOP_USERS_SQL),
    (cw.global_top_users, cw.GLOBAL_TOP_USERS_SQL),
    (cw.udtaf_top2, cw.UDTAF_TOP2_SQL),
    (cw.url_view_count, cw.URL_VIEW_COUNT_SQL),
    (cw.fake_window_url_count, cw.FAKE_WINDOW_URL_COUNT_SQL),
    (cw.window_unique_visitors, cw.WINDOW_UNIQUE_VISITORS_SQL),
    (cw.pv_per_uv, cw.PV_PER_UV_SQL),
    (cw.user_window_click_count, cw.USER_WINDOW_CLICK_COUNT_SQL),
    (cw.window_avg_timestamp, cw.WINDOW_AVG_TIMESTAMP_SQL),
    (cw.tumble_window_user_count, cw.TUMBLE_WINDOW_USER_COUNT_SQL),
    (cw.hop_window_user_count, cw.HOP_WINDOW_USER_COUNT_SQL),
    (cw.cumulate_window_user_count, cw.CUMULATE_WINDOW_USER_COUNT_SQL),
    (cw.processing_time_window, cw.PROCESSING_TIME_WINDOW_SQL),
    (cw.user_click_count, cw.USER_CLICK_COUNT_SQL),
    (cw.udaf_weighted_avg, cw.UDAF_WEIGHTED_AVG_SQL),
    (cw.hourly_traffic_report, cw.HOURLY_TRAFFIC_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_approx_hourly_uv_within_error(spark, small_dir):
    from pyspark.sql import functions as F
    from evflow.sources.tables import page_clicks
    est = {r[0]: r[2] for r in cw.approx_hourly_uv(spark, small_dir).collect()}
    clicks = page_clicks(spark, small_dir).where("ts is not null and user_name is not null")
    exact = {r[0]: r[1] for r in clicks.groupBy(
        F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(3600000)))).agg(
        F.countDistinct("user_name")).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.02 * v


def test_approx_top_urls_daily_exact_counts(spark, small_dir):
    sql = """
    WITH g AS (SELECT ts - (((ts % 86400000) + 86400000) % 86400000) AS ws, url, count(*) AS c
               FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
    k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY c DESC, url) AS rk FROM g)
    SELECT epoch_ms(ws) AS window_start, CAST(rk AS INTEGER) AS rank, url, c AS est_cnt
    FROM k WHERE rk <= 10
    """
    assert_same(cw.approx_top_urls_daily(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("size,slide", [(10, 2), (10, 4), (7, 7), (5, 8), (32, 1), (33, 1), (64, 32)])
def test_distinct_users_of_any_window(spark, size, slide):
    """Invented times around the epoch, with users seen again within and beyond a window."""
    rows = spark.range(600).selectExpr("concat('u', id % 23) as user", "id * id % 397 - 150 as ts")
    expected = {}
    for r in rows.collect():
        for start in range((r.ts // slide) * slide, r.ts - size, -slide):
            expected.setdefault(start, set()).add(r.user)
    found = {r[START]: r.uv for r in window_distinct(rows, "user", "ts", size, slide).collect()}
    assert found == {start: len(users) for start, users in expected.items()}


def test_users_are_not_copied_into_every_window(spark, small_dir):
    """Grouped by user are stretches of two minutes, not the five windows of each click."""
    plan = plan_text(cw.pv_per_uv(spark, small_dir))
    assert "user_name" in plan and not re.search(r"HashAggregate\(keys=\[user_name#\d+, window_start_ms", plan)
