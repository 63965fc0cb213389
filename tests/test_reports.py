"""User reports and the ranking changelog, against SQL or a plain Python model."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from evflow.operators.joins import latest_before
from evflow.operators.running_top import running_top_changes
from evflow.plans import click_running, click_windows, reports
from tests.conftest import assert_same, spark_rows

CASES = [(reports.order_click_attribution, reports.ORDER_CLICK_ATTRIBUTION_SQL),
         (reports.account_takeover_alerts, reports.ACCOUNT_TAKEOVER_ALERTS_SQL),
         (reports.user_daily_activity, reports.USER_DAILY_ACTIVITY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def ranking_changes(events, n=2):
    """(id, op, place, key, cnt) by ranking all keys after every event."""
    counts, places, changes = {}, [], []
    for at, key, counted in events:
        counts[key] = counts.get(key, 0) + counted
        new = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:n]
        for i, now in enumerate(new):
            old = places[i] if i < len(places) else None
            if now != old:
                changes += [(at, "-U", i + 1, *old)] if old else []
                changes.append((at, "+U" if old else "+I", i + 1, *now))
        places = new
    return changes


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ranking_changes_equal_ranking_after_every_click(spark, request, which):
    data_dir = request.getfixturevalue(which)
    clicks = sorted((r.click_id, r.user_name, r.url is not None) for r in click_running.page_clicks(spark, data_dir).collect() if r.user_name is not None)
    found = click_running.top_users_changelog(spark, data_dir)
    assert sorted(map(tuple, found.collect())) == sorted(ranking_changes(clicks))
    final = {}
    for click_id, op, place, user, cnt in sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[4])):
        if op != "-U":
            final[place] = (user, cnt, place)
    assert set(final.values()) == set(spark_rows(click_windows.global_top_users(spark, data_dir)))


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_ranking_changes_across_stretches(spark, stretch):
    """Keys that overtake each other, in stretches of different length."""
    events = [(i, "abcde"[(i * i + i // 9) % 5], i % 4 > 0) for i in range(200)]
    df = spark.createDataFrame(events, "id long, key string, counted boolean")
    found = running_top_changes(df, "key", "id", F.col("counted"), F.floor(F.col("id") / stretch), 3)
    assert sorted(map(tuple, found.collect())) == sorted(ranking_changes(events, 3))


def test_latest_fact_of_a_busy_key(spark):
    """Facts at the same time, before and after, over many time buckets."""
    facts = [("a", 1000 * i, i, f"f{i}") for i in range(0, 3000, 7)] + [("a", 7000, 8, "later id"), (None, 5, 1, "nobody")]
    rows = [("a", 500 * i, i) for i in range(0, 6000, 11)] + [("b", 5000, -1), ("a", 7000, -2)]
    by_key = defaultdict(list)
    for key, at, tie, value in facts:
        by_key[key].append((at, tie, value))
    expected = {n: max([f for f in by_key[key] if f[0] <= at], default=(None,) * 3)[2] for key, at, n in rows}
    found = latest_before(spark.createDataFrame(rows, "key string, at long, n long"), spark.createDataFrame(facts, "key string, at long, id long, value string"),
                          "key", "at", F.col("value"), "id")
    assert {r.n: r.latest for r in found.collect()} == expected


def test_long_runs_of_failures(spark, tmp_path):
    """Invented attempts: 500 failures over many time buckets, then a login and two orders."""
    attempts = [(i, "u", f"10.0.0.{i % 9}", "fail", 20_000 * i, None) for i in range(500)] + [(500, "u", "10.1.1.1", "success", 10_000_000, None)]
    attempts += [(501, "u", None, "fail", 10_000_001, None), (502, "u", None, "success", 10_000_002, None)]
    columns = "attempt_id long, user_id string, ip_address string, event_type string, ts long, ingest_ts timestamp"
    spark.createDataFrame(attempts + attempts[:5], columns).write.parquet(f"{tmp_path}/login_attempts.parquet")
    orders = [(1, "u", "o", "create", 10_000_000, None), (2, "u", "p", "create", 10_899_999, None), (3, "u", "q", "create", 10_900_000, None)]
    spark.createDataFrame(orders, "event_id long, user_id string, order_id string, event_type string, ts long, ingest_ts timestamp").write.parquet(f"{tmp_path}/order_events.parquet")
    assert [tuple(r) for r in reports.account_takeover_alerts(spark, str(tmp_path)).collect()] == [(500, "u", 10_000_000, "10.1.1.1", 500, 9, 2)]


def test_a_rerun_replaces_its_days_only(spark, small_dir, tmp_path):
    table, monday = f"{tmp_path}/activity", "day = timestamp'2026-05-04'"
    first = reports.user_daily_activity(spark, small_dir, table)
    rows, others = spark_rows(first), spark_rows(first.where(f"not {monday}"))
    assert spark_rows(reports.user_daily_activity(spark, small_dir, table)) == rows
    new = reports.user_daily_activity(spark, small_dir).where(monday).limit(1)
    reports.replace_parts(new.withColumn("of_day", F.date_format("day", "yyyy-MM-dd")), table, "of_day")
    left = spark.read.schema(first.schema).parquet(table)
    assert left.where("not of_day <=> to_date(day)").isEmpty()
    left = left.select(first.columns)
    assert left.where(monday).count() == 1 and spark_rows(left.where(f"not {monday}")) == others
