"""Per-user sequence jobs against SQL window statements or Python models."""

import random
import re
from collections import Counter, defaultdict

import pytest

from evflow.plans import click_running as cr
from evflow.sources.tables import page_clicks
from tests.conftest import assert_same, plan_text, spark_rows

CASES = [
    (cr.running_click_count, cr.RUNNING_CLICK_COUNT_SQL),
    (cr.running_max_ts, cr.RUNNING_MAX_TS_SQL),
    (cr.running_max_by_ts, cr.RUNNING_MAX_BY_TS_SQL),
    (cr.keyed_state_profile, cr.KEYED_STATE_PROFILE_SQL),
    (cr.most_active_user, cr.MOST_ACTIVE_USER_SQL),
    (cr.click_changelog, cr.CLICK_CHANGELOG_SQL),
    (cr.state_ttl_last_click, cr.STATE_TTL_LAST_CLICK_SQL),
    (cr.count_window, cr.COUNT_WINDOW_SQL),
    (cr.every_five_avg_timestamp, cr.EVERY_FIVE_AVG_TIMESTAMP_SQL),
    (cr.sliding_count_window, cr.SLIDING_COUNT_WINDOW_SQL),
    (cr.over_rows_avg, cr.OVER_ROWS_AVG_SQL),
    (cr.over_named_window, cr.OVER_NAMED_WINDOW_SQL),
    (cr.session_window_clicks, cr.SESSION_WINDOW_CLICKS_SQL),
    (cr.event_time_timer, cr.EVENT_TIME_TIMER_SQL),
    (cr.processing_time_timer, cr.PROCESSING_TIME_TIMER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def periodic_model(rows, delay=10_000):
    by_user = defaultdict(list)
    for u, ts in rows:
        if u is not None and ts is not None:
            by_user[u].append(ts)
    out = Counter()
    for u, ts in by_user.items():
        ts.sort()
        deadline = None
        for t in ts:
            if deadline is None or t > deadline:
                deadline = t + delay
                out[(u, deadline, sum(1 for x in ts if x <= deadline))] += 1
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_periodic_user_pv_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = [(r[0], r[1]) for r in page_clicks(spark, data_dir).select("user_name", "ts").collect()]
    assert spark_rows(cr.periodic_user_pv(spark, data_dir)) == periodic_model(rows)


def test_timers_of_a_user_who_never_pauses(spark):
    """One chain over many stretches of time, in more than one task."""
    from pyspark.sql import functions as F
    from evflow.operators.periodic import periodic_reports
    pick, ts, rows = random.Random(3), -50_000, []
    for _ in range(4000):
        ts += pick.choice([0, 1, 7, 40, 99, 100, 101])
        rows.append(("busy", ts))
    rows += [("calm", t) for t in (5, 5, 105, 106, 5000)]
    found = periodic_reports(spark.createDataFrame(rows, "key string, ts long"), delay_ms=100, width_ms=1000)
    assert spark_rows(found) == periodic_model(rows, delay=100)
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small, "false")
    try:
        assert found.where("key = 'busy'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(merge_small, "true")


def test_periodic_example():
    assert periodic_model([("u", 1000), ("u", 5000), ("u", 30000)]) == \
        Counter({("u", 11000, 2): 1, ("u", 40000, 3): 1})


def test_ordered_fold_crosses_buckets(spark):
    """Folds agree with a single-partition window when a key spans many
    buckets, including null keys."""
    from pyspark.sql import functions as F
    from evflow.operators.ordered import prefix_fold
    rows = [(k, i, (i * 7919) % 101) for k in ("a", None, "b") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    out = prefix_fold(df, ["k"], ["o"], (F.col("o") / 13).cast("bigint"), {
        "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "f": ("min", F.struct("o", "v"))})
    got = {(r.k, r.o): (r.s, r.m, r.f.v) for r in out.collect()}
    for k in ("a", None, "b"):
        s = m = 0
        for i in range(300):
            v = (i * 7919) % 101
            s += v
            m = max(m, v)
            assert got[(k, i)] == (s, m, 0)


def test_bucket_width_from_session(spark, small_dir):
    """Narrow and wide buckets give the same rows."""
    from evflow.operators.ordered import ID_SHIFT_CONF, TIME_WIDTH_CONF
    base = spark_rows(cr.over_rows_avg(spark, small_dir))
    counts = spark_rows(cr.running_click_count(spark, small_dir))
    spark.conf.set(ID_SHIFT_CONF, "30")
    spark.conf.set(TIME_WIDTH_CONF, "1000")
    try:
        assert spark_rows(cr.over_rows_avg(spark, small_dir)) == base
        assert spark_rows(cr.running_click_count(spark, small_dir)) == counts
    finally:
        spark.conf.unset(ID_SHIFT_CONF)
        spark.conf.unset(TIME_WIDTH_CONF)


def test_leader_numbers_the_clicks_once(spark, small_dir):
    plan = plan_text(cr.most_active_user(spark, small_dir))
    per_click = re.findall(r"Window \[sum\(1\) windowspecdefinition\(_ord_key#\d+, _ord_bucket", plan)
    assert len(per_click) == 1
