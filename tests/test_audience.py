"""Visitors, purchase funnel and attacks, against SQL that counts them directly."""

import random

import pytest

from evflow.plans import attacks, audience
from tests.conftest import assert_same

CASES = [(audience.peak_visitors_hourly, audience.PEAK_VISITORS_HOURLY_SQL),
         (audience.purchase_funnel_daily, audience.PURCHASE_FUNNEL_DAILY_SQL),
         (attacks.address_attack_report, attacks.ADDRESS_ATTACK_REPORT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def write(spark, rows, columns, path):
    spark.createDataFrame(rows, columns).write.parquet(str(path))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_visitors_with_times_on_every_edge(spark, tmp_path, seed):
    """Invented clicks on a coarse grid: touching stays, full hours, and an hour without a click."""
    pick = random.Random(seed)
    rows = [(i, pick.choice(["ann", "Ann", "bo", None]), "/", pick.choice([None, *range(0, 9_000_000, 60_000)]), None) for i in range(120)]
    rows += [(200, "bo", "/", 14_399_999, None), (201, "bo", "/", 14_399_999, None)]
    write(spark, rows, "click_id long, user_name string, url string, ts long, ingest_ts timestamp", tmp_path / "page_clicks.parquet")
    assert_same(audience.peak_visitors_hourly(spark, str(tmp_path)), audience.PEAK_VISITORS_HOURLY_SQL, str(tmp_path))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_funnel_around_midnight(spark, tmp_path, seed):
    """Invented actions: most steps lie minutes around midnight, many at the same time."""
    pick = random.Random(seed)
    actions = ["browse", "cart", "order", "pay", "pay", "order", "Browse", "search", None]
    rows = [(i, f"u{pick.randrange(12)}", pick.choice(actions), 86_400_000 + pick.choice([-1, 1]) * 100_000 * pick.randrange(14), None) for i in range(250)]
    rows += [(900, "late", "browse", 86_399_999, None), (901, "late", "cart", 87_299_998, None), (902, "late", "order", 87_299_999, None), (903, "late", "cart", None, None)]
    write(spark, rows, "action_id long, user_id string, action string, ts long, ingest_ts timestamp", tmp_path / "user_actions.parquet")
    assert_same(audience.purchase_funnel_daily(spark, str(tmp_path)), audience.PURCHASE_FUNNEL_DAILY_SQL, str(tmp_path))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_attacks_of_busy_addresses(spark, tmp_path, seed):
    """Invented attempts from two addresses, with gaps of exactly 15 minutes and repeated rows."""
    pick = random.Random(seed)
    kinds = ["fail", "fail", "fail", "success", "FAIL", None]
    rows = [(i, f"u{pick.randrange(6)}", pick.choice(["10.0.0.1", "::1", None]), pick.choice(kinds), 300_000 * (6 * pick.randrange(16) + pick.randrange(4)), None) for i in range(240)]
    write(spark, rows + rows[:20], "attempt_id long, user_id string, ip_address string, event_type string, ts long, ingest_ts timestamp", tmp_path / "login_attempts.parquet")
    found = attacks.address_attack_report(spark, str(tmp_path))
    assert found.count() > 2
    assert_same(found, attacks.ADDRESS_ATTACK_REPORT_SQL, str(tmp_path))
