"""Worked examples with results derived by hand.

Each test writes a few rows of an invented tea shop to a folder of tables and
checks what a job returns for them. Times are milliseconds after 1970.
"""

import datetime as dt
import functools
import os
import tempfile

import pytest

from evflow.sources.tables import SCHEMAS

START = dt.datetime(1970, 1, 1)

# user, url, ts in arrival order
TEA_CLICKS = [("wei", "/tea", 500), ("ines", "/tea", 1500), ("wei", "/cups?c=4", 2500), ("wei", "/tea", 4500),
              ("tomas", "/pots", 5500), ("wei", "/pots", 6500), ("wei", "/tea", 8500), ("ines", "/pots", 11500)]


def shop(spark, **tables):
    """Write tables; each row gets an id by its place and arrives at its ts."""
    folder = tempfile.mkdtemp(prefix="run-shop-")
    for name, rows in tables.items():
        timed = [(i, *row, START + dt.timedelta(milliseconds=row[-1])) for i, row in enumerate(rows, 1)]
        spark.createDataFrame(timed, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def got(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def second(moment):
    return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module")
def tea(spark):
    return shop(spark, page_clicks=TEA_CLICKS)


def test_counts_per_window(spark, tea):
    from evflow.plans import click_windows as cw
    assert got(cw.user_click_count(spark, tea), "user_name", "cnt_all") == [("ines", 2), ("tomas", 1), ("wei", 5)]
    views = {(second(r.window_start), r.url): r.cnt for r in cw.url_view_count(spark, tea).collect()}
    assert views == {(0, "/tea"): 4, (0, "/pots"): 2, (0, "/cups?c=4"): 1, (10, "/pots"): 1}
    assert got(cw.window_unique_visitors(spark, tea), "uv") == [(1,), (3,)]
    ratio = [r for r in cw.pv_per_uv(spark, tea).collect() if second(r.window_start) == 0][0]
    assert (ratio.pv, ratio.uv) == (7, 3) and ratio.pv_per_uv == pytest.approx(7 / 3, abs=0.01)
    hop = {(second(r.window_start), r.user_name): r.cnt for r in cw.hop_window_user_count(spark, tea).collect()}
    assert hop == {(-5, "wei"): 3, (-5, "ines"): 1, (0, "wei"): 5, (0, "ines"): 1, (0, "tomas"): 1,
                   (5, "wei"): 2, (5, "ines"): 1, (5, "tomas"): 1, (10, "ines"): 1}
    grown = {(second(r.window_end), r.user_name): r.cnt for r in cw.cumulate_window_user_count(spark, tea).collect()}
    assert grown == {(5, "wei"): 3, (5, "ines"): 1, (10, "wei"): 5, (10, "ines"): 1, (10, "tomas"): 1,
                     (15, "ines"): 1, (20, "ines"): 1}


def test_leaders(spark, tea):
    from evflow.plans import click_windows as cw
    top = {(second(r.window_start), r.rank): (r.url, r.cnt) for r in cw.sliding_top_urls(spark, tea, n=2).collect()}
    assert top == {(-5, 1): ("/tea", 3), (-5, 2): ("/cups?c=4", 1), (0, 1): ("/tea", 4), (0, 2): ("/pots", 2),
                   (5, 1): ("/pots", 3), (5, 2): ("/tea", 1), (10, 1): ("/pots", 1)}
    assert got(cw.tumbling_top_users(spark, tea).where("row_num = 1"), "user_name", "cnt") == [("ines", 1), ("wei", 5)]
    assert got(cw.global_top_users(spark, tea), "row_num", "user_name", "cnt") == [(1, "wei", 5), (2, "ines", 2)]
    assert got(cw.udtaf_top2(spark, tea), "value", "rank") == [(1, 1), (1, 2), (5, 1)]


def test_functions_and_frames(spark, tea):
    from evflow.plans import click_rows, click_running, click_windows, sinks
    text_hash = lambda text: functools.reduce(lambda h, c: (31 * h + ord(c)) % 2 ** 32, text, 0)
    for row in click_rows.udf_string_hash(spark, tea).collect():
        assert row.name_hash % 2 ** 32 == text_hash(row.user_name)
    pieces = click_rows.udtf_split(spark, tea).where("url = '/cups?c=4'")
    assert got(pieces, "word", "length") == [("/cups", 5), ("c=4", 3)]
    assert got(click_windows.udaf_weighted_avg(spark, tea), "user_name", "w_avg") == [("ines", 6500), ("tomas", 5500), ("wei", 4500)]
    frame = click_running.over_rows_avg(spark, tea).where("user_name = 'wei'")
    assert got(frame, "ts", "avg_ts") == [(500, 500), (2500, 1500), (4500, 2500), (6500, 3500), (8500, 5500)]
    assert got(click_running.every_five_avg_timestamp(spark, tea), "user_name", "avg_ts") == [("wei", 4500)]
    assert got(sinks.last_url_per_user(spark, tea), "user_name", "url") == [("ines", "/pots"), ("tomas", "/pots"), ("wei", "/tea")]


def test_running_state_with_disorder(spark):
    from evflow.plans import click_running as cr
    folder = shop(spark, page_clicks=[("lia", "/a", 3000), ("lia", "/b", 1000), ("oto", "/c", 2000), ("lia", "/d", 4000), ("oto", "/e", 2000)])
    assert got(cr.running_max_ts(spark, folder).where("user_name = 'lia'"), "click_id", "url", "ts") == [
        (1, "/a", 3000), (2, "/a", 3000), (4, "/a", 4000)]
    assert got(cr.running_max_by_ts(spark, folder), "at_click_id", "url") == [(1, "/a"), (2, "/a"), (3, "/c"), (4, "/d"), (5, "/c")]
    assert got(cr.most_active_user(spark, folder), "click_id", "user_name", "cnt") == [
        (1, "lia", 1), (2, "lia", 2), (3, "lia", 2), (4, "lia", 3), (5, "lia", 3)]


def test_words(spark):
    from evflow.plans import text
    folder = tempfile.mkdtemp(prefix="run-shop-")
    lines = [(7, "menu", 1, "green tea green"), (8, "menu", 2, "tea pot")]
    spark.createDataFrame(lines, SCHEMAS["text_lines"]).write.parquet(os.path.join(folder, "text_lines.parquet"))
    assert got(text.batch_word_count(spark, folder), "word", "cnt") == [("green", 2), ("pot", 1), ("tea", 2)]
    assert got(text.running_word_count(spark, folder).where("word = 'tea'"), "cnt") == [(1,), (2,)]


def test_failed_logins(spark):
    from evflow.plans import patterns
    tries = [("k1", "fail", 100), ("k1", "fail", 900), ("k1", "success", 1500), ("k1", "fail", 2000), ("k2", "fail", 2100),
             ("k1", "fail", 2600), ("k1", "fail", 3300)]
    folder = shop(spark, login_attempts=[(user, "::1", kind, ts) for user, kind, ts in tries])
    assert got(patterns.login_fail_triples(spark, folder), "user_id", "first_ts", "second_ts", "third_ts") == [("k1", 2000, 2600, 3300)]
    five = shop(spark, login_attempts=[("k3", "::1", "fail", 10 * i) for i in range(5)])
    assert patterns.login_fail_runs(spark, five).count() == 3


def test_rules_for_action_pairs(spark):
    from evflow.plans import joins
    folder = shop(spark, user_actions=[("lia", "search", 1), ("oto", "cart", 2), ("lia", "cart", 3), ("oto", "pay", 4)])
    rules = [(1, "cart", "pay", START - dt.timedelta(days=2)), (2, "search", "cart", START - dt.timedelta(days=1))]
    spark.createDataFrame(rules, SCHEMAS["action_rules"]).write.parquet(os.path.join(folder, "action_rules.parquet"))
    assert got(joins.behavior_rule_match(spark, folder), "user_id", "rule_id") == [("lia", 2)]
    assert got(joins.behavior_rule_match_all(spark, folder), "user_id", "rule_id") == [("lia", 2), ("oto", 1)]


def test_joins_of_two_streams(spark):
    from evflow.plans import joins
    pays = [("lia", "o1", "pay", 6000), ("lia", "o2", "pay", 7000), ("oto", "o3", "pay", 6000)]
    clicks = [("lia", "/t", 8000), ("lia", "/t", 11000), ("oto", "/t", 9000), ("oto", "/t", 9500)]
    folder = shop(spark, order_events=pays, page_clicks=clicks)
    assert got(joins.window_join_clicks_orders(spark, folder), "user_id") == [("lia",), ("lia",), ("oto",), ("oto",)]
    groups = {(r.user_id, *r.pay_ts_list, "|", *r.click_ts_list) for r in joins.window_cogroup_clicks_orders(spark, folder).collect()}
    assert groups == {("lia", 6000, 7000, "|", 8000), ("lia", "|", 11000), ("oto", 6000, "|", 9000, 9500)}
    folder = shop(spark, order_events=[("lia", "o1", "create", 10_000)], login_attempts=[("lia", "::1", "success", 1000), ("oto", "::1", "success", 2000)],
                  page_clicks=[("lia", "/t", ts) for ts in (4999, 5000, 20_000, 20_001)])
    assert got(joins.interval_join_orders_clicks(spark, folder), "order_ts", "click_ts") == [(10_000, 5000), (10_000, 20_000)]
    assert got(joins.full_history_join(spark, folder), "user_id", "login_ts", "order_ts") == [("lia", 1000, 10_000)]


def test_late_clicks_and_reports(spark):
    from evflow.plans import click_running, lateness
    folder = shop(spark, page_clicks=[("lia", "/t", ts) for ts in (4000, 13_000, 5000, 75_000, 6000)])
    first = "window_start = '1970-01-01 00:00:00'"
    assert got(lateness.late_tolerant_url_count(spark, folder).where(first), "cnt", "late_rows") == [(2, 1)]
    assert got(lateness.too_late_clicks(spark, folder), "ts") == [(6000,)]
    assert got(lateness.late_window_firings(spark, folder).where(first), "firing_no", "cnt", "is_late") == [(0, 1, False), (1, 2, True)]
    folder = shop(spark, page_clicks=[("lia", "/t", ts) for ts in (2000, 8000, 15_000)])
    assert got(click_running.periodic_user_pv(spark, folder), "deadline", "cnt") == [(12_000, 2), (25_000, 3)]


def test_rows_go_to_the_named_partition(spark):
    from pyspark.sql import functions as F

    from evflow.operators.rows import place_by_id
    placed = place_by_id(spark.range(12).withColumn("p", (F.col("id") % 3).cast("int")), 5, F.col("p"))
    assert {(r.id % 3, r.part) for r in placed.select("id", F.spark_partition_id().alias("part")).collect()} == {(0, 0), (1, 1), (2, 2)}
