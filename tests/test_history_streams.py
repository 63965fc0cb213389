"""Order histories and feed counts from streams, however their rows are cut into batches."""

import random

import pytest
from pyspark.sql import functions as F

from evflow.functions.time import ms_to_timestamp
from evflow.sources.tables import read_table
from evflow.streaming import feed_counts, order_history
from evflow.streaming.settled import first_times, run_with_a_stop, settled_results
from evflow.streaming.sources import folder_stream
from tests.conftest import assert_same, duck_rows, spark_rows


def deal(spark, data_dir, name, path, seed):
    """Deal a table's rows at random over files of very different size."""
    cuts = sorted(random.Random(seed).random() for _ in range(3))
    rows = read_table(spark, data_dir, name).selectExpr("*", f"rand({seed}) as lot")
    for low, high in zip([0, *cuts], [*cuts, 1.01]):
        rows.where(f"lot >= {low} and lot < {high}").drop("lot").coalesce(1).write.mode("append").parquet(path)
    return folder_stream(spark, path, name, max_files_per_trigger=1)


@pytest.mark.parametrize("job,sql", [(feed_counts.late_feed_url_count, feed_counts.LATE_FEED_URL_COUNT_SQL),
                                     (order_history.order_status_history, order_history.ORDER_STATUS_HISTORY_SQL)])
def test_registered_streams(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_feed_counts_from_lines_in_any_order(spark, small_dir, tmp_path):
    lines = deal(spark, small_dir, "click_feed", f"{tmp_path}/in", 5).select("*", "_metadata.file_path")
    first_ids = first_times(spark, f"{tmp_path}/in", "feed_id")
    run_with_a_stop(lambda end: feed_counts.feed_counts_stream(lines, first_ids, f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=end), batches=2)
    counts = feed_counts.feed_counts(spark, f"{tmp_path}/out")
    assert_same(counts, feed_counts.LATE_FEED_URL_COUNT_SQL, small_dir)
    side = settled_results(spark, f"{tmp_path}/out", "too_late")
    assert side.count() == side.select("feed_id").distinct().count() == counts.agg(F.sum("too_late_rows")).first()[0] > 0
    bad = duck_rows(feed_counts.PARSE_SQL + "SELECT DISTINCT feed_id, value FROM v WHERE NOT ok", small_dir)[1]
    assert spark_rows(settled_results(spark, f"{tmp_path}/out", "quarantine")) == bad


def test_histories_from_events_in_any_order(spark, small_dir, tmp_path):
    events = deal(spark, small_dir, "order_events", f"{tmp_path}/in", 6)
    table = f"{tmp_path}/table"
    run_with_a_stop(lambda end: order_history.order_history_stream(events, table, f"{tmp_path}/checkpoint", 4, end), batches=2)
    assert_same(order_history.order_history(spark, table), order_history.ORDER_STATUS_HISTORY_SQL, small_dir)


def test_periods_of_one_order(spark):
    """Invented events: a tie, a repeated status, a copy, unknown statuses, and another order."""
    rows = [(7, "pay", 30), (1, "create", 10), (2, "create", 20), (5, "modify", 30), (7, "pay", 30), (8, "Pay", 40), (9, None, 41), (10, "cancel", None), (11, "modify", 50)]
    events = spark.createDataFrame([(i, "u", "o", kind, ts) for i, kind, ts in rows] + [(12, "w", "O", "cancel", 5)], "event_id long, user_id string, order_id string, event_type string, ts long")
    history = order_history.status_periods(events).select("order_id", F.inline("periods"))
    ms = lambda c: F.unix_millis(c)
    found = sorted(tuple(r) for r in history.select("order_id", "status", ms("valid_from"), ms("valid_to"), "event_id", "user_id").collect())
    assert found == [("O", "cancel", 5, None, 12, "w"), ("o", "create", 10, 30, 1, "u"), ("o", "modify", 50, None, 11, "u"), ("o", "pay", 30, 50, 7, "u")]
    at = lambda t: {(r.order_id, r.status) for r in order_history.statuses_at(history, ms_to_timestamp(F.lit(t))).collect()}
    assert at(9) == {("O", "cancel")} and at(30) == {("O", "cancel"), ("o", "pay")} and at(99) == {("O", "cancel"), ("o", "modify")}
