"""Stateful streaming operators equal their batch forms."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from evflow.plans import patterns
from evflow.sources.tables import login_attempts
from evflow.streaming.aggregates import run_to_completion
from evflow.streaming.sources import folder_stream
from tests.conftest import spark_rows


def _arrival_files(spark, df, id_col, parts=3):
    work = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(work, "src")
    qs = df.approxQuantile(id_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + qs + [None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(id_col) > lo)
        if hi is not None:
            part = part.where(F.col(id_col) <= hi)
        part.coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    return work, src


def test_login_fail_stream_equals_batch(spark, small_dir):
    from evflow.streaming.stateful import login_fail_stream
    attempts = login_attempts(spark, small_dir)
    work, src = _arrival_files(spark, attempts, "attempt_id")
    # a far-future row (made up for the test) moves the watermark past every real row
    sentinel = spark.createDataFrame(
        [(1, "~sentinel", "0.0.0.0", "success", 4102444800000, None)], attempts.schema)
    sentinel.coalesce(1).write.mode("append").parquet(src)
    stream = folder_stream(spark, src, "login_attempts", 1)
    out = login_fail_stream(stream, delay="30 minutes")
    run_to_completion(out, os.path.join(work, "ck"), query_name="fail_stream")
    got = spark.table("fail_stream").select("user_id", "first_id", "second_id", "third_id",
                                            "first_ts", "second_ts", "third_ts")
    expected = patterns.login_fail_triples(spark, small_dir)
    assert spark_rows(got) == spark_rows(expected)


def test_order_timeout_stream_equals_batch(spark, small_dir):
    from evflow.sources.tables import order_events
    from evflow.streaming.stateful import order_timeout_stream
    events = order_events(spark, small_dir)
    work, src = _arrival_files(spark, events, "event_id")
    # a far-future row (made up for the test) moves the watermark past every real row
    sentinel = spark.createDataFrame(
        [(1, "~sentinel", "~sentinel", "modify", 4102444800000, None)], events.schema)
    sentinel.coalesce(1).write.mode("append").parquet(src)
    stream = folder_stream(spark, src, "order_events", 1)
    run_to_completion(order_timeout_stream(stream), os.path.join(work, "ck"),
                      query_name="order_stream")
    got = spark.table("order_stream")
    expected = patterns.order_timeout_detection(spark, small_dir)
    assert spark_rows(got) == spark_rows(expected)


def _click_files(spark, data_dir):
    from evflow.sources.tables import page_clicks
    return _arrival_files(spark, page_clicks(spark, data_dir), "click_id")


def test_count_windows_stream_equal_batch(spark, small_dir):
    from evflow.plans import click_running
    from evflow.streaming.stateful import count_window_stream, every_n_average_stream
    work, src = _click_files(spark, small_dir)
    run_to_completion(count_window_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck1"), query_name="cw_stream")
    assert spark_rows(spark.table("cw_stream")) == \
        spark_rows(click_running.count_window(spark, small_dir))
    run_to_completion(every_n_average_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck2"), query_name="e5_stream")
    assert spark_rows(spark.table("e5_stream")) == \
        spark_rows(click_running.every_five_avg_timestamp(spark, small_dir))


def test_periodic_pv_stream_equals_batch(spark, small_dir):
    from evflow.plans import click_running
    from evflow.sources.tables import page_clicks
    from evflow.streaming.stateful import periodic_pv_stream
    work, src = _click_files(spark, small_dir)
    # a far-future row (made up for the test) fires every real timer
    sentinel = spark.createDataFrame([(1, "~sentinel", "/x", 4102444800000, None)],
                                     page_clicks(spark, small_dir).schema)
    sentinel.coalesce(1).write.mode("append").parquet(src)
    run_to_completion(periodic_pv_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck"), query_name="pv_stream")
    got = spark.table("pv_stream").where("user_name != '~sentinel'")
    assert spark_rows(got) == spark_rows(click_running.periodic_user_pv(spark, small_dir))


def _payment_sources(spark, data_dir):
    from evflow.sources.tables import app_payments, gateway_payments
    app, gw = app_payments(spark, data_dir), gateway_payments(spark, data_dir)
    work_a, src_a = _arrival_files(spark, app, "app_payment_id")
    work_g, src_g = _arrival_files(spark, gw, "gateway_payment_id")
    # far-future rows (made up for the test) fire every real timer
    spark.createDataFrame([(1, "~sentinel", "app", 4102444800000, None)], app.schema) \
        .coalesce(1).write.mode("append").parquet(src_a)
    spark.createDataFrame([(1, "~sentinel", "third-party", "success", 4102444800000, None)],
                          gw.schema).coalesce(1).write.mode("append").parquet(src_g)
    return work_a, src_a, src_g


def test_event_time_timer_stream_equals_batch(spark, small_dir):
    from evflow.plans import click_running
    from evflow.sources.tables import page_clicks
    from evflow.streaming.stateful import event_time_timer_stream
    work, src = _click_files(spark, small_dir)
    # a far-future row (made up for the test) fires every real timer
    spark.createDataFrame([(1, "~sentinel", "/x", 4102444800000, None)],
                          page_clicks(spark, small_dir).schema) \
        .coalesce(1).write.mode("append").parquet(src)
    run_to_completion(event_time_timer_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck"), query_name="timer_stream")
    got = spark.table("timer_stream").where("user_name != '~sentinel'")
    assert spark_rows(got) == spark_rows(click_running.event_time_timer(spark, small_dir))


def test_keyed_state_profile_stream_equals_batch(spark, small_dir):
    from evflow.plans import click_running
    from evflow.streaming.stateful import keyed_state_profile_stream
    work, src = _click_files(spark, small_dir)
    run_to_completion(keyed_state_profile_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck"), query_name="profile_stream")
    assert spark_rows(spark.table("profile_stream")) == \
        spark_rows(click_running.keyed_state_profile(spark, small_dir))


def test_stream_joins_equal_batch(spark, small_dir):
    from evflow.plans import joins
    from evflow.sources.tables import order_events, page_clicks
    from evflow.streaming.joins import interval_join_stream, window_join_stream
    work_c, src_c = _click_files(spark, small_dir)
    work_o, src_o = _arrival_files(spark, order_events(spark, small_dir), "event_id")
    # far-future rows (made up for the test) move both watermarks past all real rows
    spark.createDataFrame([(1, "~s", "/x", 4102444800000, None)],
                          page_clicks(spark, small_dir).schema) \
        .coalesce(1).write.mode("append").parquet(src_c)
    spark.createDataFrame([(1, "~s", "~s", "modify", 4102444800000, None)],
                          order_events(spark, small_dir).schema) \
        .coalesce(1).write.mode("append").parquet(src_o)
    clicks = folder_stream(spark, src_c, "page_clicks", 1)
    orders = folder_stream(spark, src_o, "order_events", 1)
    pays = orders.where(F.col("event_type") == "pay")
    run_to_completion(window_join_stream(pays, clicks), os.path.join(work_c, "ck1"),
                      query_name="wj_stream")
    assert spark_rows(spark.table("wj_stream")) == \
        spark_rows(joins.window_join_clicks_orders(spark, small_dir))
    creates = orders.where(F.col("event_type") == "create")
    run_to_completion(interval_join_stream(creates, clicks), os.path.join(work_c, "ck2"),
                      query_name="ij_stream")
    assert spark_rows(spark.table("ij_stream")) == \
        spark_rows(joins.interval_join_orders_clicks(spark, small_dir))


def test_topic_etl_stream_equals_batch(spark, small_dir):
    from evflow.plans import feed
    from evflow.sources.tables import click_feed
    from evflow.streaming.topic import topic_etl_stream
    work, src = _arrival_files(spark, click_feed(spark, small_dir), "feed_id")
    out, quarantine = os.path.join(work, "events"), os.path.join(work, "quarantine")
    q = topic_etl_stream(folder_stream(spark, src, "click_feed", 1), out, quarantine,
                         os.path.join(work, "ck"), available_now=True)
    q.awaitTermination()
    cols = ["kafka_partition", "kafka_offset", "value"]
    assert spark_rows(spark.read.parquet(out).select(cols)) == \
        spark_rows(feed.topic_click_etl(spark, small_dir))
    assert spark_rows(spark.read.parquet(quarantine).select(cols)) == \
        spark_rows(feed.topic_quarantine(spark, small_dir))


def test_topic_messages_through_the_etl_after_a_stop(spark, small_dir, tmp_path):
    """Files in the shape of topic messages, read as the topic reader would."""
    from evflow.plans import feed
    from evflow.sources.tables import click_feed
    from evflow.sources.topic import topic_columns
    from evflow.streaming.settled import run_with_a_stop
    from evflow.streaming.topic import topic_etl_stream
    messages = click_feed(spark, small_dir).select("feed_id", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
                                                   F.col("ingest_ts").alias("timestamp"), F.col("value").cast("binary").alias("value"))
    _, src = _arrival_files(spark, messages, "feed_id")
    stream = topic_columns(spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(src))
    out, quarantine = f"{tmp_path}/events", f"{tmp_path}/quarantine"
    run_with_a_stop(lambda end: topic_etl_stream(stream, out, quarantine, f"{tmp_path}/checkpoint", available_now=end))
    columns = ["kafka_partition", "kafka_offset", "value"]
    assert spark_rows(spark.read.parquet(out).select(columns)) == spark_rows(feed.topic_click_etl(spark, small_dir))
    assert spark_rows(spark.read.parquet(quarantine).select(columns)) == spark_rows(feed.topic_quarantine(spark, small_dir))


def test_changelog_and_sliding_count_streams_equal_batch(spark, small_dir):
    from evflow.plans import click_running
    from evflow.streaming.stateful import click_changelog_stream, sliding_count_window_stream
    work, src = _click_files(spark, small_dir)
    run_to_completion(click_changelog_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck1"), query_name="changelog_stream")
    assert spark_rows(spark.table("changelog_stream")) == \
        spark_rows(click_running.click_changelog(spark, small_dir))
    run_to_completion(sliding_count_window_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck2"), query_name="scw_stream")
    assert spark_rows(spark.table("scw_stream")) == \
        spark_rows(click_running.sliding_count_window(spark, small_dir))


def test_text_and_csv_file_sources(spark, small_dir):
    from evflow.sources.text import read_csv_table, read_csv_stream, read_text_stream
    work = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(work, "clicks")
    os.makedirs(folder)
    # Clicks made up for this test, padded in different ways.
    lines = ["wim,/maps/9?zoom=3,17", "  ines , /maps/2,  -5", "wim,/maps,40", "Øle,\t/about ,8"]
    with open(os.path.join(folder, "clicks.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = "user_name string, url string, ts bigint"
    table = read_csv_table(spark, folder, schema)
    assert sorted(tuple(r) for r in table.collect()) == [
        ("ines", "/maps/2", -5), ("wim", "/maps", 40), ("wim", "/maps/9?zoom=3", 17), ("Øle", "/about", 8)]
    run_to_completion(read_csv_stream(spark, folder, schema), os.path.join(work, "ck1"),
                      query_name="csv_stream")
    assert spark.table("csv_stream").count() == 4
    run_to_completion(read_text_stream(spark, folder), os.path.join(work, "ck2"),
                      query_name="text_stream")
    assert sorted(r[0] for r in spark.table("text_stream").collect()) == sorted(lines)


@pytest.mark.parametrize("newest_only", [True, False])
def test_rule_match_stream_equals_batch(spark, small_dir, newest_only):
    from evflow.plans import joins
    from evflow.sources.tables import action_rules, user_actions
    from evflow.streaming.stateful import rule_match_stream
    work, src = _arrival_files(spark, user_actions(spark, small_dir), "action_id")
    out = os.path.join(work, "matches")
    q = rule_match_stream(folder_stream(spark, src, "user_actions", 1),
                          lambda: action_rules(spark, small_dir), out,
                          os.path.join(work, "ck"), newest_only, available_now=True)
    q.awaitTermination()
    batch = joins.behavior_rule_match(spark, small_dir) if newest_only else \
        joins.behavior_rule_match_all(spark, small_dir)
    cols = ["action_id", "user_id", "prev_action", "action", "rule_id"]
    assert spark_rows(spark.read.parquet(out).select(cols)) == spark_rows(batch)


def test_moving_average_and_history_streams(spark, small_dir):
    from evflow.plans import click_running, click_windows, joins
    from evflow.sources.tables import login_attempts as la
    from evflow.sources.tables import order_events, page_clicks
    from evflow.streaming.jobs import full_history_join_stream, global_top_users_stream
    from evflow.streaming.stateful import over_rows_avg_stream
    work, src = _click_files(spark, small_dir)
    # a far-future row (made up for the test) releases every buffered row
    spark.createDataFrame([(1, "~sentinel", "/x", 4102444800000, None)],
                          page_clicks(spark, small_dir).schema) \
        .coalesce(1).write.mode("append").parquet(src)
    run_to_completion(over_rows_avg_stream(folder_stream(spark, src, "page_clicks", 1)),
                      os.path.join(work, "ck1"), query_name="avg_stream")
    got = spark.table("avg_stream").where("user_name != '~sentinel'")
    batch = click_running.over_rows_avg(spark, small_dir).where("user_name is not null")
    assert spark_rows(got) == spark_rows(batch)
    q = global_top_users_stream(folder_stream(spark, src, "page_clicks", 1), "top_users_t",
                                os.path.join(work, "ck2"), available_now=True)
    q.awaitTermination()
    assert spark_rows(spark.table("top_users_t")) == \
        spark_rows(click_windows.global_top_users(spark, small_dir))
    _, src_l = _arrival_files(spark, la(spark, small_dir), "attempt_id")
    _, src_o = _arrival_files(spark, order_events(spark, small_dir), "event_id")
    run_to_completion(full_history_join_stream(folder_stream(spark, src_l, "login_attempts", 1),
                                               folder_stream(spark, src_o, "order_events", 1)),
                      os.path.join(work, "ck3"), query_name="history_stream")
    assert spark_rows(spark.table("history_stream")) == \
        spark_rows(joins.full_history_join(spark, small_dir))


def test_running_word_count_stream_final_counts(spark, small_dir):
    from evflow.plans import text
    from evflow.sources.tables import text_lines
    from evflow.streaming.jobs import running_word_count_stream
    work, src = _arrival_files(spark, text_lines(spark, small_dir), "line_id")
    counts = running_word_count_stream(folder_stream(spark, src, "text_lines", 1))
    run_to_completion(counts, os.path.join(work, "ck"), query_name="words_stream",
                      output_mode="complete")
    assert spark_rows(spark.table("words_stream")) == \
        spark_rows(text.batch_word_count(spark, small_dir))


def test_window_cogroup_stream_equals_batch(spark, small_dir):
    from evflow.plans import joins
    from evflow.sources.tables import order_events, page_clicks
    from evflow.streaming.joins import window_cogroup_stream
    work, src_c = _click_files(spark, small_dir)
    _, src_o = _arrival_files(spark, order_events(spark, small_dir), "event_id")
    # far-future rows (made up for the test) close every real window
    spark.createDataFrame([(1, "~s", "/x", 4102444800000, None)],
                          page_clicks(spark, small_dir).schema) \
        .coalesce(1).write.mode("append").parquet(src_c)
    spark.createDataFrame([(1, "~s", "~s", "pay", 4102444800000, None)],
                          order_events(spark, small_dir).schema) \
        .coalesce(1).write.mode("append").parquet(src_o)
    pays = folder_stream(spark, src_o, "order_events", 1).where(F.col("event_type") == "pay")
    out = window_cogroup_stream(pays, folder_stream(spark, src_c, "page_clicks", 1))
    run_to_completion(out, os.path.join(work, "ck"), query_name="cogroup_stream")
    got = spark.table("cogroup_stream").where("user_id != '~s'")
    assert spark_rows(got) == spark_rows(joins.window_cogroup_clicks_orders(spark, small_dir))
