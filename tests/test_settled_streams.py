"""Streams that lose no row: random batches and a stop give the rows of the batch jobs."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from evflow.plans.click_windows import SLIDING_TOP_URLS_SQL
from evflow.plans.patterns import LOGIN_FAIL_TRIPLES_SQL
from evflow.sources.tables import read_table
from evflow.streaming import settled, visits
from evflow.streaming.jobs import upsert_parts, user_click_count_stream
from evflow.streaming.sources import folder_stream
from tests.conftest import assert_same, plan_text, spark_rows

JOBS = [("page_clicks", settled.top_urls_stream, SLIDING_TOP_URLS_SQL), ("login_attempts", settled.login_fails_stream, LOGIN_FAIL_TRIPLES_SQL)]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=["top urls", "login fails"])
def test_any_batches_give_the_batch_rows(spark, small_dir, tmp_path, name, job, sql):
    """Rows dealt at random over files of very different size, so that most come late."""
    pick = random.Random(len(name))
    cuts = sorted(pick.random() for _ in range(4))
    rows = read_table(spark, small_dir, name).selectExpr("*", f"rand({pick.randrange(99)}) as lot")
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 1.01])):
        rows.where(f"lot >= {low} and lot < {high}").drop("lot").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = folder_stream(spark, f"{tmp_path}/in", name, max_files_per_trigger=pick.choice([1, 2])).select("*", "_metadata.file_path")
    times = settled.first_times(spark, f"{tmp_path}/in")
    settled.run_with_a_stop(lambda end: job(stream, times, f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=end), batches=2)
    assert_same(settled.settled_results(spark, f"{tmp_path}/out"), sql, small_dir)


@pytest.mark.parametrize("job,sql", [(settled.stream_restart_top_urls, SLIDING_TOP_URLS_SQL), (settled.login_fail_stream, LOGIN_FAIL_TRIPLES_SQL),
                                     (visits.user_visit_report, visits.USER_VISIT_REPORT_SQL)])
def test_registered_streams(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_windows_are_reported_before_the_end(spark, small_dir, tmp_path):
    """Days that arrive one after the other: the first is reported before the second is read."""
    rows = read_table(spark, small_dir, "page_clicks").where("ts is not null")
    for day in ("<", ">="):
        rows.where(f"ts {day} 1777939200000").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = folder_stream(spark, f"{tmp_path}/in", "page_clicks", max_files_per_trigger=1).select("*", "_metadata.file_path")
    settled.top_urls_stream(stream, settled.first_times(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    written = {r.batch for r in spark.read.parquet(f"{tmp_path}/out/results").select("batch").distinct().collect()}
    assert written == {0, 1}


def test_a_visit_ends_without_another_click(spark, tmp_path):
    """Invented clicks: the first user never comes back, but time goes on in the second file."""
    columns = {"page_clicks": "click_id long, user_name string, url string, ts long, ingest_ts timestamp",
               "order_events": "event_id long, user_id string, order_id string, event_type string, ts long, ingest_ts timestamp"}
    at = lambda minute: dt.datetime(2026, 5, 4, 9, minute)
    rows = {"page_clicks": [[(1, "lia", "/a", 0, at(0)), (2, "lia", "/b", 0, at(2))], [(3, "oto", "/c", 0, at(30))]],
            "order_events": [[(1, "lia", "o", "create", 0, at(4))], [(2, "lia", "p", "create", 0, at(30))]]}
    streams, times = [], None
    for name, files in rows.items():
        for part in files:
            spark.createDataFrame(part, columns[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams.append(folder_stream(spark, f"{tmp_path}/{name}", name, max_files_per_trigger=1).select("*", "_metadata.file_path"))
        first = settled.first_times(spark, f"{tmp_path}/{name}", F.unix_micros("ingest_ts"))
        times = first if times is None else times.unionByName(first)
    visits.visits_stream(*streams, times, f"{tmp_path}/out", f"{tmp_path}/checkpoint", available_now=True).awaitTermination()
    found = {r.user_name: (r.batch, r.clicks, r.entry_url, r.exit_url, r.orders) for r in spark.read.parquet(f"{tmp_path}/out/results").collect()}
    assert found == {"lia": (0, 2, "/a", "/b", 1), "oto": (1, 1, "/c", "/c", 0)}


def test_visits_are_joined_across_stretches_of_time(spark):
    """Invented records, in minutes. The first visit goes on from one stretch to the
    next and takes an order there; a copied click counts once; an order too late goes."""
    minute, stretch = 60_000_000, visits.STRETCH_US
    click = lambda i, at, url: (visits.VISIT, "lia", i, at, at, 1, 0, url, None)
    order = lambda i, at: (visits.ORDER, "lia", i, at, at, 0, 1, None, None)
    rows = [click(1, stretch - 3 * minute, None), click(2, stretch - minute, "/b"), click(2, stretch - minute, "/b"), order(1, stretch + minute // 2),
            click(3, stretch + minute, "/c"), order(2, stretch + 3 * minute), order(3, stretch + 3 * minute + 1), click(4, 2 * stretch, "/d"), order(4, 3 * stretch)]
    columns = "kind int, user_name string, id long, start long, end long, clicks long, orders long, entry_url string, exit_url string"
    merged = visits.merge_visits(spark.createDataFrame(rows, columns))
    found = spark_rows(merged.select("start", "end", "clicks", "orders", "entry_url", "exit_url"))
    assert found == {(stretch - 3 * minute, stretch + minute, 3, 2, None, "/c"): 1, (2 * stretch, 2 * stretch, 1, 0, "/d", "/d"): 1}
    assert plan_text(merged).count("Exchange hashpartitioning") == 2, "records are moved once, and the visits once more"


def test_only_changed_parts_are_written(spark, tmp_path):
    columns = "click_id long, user_name string, url string, ts long, ingest_ts timestamp"
    os.makedirs(f"{tmp_path}/in")
    counts = user_click_count_stream(folder_stream(spark, f"{tmp_path}/in", "page_clicks"))
    run = lambda: upsert_parts(counts, "user_name", f"{tmp_path}/table", f"{tmp_path}/checkpoint", parts=8, available_now=True).awaitTermination()
    files = lambda: {f for _, _, names in os.walk(f"{tmp_path}/table") for f in names if f.endswith(".parquet")}
    users = [None, *"abcdefghijkl"]
    spark.createDataFrame([(i, u, "/x" if i % 2 else None, 0, None) for i, u in enumerate(users)], columns).write.mode("append").parquet(f"{tmp_path}/in")
    run()
    before = files()
    spark.createDataFrame([(99, "a", "/x", 0, None)], columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    run()
    found = {r.user_name: (r.cnt_url, r.cnt_all) for r in spark.read.parquet(f"{tmp_path}/table").collect()}
    assert found == {u: (i % 2 + (u == "a"), 1 + (u == "a")) for i, u in enumerate(users)}
    assert len(before - files()) <= 8 and len(before & files()) >= len(before) // 2
