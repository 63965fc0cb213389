"""Sinks (read back) and streaming forms (stream equals batch)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from evflow.plans import click_windows, sinks
from evflow.sources.tables import page_clicks
from tests.conftest import assert_same, spark_rows


def test_text_archive_round_trip(spark, small_dir):
    from evflow.functions.strings import format_event
    got = spark_rows(sinks.click_text_archive(spark, small_dir))
    expected = spark_rows(page_clicks(spark, small_dir).select(
        format_event("user_name", "url", "ts").alias("line")))
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_buffered_sink_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(sinks.buffered_click_sink(spark, data_dir), sinks.CLICK_ROWS_SQL, data_dir)


def test_buffered_sink_groups_and_restart(spark, small_dir):
    """Stop after some batches, restart from the checkpoint: every row once."""
    from evflow.sinks.buffered import buffered_sink_stream, read_groups
    from evflow.sources.tables import SCHEMAS
    from evflow.streaming.sources import folder_stream
    work = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(work, "src")
    clicks = page_clicks(spark, small_dir)
    clicks.repartition(6).write.parquet(src)
    target, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    q = buffered_sink_stream(folder_stream(spark, src, "page_clicks", 1), target, ck, 10)
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    q2 = buffered_sink_stream(folder_stream(spark, src, "page_clicks", 1), target, ck, 10,
                              available_now=True)
    q2.awaitTermination()
    cols = ["click_id", "user_name", "url", "ts", "ingest_ts"]
    assert spark_rows(read_groups(spark, target, SCHEMAS["page_clicks"])) == \
        spark_rows(clicks.select(cols))


def test_buffered_writer_groups(spark):
    from evflow.sinks.buffered import in_groups
    lines = spark.range(0, 47, 1, 2).select(F.col("id").cast("string").alias("value"))
    groups = [r.value.split("\n") for r in in_groups(lines, 10).collect()]
    assert sorted(map(len, groups)) == [3, 4, 10, 10, 10, 10]
    assert sorted(int(v) for g in groups for v in g) == list(range(47))


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_buffered_batch_replaces_its_earlier_attempt(spark, small_dir, scheme):
    """The second attempt comes in fewer partitions than the first."""
    from evflow.sinks.buffered import read_groups, write_groups
    target = scheme + tempfile.mkdtemp(prefix="run-")
    clicks = page_clicks(spark, small_dir)
    for partitions in (4, 2):
        write_groups(clicks.repartition(partitions), target, 0)
    assert spark_rows(read_groups(spark, target, clicks.schema)) == spark_rows(clicks)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_last_url_per_user(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(sinks.last_url_per_user(spark, data_dir), sinks.LAST_URL_PER_USER_SQL, data_dir)


class FileHashClient:
    """A stand-in key-value client for the test: appends field/value pairs
    to a JSON-lines file per task."""

    def __init__(self, root):
        import uuid
        self.path = os.path.join(root, uuid.uuid4().hex + ".jsonl")

    def hset_many(self, name, mapping):
        import json
        with open(self.path, "a", encoding="utf-8") as fh:
            for k, v in mapping.items():
                fh.write(json.dumps([name, k, v]) + "\n")

    def close(self):
        pass


def test_upsert_hash_through_client(spark, small_dir):
    import json
    from evflow.sinks.keyvalue import upsert_hash
    root = tempfile.mkdtemp(prefix="run-")
    latest = sinks.last_url_per_user(spark, small_dir)
    upsert_hash(latest, "clicks", lambda: FileHashClient(root), "user_name", "url", chunk=7)
    store = {}
    for f in os.listdir(root):
        with open(os.path.join(root, f), encoding="utf-8") as fh:
            for line in fh:
                name, k, v = json.loads(line)
                store[(name, k)] = v
    assert store == {("clicks", r.user_name): r.url for r in latest.collect()}


def _split_source(spark, data_dir, parts=4):
    """Write the clicks as ``parts`` files in arrival order, one write each
    (the file stream reads files in modification-time order)."""
    import time
    work = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(work, "src")
    clicks = page_clicks(spark, data_dir)
    bounds = clicks.approxQuantile("click_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges, edges[1:]):
        part = clicks
        if lo is not None:
            part = part.where(F.col("click_id") > lo)
        if hi is not None:
            part = part.where(F.col("click_id") <= hi)
        part.coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    return work, src


def test_streaming_url_view_count_equals_batch(spark, small_dir):
    from evflow.streaming.aggregates import run_to_completion, window_url_counts
    from evflow.streaming.sources import folder_stream, with_event_time
    work, src = _split_source(spark, small_dir)
    # a far-future row closes every real window once the last batch has run
    sentinel = spark.createDataFrame([(0, "sentinel", "/sentinel", 4102444800000, None)],
                                     page_clicks(spark, small_dir).schema)
    sentinel.coalesce(1).write.mode("append").parquet(src)
    stream = with_event_time(folder_stream(spark, src, "page_clicks", 1), delay="1 hour")
    counts = window_url_counts(stream)
    run_to_completion(counts, os.path.join(work, "ck"), query_name="url_counts_stream")
    got = spark.table("url_counts_stream").where(F.col("url") != "/sentinel")
    batch = click_windows.url_view_count(spark, small_dir)
    expected = spark_rows(batch.where(F.col("window_end") <= F.lit("2026-05-05 23:00:00").cast(
        "timestamp")))
    got_rows = spark_rows(got.where(F.col("window_end") <= F.lit("2026-05-05 23:00:00").cast(
        "timestamp")))
    assert got_rows == expected


def test_streaming_sliding_top_urls_equals_batch(spark, small_dir):
    from evflow.streaming.aggregates import run_to_completion
    from evflow.streaming.jobs import sliding_top_urls_stream
    from evflow.streaming.sources import folder_stream
    work, src = _split_source(spark, small_dir)
    # a far-future row (made up for the test) closes every real window
    sentinel = spark.createDataFrame([(0, "sentinel", "/sentinel", 4102444800000, None)],
                                     page_clicks(spark, small_dir).schema)
    sentinel.coalesce(1).write.mode("append").parquet(src)
    top = sliding_top_urls_stream(folder_stream(spark, src, "page_clicks", 1), delay="1 hour")
    run_to_completion(top, os.path.join(work, "ck"), query_name="top_stream")
    cut = F.lit("2026-05-05 23:00:00").cast("timestamp")
    got = spark.table("top_stream").where(F.col("window_end") <= cut)
    batch = click_windows.sliding_top_urls(spark, small_dir).where(F.col("window_end") <= cut)
    assert spark_rows(got) == spark_rows(batch)


def test_user_click_count_upserted_table(spark, small_dir):
    from evflow.streaming.jobs import upsert_counts_to_table, user_click_count_stream
    from evflow.streaming.sources import folder_stream
    work, src = _split_source(spark, small_dir)
    counts = user_click_count_stream(folder_stream(spark, src, "page_clicks", 1))
    q = upsert_counts_to_table(counts, "user_click_counts_t", os.path.join(work, "ck"),
                               available_now=True)
    q.awaitTermination()
    assert_same(spark.table("user_click_counts_t"), click_windows.USER_CLICK_COUNT_SQL, small_dir)


def test_insert_into_table(spark, small_dir):
    from evflow.sinks.tables import insert_into_table
    counts = click_windows.user_click_count(spark, small_dir)
    insert_into_table(counts, "user_click_count_final")
    assert_same(spark.table("user_click_count_final"), click_windows.USER_CLICK_COUNT_SQL,
                small_dir)
