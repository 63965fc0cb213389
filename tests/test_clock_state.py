"""State and timers that go by the clock, with short real waits."""

import time

from evflow.streaming.clock_state import clock_timer_stream, last_click_stream
from evflow.streaming.sources import folder_stream

COLUMNS = "click_id long, user_name string, url string, ts long, ingest_ts timestamp"


def add(spark, path, *clicks):
    """Clicks made up for the test, as one more file of the stream."""
    spark.createDataFrame([(i, user, url, 0, None) for i, user, url in clicks], COLUMNS).coalesce(1).write.mode("append").parquet(path)


def wait_for(query, ready, seconds=60):
    until = time.time() + seconds
    while not ready():
        if query.exception():
            raise query.exception()
        assert time.time() < until, "nothing came in time"
        time.sleep(0.2)


def test_a_value_expires_and_use_keeps_it(spark, tmp_path):
    path, ttl = f"{tmp_path}/in", 16
    add(spark, path, (0, "first", "/f"))  # so that later batches find their workers started
    out = last_click_stream(folder_stream(spark, path, "page_clicks"), ttl_ms=ttl * 1000)
    query = out.writeStream.format("memory").queryName("last_clicks").option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    found = lambda: {r.click_id: (r.prev_click_id, r.prev_url) for r in spark.table("last_clicks").collect()}
    try:
        wait_for(query, lambda: 0 in found())
        add(spark, path, (1, "ida", "/a"), (2, "ida", None), (3, "tom", "/t"), (4, None, "/n"))
        wait_for(query, lambda: len(found()) == 4)
        begun = time.time()
        time.sleep(ttl / 2)
        add(spark, path, (5, "ida", "/b"))
        wait_for(query, lambda: 5 in found())
        time.sleep(max(0, begun + ttl + 1 - time.time()))
        add(spark, path, (6, "ida", "/c"), (7, "tom", "/u"))
        wait_for(query, lambda: 7 in found())
        assert found() == {0: (None, None), 1: (None, None), 2: (1, "/a"), 3: (None, None), 5: (2, None), 6: (5, "/b"), 7: (None, None)}
    finally:
        query.stop()


def test_a_timer_fires_without_another_click(spark, tmp_path):
    add(spark, f"{tmp_path}/in", (1, "ida", "/a"), (2, "ida", "/b"), (3, "tom", "/t"))
    out = clock_timer_stream(folder_stream(spark, f"{tmp_path}/in", "page_clicks"), delay_ms=1500)
    query = out.writeStream.format("memory").queryName("clock_timers").option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    rows = lambda: sorted((r.user_name, r.kind, r.at_ms) for r in spark.table("clock_timers").collect())
    try:
        wait_for(query, lambda: len(rows()) == 5)
        assert [r[:2] for r in rows()] == [("ida", "arrival")] * 2 + [("ida", "timer"), ("tom", "arrival"), ("tom", "timer")]
        times = {r[:2]: r[2] for r in rows()}
        assert times["ida", "timer"] - times["ida", "arrival"] == 1500
    finally:
        query.stop()
