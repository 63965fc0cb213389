"""Late clicks on a stream: counted in their window or put aside, never lost."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from evflow.plans import lateness
from evflow.sources.tables import page_clicks
from evflow.streaming.lateness import late_tolerant_stream, too_late, window_counts
from evflow.streaming.sources import folder_stream
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def stopped_and_resumed(spark, small_dir):
    """Output of a stream over 12 files in arrival order, stopped on the way."""
    work = tempfile.mkdtemp(prefix="run-")
    source, output, checkpoint = (os.path.join(work, name) for name in ("source", "output", "checkpoint"))
    os.mkdir(source)
    clicks = page_clicks(spark, small_dir).orderBy("click_id").toArrow()
    size = -(-len(clicks) // 12)
    for i in range(12):
        path = os.path.join(source, f"{i:02}.parquet")
        pq.write_table(clicks.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = lambda: folder_stream(spark, source, "page_clicks", 1)
    query = late_tolerant_stream(stream(), output, checkpoint)
    while query.lastProgress is None or query.lastProgress["batchId"] < 2:
        query.awaitTermination(0.2)
    query.stop()
    late_tolerant_stream(stream(), output, checkpoint, available_now=True).awaitTermination()
    return output


def test_late_clicks_update_their_window(spark, small_dir, stopped_and_resumed):
    counts = window_counts(spark, stopped_and_resumed)
    assert spark_rows(counts) == spark_rows(lateness.late_tolerant_url_count(spark, small_dir))
    assert counts.where("late_rows > 0").count() > 0


def test_too_late_clicks_are_put_aside(spark, small_dir, stopped_and_resumed):
    aside = too_late(spark, stopped_and_resumed)
    assert spark_rows(aside) == spark_rows(lateness.too_late_clicks(spark, small_dir))
    counted = window_counts(spark, stopped_and_resumed).selectExpr("sum(cnt)").first()[0]
    assert counted + aside.count() == page_clicks(spark, small_dir).where("ts is not null and url is not null").count()
