"""Bad lines, damaged files and redelivered records of the click feed."""

import os
import tempfile

import pytest

from evflow.plans import feed
from evflow.sources.tables import SCHEMAS
from evflow.sources.text import read_csv_table, write_csv_table
from evflow.streaming.topic import feed_url_view_count_stream


def test_any_field_of_a_bad_line_fails(spark):
    # Lines made up for this test; the second has no time.
    lines = spark.createDataFrame([("lia, /a, 1000",), ("oto, /b",)], "value string")
    for field in ("ok", "user_name", "url", "ts"):
        with pytest.raises(Exception, match="unparsable click line"):
            feed.strict_lines(feed.parsed_lines(lines)).select(field).collect()


def test_damaged_csv_line_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "part.csv"), "w") as file:
        file.write("lia,1\noto,not a number\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "user_name string, n int").collect()


def test_csv_table_gives_every_text_back(spark):
    # Texts made up for this test.
    rows = [("guest", text) for text in ("", None, "a\rb", "\r", 'say "x"', "c:\\d\\", "\\N?", "a,b", " padded\t", '"')]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "table")
    write_csv_table(spark.createDataFrame(rows, feed.USER_URL_SCHEMA), folder)
    found = read_csv_table(spark, folder, feed.USER_URL_SCHEMA, trim=False)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_feed_stream_equals_batch(spark, small_dir):
    source, out = tempfile.mkdtemp(prefix="run-feed-"), tempfile.mkdtemp(prefix="run-feed-")
    table = spark.read.parquet(os.path.join(small_dir, "click_feed.parquet"))
    table.repartitionByRange(4, "feed_id").write.mode("append").parquet(source)
    records = spark.readStream.schema(SCHEMAS["click_feed"]).parquet(source)
    counts = feed_url_view_count_stream(records, delay="1 hour")
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        (counts.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/state")
         .trigger(availableNow=True).start().awaitTermination())
    streamed = spark.read.parquet(f"{out}/rows")
    batch = feed.feed_url_view_count(spark, small_dir)
    # Windows are written once the watermark has passed them: none is wrong, and none is written twice.
    assert streamed.count() > 100
    assert streamed.select(batch.columns).exceptAll(batch).count() == 0
