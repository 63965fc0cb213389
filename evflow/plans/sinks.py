"""Jobs that end in a sink: text archive, key-value upserts and the
buffered restartable sink. Each writes into a fresh folder under the
shared checkpoint folder (or a caller-given location) and returns what a
reader of the target sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.strings import format_event
from evflow.session import scratch_path
from evflow.sinks.archive import archive_stream
from evflow.sinks.buffered import buffered_sink_stream, read_groups
from evflow.sinks.keyvalue import latest_per_key
from evflow.sources.tables import SCHEMAS, page_clicks
from evflow.streaming.sources import table_stream



def click_text_archive(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Archive the click stream as event-text lines in rolling part files
    (streaming file sink, run over all available input), then read the
    committed files back."""
    output = output or scratch_path(spark, "click-archive")
    lines = table_stream(spark, data_dir, "page_clicks").select(
        format_event("user_name", "url", "ts").alias("value"))
    q = archive_stream(lines, output, output + "-checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.option("lineSep", "\n").text(output).select(F.col("value").alias("line"))


def last_url_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the 'clicks' hash holds after the upsert: each user's URL of the
    last arriving click. ``evflow.sinks.keyvalue.upsert_hash`` writes it
    through a pluggable client."""
    return latest_per_key(page_clicks(spark, data_dir), "user_name", "url", "click_id")


LAST_URL_PER_USER_SQL = """
SELECT user_name, arg_max(url, click_id) AS url FROM page_clicks
WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY user_name
"""


def buffered_click_sink(spark: SparkSession, data_dir: str, output: str | None = None,
                        group_size: int = 10) -> DataFrame:
    """Stream the clicks through the buffered sink (groups of
    ``group_size`` per task) and read the target back."""
    output = output or scratch_path(spark, "buffered-sink")
    stream = table_stream(spark, data_dir, "page_clicks")
    q = buffered_sink_stream(stream, output, output + "-checkpoint", group_size,
                             available_now=True)
    q.awaitTermination()
    return read_groups(spark, output, SCHEMAS["page_clicks"])


CLICK_ROWS_SQL = "SELECT click_id, user_name, url, ts, ingest_ts FROM page_clicks"
