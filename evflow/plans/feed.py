"""Jobs over the raw click topic (``click_feed``): record identity by
(partition, offset), line parsing with quarantine, typed CSV tables, ETL
into event text, and union with the typed click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from evflow.functions.parse import parse_click_line
from evflow.functions.strings import format_event
from evflow.operators.windows import START, bounds, window_counts
from evflow.session import scratch_path
from evflow.sources.tables import click_feed, page_clicks
from evflow.sources.text import read_csv_table, write_csv_table
from evflow.sources.topic import distinct_records

CLICK_CSV_SCHEMA = "user_name string, url string, ts bigint"
USER_URL_SCHEMA = StructType([StructField("user_name", StringType()),
                              StructField("url", StringType())])


def parsed_lines(feed: DataFrame) -> DataFrame:
    """Feed rows with the parse result columns ``ok, user_name, url, ts``."""
    return feed.withColumn("_p", parse_click_line("value")).select("*", "_p.*").drop("_p")


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with ``ok`` and its parsed fields (null when not ok);
    redelivered lines are parsed again. ``strict_lines`` fails instead."""
    return parsed_lines(click_feed(spark, data_dir).select("feed_id", "value")) \
        .select("feed_id", "ok", "user_name", "url", "ts")


def strict_lines(parsed: DataFrame) -> DataFrame:
    """Fail the job on a bad line, whichever of its fields is read."""
    error = F.raise_error(F.concat(F.lit("unparsable click line: "), F.coalesce(F.col("value"), F.lit("null"))))
    fields = {name: F.when(F.col("ok"), F.col(name)).otherwise(error) for name in ("user_name", "url", "ts")}
    return parsed.withColumns(fields | {"ok": F.when(F.col("ok"), F.lit(True)).otherwise(error)})


def csv_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines as a typed, headerless (user_name, url, ts) table with
    trimmed fields; invalid lines give no row."""
    parsed = parsed_lines(click_feed(spark, data_dir).select("value"))
    return parsed.where("ok").select("user_name", "url", "ts")


def click_csv_table_etl(spark: SparkSession, data_dir: str, user: str = "guest",
                        output: str | None = None) -> DataFrame:
    """Keep one user's valid lines as (user_name, url), insert them into a
    headerless CSV table folder, and return the table as read back."""
    rows = csv_table_scan(spark, data_dir).where(F.col("user_name") == user) \
        .select("user_name", "url")
    output = output or scratch_path(spark, "click-csv")
    write_csv_table(rows, output)
    return read_csv_table(spark, output, USER_URL_SCHEMA, trim=False)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records, once per (partition, offset), values unchanged."""
    return distinct_records(click_feed(spark, data_dir)) \
        .select("kafka_partition", "kafka_offset", "value")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topic records with their parse result."""
    return parsed_lines(distinct_records(click_feed(spark, data_dir)))


def topic_click_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records rendered as event text, keyed by partition and offset
    (what is written to the events topic); see ``topic_quarantine``."""
    recs = topic_records(spark, data_dir).where("ok")
    return recs.select("kafka_partition", "kafka_offset",
                       format_event("user_name", "url", "ts").alias("value"))


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records with partition, offset and raw value."""
    return topic_records(spark, data_dir).where(~F.col("ok")) \
        .select("kafka_partition", "kafka_offset", "value")


def feed_url_view_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Views per URL in tumbling windows from the topic, without
    redeliveries and without unparsable records."""
    recs = topic_records(spark, data_dir).where("ok").select("url", "ts")
    counts = window_counts(recs, ["url"], "ts", size_ms)
    return counts.select("url", *bounds(START, size_ms), "cnt")


def union_click_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the typed clicks and the valid raw lines (redeliveries
    kept), tagged with their origin."""
    typed = page_clicks(spark, data_dir).select("user_name", "url", "ts",
                                                F.lit("page_clicks").alias("origin"))
    raw = csv_table_scan(spark, data_dir).withColumn("origin", F.lit("click_feed"))
    return typed.unionByName(raw)


PARSE_SQL = """
WITH s AS (SELECT *, string_split(value, ',') AS p FROM click_feed),
t AS (SELECT *, regexp_replace(p[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f1,
             regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f2,
             regexp_replace(p[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
      FROM s),
v AS (SELECT *, coalesce(value IS NOT NULL AND value != '' AND len(p) = 3
                         AND regexp_full_match(f3, '-?[0-9]+')
                         AND try_cast(f3 AS BIGINT) IS NOT NULL, false) AS ok FROM t)
"""

PARSE_CLICK_LINES_SQL = PARSE_SQL + """
SELECT feed_id, ok, CASE WHEN ok THEN f1 END AS user_name, CASE WHEN ok THEN f2 END AS url,
       CASE WHEN ok THEN CAST(f3 AS BIGINT) END AS ts FROM v
"""

CSV_TABLE_SCAN_SQL = PARSE_SQL + """
SELECT f1 AS user_name, f2 AS url, CAST(f3 AS BIGINT) AS ts FROM v WHERE ok
"""

CLICK_CSV_TABLE_ETL_SQL = PARSE_SQL + """
SELECT f1 AS user_name, f2 AS url FROM v WHERE ok AND f1 = 'guest'
"""

TOPIC_SOURCE_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, value FROM click_feed
"""

FEED_URL_VIEW_COUNT_SQL = PARSE_SQL + """,
d AS (SELECT DISTINCT kafka_partition, kafka_offset, f2 AS url, CAST(f3 AS BIGINT) AS ts
      FROM v WHERE ok)
SELECT url, epoch_ms(ts - (((ts % 10000) + 10000) % 10000)) AS window_start,
       epoch_ms(ts - (((ts % 10000) + 10000) % 10000) + 10000) AS window_end, count(*) AS cnt
FROM d GROUP BY url, ts - (((ts % 10000) + 10000) % 10000)
"""

UNION_CLICK_STREAMS_SQL = PARSE_SQL + """
SELECT user_name, url, ts, 'page_clicks' AS origin FROM page_clicks
UNION ALL SELECT f1, f2, CAST(f3 AS BIGINT), 'click_feed' FROM v WHERE ok
"""
