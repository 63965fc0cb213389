"""Row-at-a-time clickstream jobs: projections, filters, flat maps,
routing, explicit partitioning, scalar functions and SQL views.

All of them are narrow transformations (no shuffle) except the explicit
repartitioning jobs, so they stream through whole-stage code generation.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.strings import (char_length, format_event, java_string_hash,
                                      split_on_question_mark)
from evflow.functions.time import floor_to, truncate_to_second
from evflow.operators.rows import (TaskLifecycle, flat_map_values, map_with_lifecycle,
                                   place_by_id, replicate, route, spread_evenly)
from evflow.session import scratch_path
from evflow.sources.tables import click_feed, page_clicks
from evflow.streaming.aggregates import run_to_completion
from evflow.streaming.sources import table_stream

USER_A = "guest"
USER_B = "lumvo0"


def project_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user name of every click (one-to-one map)."""
    return page_clicks(spark, data_dir).select("user_name")


PROJECT_USER_SQL = "SELECT user_name FROM page_clicks"


def filter_user(spark: SparkSession, data_dir: str, user: str = USER_A) -> DataFrame:
    """Every click of one user, compared exactly (pushed down to the scan)."""
    return page_clicks(spark, data_dir).where(F.col("user_name") == user)


FILTER_USER_SQL = """
SELECT click_id, user_name, url, ts, ingest_ts FROM page_clicks WHERE user_name = 'guest'
"""


def select_where(spark: SparkSession, data_dir: str, user: str = USER_A) -> DataFrame:
    """One user's clicks as (user_name, url), written with table calls."""
    return (page_clicks(spark, data_dir).where(F.col("user_name") == user)
            .select("user_name", "url"))


def select_where_sql(spark: SparkSession, data_dir: str, user: str = USER_A) -> DataFrame:
    """The same relational filter and projection written in SQL."""
    view = f"clicks_{uuid.uuid4().hex[:8]}"
    page_clicks(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT user_name, url FROM {view} WHERE user_name = :u",
                     args={"u": user})


SELECT_WHERE_SQL = "SELECT user_name, url FROM page_clicks WHERE user_name = 'guest'"


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's user, URL and time as three string rows (pos 0, 1, 2)."""
    clicks = page_clicks(spark, data_dir)
    values = F.array(F.col("user_name"), F.col("url"), F.col("ts").cast("string"))
    return flat_map_values(clicks, ["click_id"], values)


FLATTEN_FIELDS_SQL = """
SELECT click_id, 0 AS pos, user_name AS value FROM page_clicks
UNION ALL SELECT click_id, 1, url FROM page_clicks
UNION ALL SELECT click_id, 2, CAST(ts AS VARCHAR) FROM page_clicks
"""


def conditional_flat_map(spark: SparkSession, data_dir: str, a: str = USER_A,
                         b: str = USER_B) -> DataFrame:
    """URL only for user ``a``, all three fields for user ``b``, nothing for
    anyone else."""
    clicks = page_clicks(spark, data_dir)
    values = (F.when(F.col("user_name") == a, F.array(F.col("url")))
              .when(F.col("user_name") == b,
                    F.array(F.col("user_name"), F.col("url"), F.col("ts").cast("string"))))
    return flat_map_values(clicks.where(F.col("user_name").isin(a, b)), ["click_id"], values)


CONDITIONAL_FLAT_MAP_SQL = """
SELECT click_id, 0 AS pos, url AS value FROM page_clicks WHERE user_name = 'guest'
UNION ALL SELECT click_id, 0, user_name FROM page_clicks WHERE user_name = 'lumvo0'
UNION ALL SELECT click_id, 1, url FROM page_clicks WHERE user_name = 'lumvo0'
UNION ALL SELECT click_id, 2, CAST(ts AS VARCHAR) FROM page_clicks WHERE user_name = 'lumvo0'
"""


def process_rows(spark: SparkSession, data_dir: str, a: str = USER_A,
                 b: str = USER_B) -> DataFrame:
    """General per-row process function: ``user + 'clicks' + url`` for user
    ``a``, the user name twice for user ``b``, then the event text of every
    click; ``pos`` numbers a row's outputs from 0."""
    clicks = page_clicks(spark, data_dir)
    user, url = F.col("user_name"), F.col("url")
    extra = (F.when(user == a, F.array(F.concat(user, F.lit("clicks"),
                                                 F.coalesce(url, F.lit("null")))))
             .when(user == b, F.array(user, user))
             .otherwise(F.array().cast("array<string>")))
    values = F.concat(extra, F.array(format_event("user_name", "url", "ts")))
    return flat_map_values(clicks, ["click_id"], values)


def split_stream_routing(spark: SparkSession, data_dir: str, a: str = USER_A,
                         b: str = USER_B) -> DataFrame:
    """Exclusive routing: 'a' and 'b' side outputs for two users, 'main' for
    everyone else (null users included). ``evflow.operators.rows.split_routes``
    turns the tagged rows into one DataFrame per route."""
    clicks = page_clicks(spark, data_dir).select("click_id", "user_name", "url", "ts")
    return route(clicks, [("a", F.col("user_name") == a), ("b", F.col("user_name") == b)])


SPLIT_STREAM_ROUTING_SQL = """
SELECT click_id, user_name, url, ts,
       CASE WHEN user_name = 'guest' THEN 'a' WHEN user_name = 'lumvo0' THEN 'b' ELSE 'main' END AS route
FROM page_clicks
"""


def repartition_even(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """All clicks, unchanged, spread round-robin over ``n`` partitions."""
    return spread_evenly(page_clicks(spark, data_dir), n, packed=True)


REPARTITION_EVEN_SQL = "SELECT click_id, user_name, url, ts, ingest_ts FROM page_clicks"


def repartition_custom(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each click placed in partition ``click_id mod 2`` of ``n``."""
    clicks = page_clicks(spark, data_dir).select(
        "click_id", F.pmod(F.col("click_id"), F.lit(2)).cast("int").alias("partition_id"))
    return place_by_id(clicks, n, F.col("partition_id"))


REPARTITION_CUSTOM_SQL = """
SELECT click_id, CAST(((click_id % 2) + 2) % 2 AS INTEGER) AS partition_id FROM page_clicks
"""


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every click copied to each of ``n`` partitions (copy k in partition k)."""
    clicks = page_clicks(spark, data_dir).select("click_id")
    return replicate(clicks, n).withColumn("copy_no", F.col("copy_no").cast("int"))


REPLICATE_ROWS_SQL = """
SELECT click_id, CAST(r.i AS INTEGER) AS copy_no FROM page_clicks, range(4) AS r(i)
"""


class _UrlLengthTask(TaskLifecycle):
    """Per-task setup and teardown around the URL-length map; they only
    track how many rows the task saw and change no rows."""

    def open(self, partition_id: int) -> None:
        self.partition_id = partition_id
        self.rows = 0

    def close(self) -> None:
        self.rows = -1


def _url_lengths(batch: pd.DataFrame) -> pd.DataFrame:
    lengths = batch["url"].str.len().astype("Int32")
    return pd.DataFrame({"click_id": batch["click_id"], "url_len": lengths})


def rich_map_url_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL length in code points via a map with per-task setup/teardown."""
    clicks = page_clicks(spark, data_dir).select("click_id", "url")
    return map_with_lifecycle(clicks, _UrlLengthTask, _url_lengths,
                              "click_id bigint, url_len int")


URL_LENGTH_SQL = "SELECT click_id, CAST(length(url) AS INTEGER) AS url_len FROM page_clicks"


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL length in Unicode code points (null for a null URL)."""
    return page_clicks(spark, data_dir).select("click_id", char_length("url").alias("url_len"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time as a timestamp, truncated to the second, and shifted back
    by a one-second interval."""
    clicks = page_clicks(spark, data_dir)
    second = truncate_to_second("ts")
    return clicks.select("click_id", F.timestamp_millis("ts").alias("event_time"),
                         second.alias("event_second"),
                         (second - F.expr("INTERVAL 1 SECOND")).alias("watermark_second"))


EPOCH_TO_TIMESTAMP_SQL = """
SELECT click_id, epoch_ms(ts) AS event_time, epoch_ms(ts - (((ts % 1000) + 1000) % 1000)) AS event_second,
       epoch_ms(ts - (((ts % 1000) + 1000) % 1000)) - INTERVAL 1 SECOND AS watermark_second
FROM page_clicks
"""


def time_bucket(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Event time rounded down to its bucket start (non-negative remainder)."""
    return page_clicks(spark, data_dir).select(
        "click_id", floor_to("ts", size_ms).alias("bucket_start"))


TIME_BUCKET_SQL = """
SELECT click_id, ts - (((ts % 10000) + 10000) % 10000) AS bucket_start FROM page_clicks
"""


def format_event_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click rendered as ``Event{user='U', url='R', timestamp=T}``."""
    return page_clicks(spark, data_dir).select(
        "click_id", format_event("user_name", "url", "ts").alias("text"))


def udf_string_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-bit 31-multiplier hash of each user name over UTF-16 units."""
    return page_clicks(spark, data_dir).select(
        "click_id", "user_name", java_string_hash("user_name").alias("name_hash"))


def udtf_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per '?'-separated piece of each URL, with its length (inner
    lateral join: clicks without a URL give nothing)."""
    clicks = page_clicks(spark, data_dir).where(F.col("url").isNotNull())
    pieces = clicks.select("click_id", "url",
                           F.posexplode(split_on_question_mark("url")).alias("pos", "word"))
    return pieces.select("click_id", "url", F.col("pos").cast("int").alias("pos"), "word",
                         char_length("word").alias("length"))


def with_second(clicks: DataFrame) -> DataFrame:
    """Clicks with the event-time attribute ``et`` (ts truncated to seconds)
    and a watermark one second behind it; rows without a time are left out.
    """
    table = clicks.where(F.col("ts").isNotNull()).select("user_name", "url", "ts", truncate_to_second("ts").alias("et"))
    return table.withWatermark("et", "1 second")


def event_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks as a table with an event-time attribute, see ``with_second``."""
    return with_second(page_clicks(spark, data_dir))


EVENT_TIME_TABLE_SQL = """
SELECT user_name, url, ts, epoch_ms(ts - (((ts % 1000) + 1000) % 1000)) AS et
FROM page_clicks WHERE ts IS NOT NULL
"""


def user_clicks_view(clicks: DataFrame, user: str = USER_A) -> DataFrame:
    """Expose clicks as a SQL view, filter them in a query registered as a second
    view, and select from that. A stream of clicks gives a stream."""
    spark, suffix = clicks.sparkSession, uuid.uuid4().hex[:8]
    clicks_view, user_view = f"clicks_{suffix}", f"user_clicks_{suffix}"
    clicks.createOrReplaceTempView(clicks_view)
    spark.sql(f"SELECT user_name, url FROM {clicks_view} WHERE user_name = :u", args={"u": user}).createOrReplaceTempView(user_view)
    return spark.sql(f"SELECT url, user_name FROM {user_view}")


def stream_table_view(spark: SparkSession, data_dir: str, user: str = USER_A) -> DataFrame:
    """One user's clicks through chained SQL views over the stream of clicks,
    appended to a table as they come. Returns the table after all that is there."""
    clicks = with_second(table_stream(spark, data_dir, "page_clicks"))
    output = scratch_path(spark, "user-clicks")
    view = user_clicks_view(clicks, user)
    run_to_completion(view, f"{output}-checkpoint", "parquet", path=output)
    return spark.read.schema(view.schema).parquet(output)


STREAM_TABLE_VIEW_SQL = """
SELECT url, user_name FROM page_clicks WHERE user_name = 'guest' AND ts IS NOT NULL
"""


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two differently typed streams mapped to one string type with a type
    label: the topic's INT partitions and the clicks' BIGINT times."""
    ints = click_feed(spark, data_dir).select(
        F.concat(F.lit("Integer: "), F.coalesce(F.col("kafka_partition").cast("string"),
                                                F.lit("null"))).alias("value"))
    longs = page_clicks(spark, data_dir).select(
        F.concat(F.lit("Long: "), F.coalesce(F.col("ts").cast("string"),
                                             F.lit("null"))).alias("value"))
    return ints.unionByName(longs)


CONNECT_CO_MAP_SQL = """
SELECT 'Integer: ' || CAST(kafka_partition AS VARCHAR) AS value FROM click_feed
UNION ALL SELECT 'Long: ' || coalesce(CAST(ts AS VARCHAR), 'null') FROM page_clicks
"""
