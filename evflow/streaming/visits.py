"""Visits of users, followed live from the streams of clicks and orders.

Time is when a record arrived. A visit that is still going on is kept as one
row with its counts, and is reported and forgotten as soon as no click can
belong to it any more, whether or not the user ever comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evflow.operators.ordered import time_bucket
from evflow.session import scratch_path
from evflow.streaming.settled import arrival_files, first_times, run_with_a_stop, settle_stream, settled_results
from evflow.streaming.sources import folder_stream

IDLE_US = 120_000_000
STRETCH_US = 600_000_000
VISIT, ORDER = 0, 1


def visit_rows(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Clicks and order creations in one shape: a click is a visit of its own.
    ``exit_url`` is for visits of several clicks."""

    def rows(table, kind, user, record, url):
        at = F.unix_micros("ingest_ts")
        return table.select(F.lit(kind).alias("kind"), F.col(user).alias("user_name"), F.col(record).alias("id"), at.alias("start"), at.alias("end"),
                            F.lit(1 - kind).cast("long").alias("clicks"), F.lit(kind).cast("long").alias("orders"),
                            url.alias("entry_url"), F.lit(None).cast("string").alias("exit_url"), "file_path")

    return (rows(clicks.where("user_name is not null"), VISIT, "user_name", "click_id", F.col("url"))
            .unionByName(rows(orders.where("event_type = 'create'"), ORDER, "user_id", "event_id", F.lit(None).cast("string"))))


def _join_near(rows: DataFrame, keys: list[str], idle_us: int, may_wait: Column) -> DataFrame:
    """Join what is near within ``keys``, and count copies once. An order without a
    visit before it stays where ``may_wait`` holds."""
    in_order = Window.partitionBy(*keys).orderBy("start", "kind", "id")
    is_visit, this = F.col("kind") == VISIT, F.struct("start", "kind", "id")
    rows = rows.withColumns({"before": F.max(F.when(is_visit, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                             "copy": F.coalesce(F.lag(this).over(in_order) == this, F.lit(False))})
    near = F.coalesce(F.col("start") - F.col("before") <= idle_us, F.lit(False))
    rows = rows.withColumn("near", near).where(~F.col("copy") & (is_visit | F.col("near") | (F.col("before").isNull() & may_wait)))
    first = F.max(F.when(is_visit & ~F.col("near"), F.col("start"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    waits = ~is_visit & ~F.col("near")
    rows = rows.withColumns({"first": F.when(waits, F.col("start")).otherwise(first), "of": F.when(waits, ORDER).otherwise(VISIT)})
    of_visits = lambda *c: F.when(is_visit, F.struct(*c))
    last_url = F.when(F.col("clicks") == 1, F.col("entry_url")).otherwise(F.col("exit_url"))
    return rows.groupBy(*keys, F.col("of").alias("kind"), F.col("first").alias("start")).agg(
        F.lit(None).cast("long").alias("id"), F.max(F.when(is_visit, F.col("end"))).alias("end"),
        F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"),
        F.min_by("entry_url", of_visits("start", "id")).alias("entry_url"), F.max_by(last_url, of_visits("end", "id")).alias("exit_url"))


def merge_visits(rows: DataFrame, idle_us: int = IDLE_US) -> DataFrame:
    """Join the visits of a user that are at most ``idle_us`` apart, and count the
    orders from the first click to ``idle_us`` after the last. Other orders go.

    Records are joined within stretches of time first, so that a busy user is shared
    among tasks. What is left of a user grows with time, not with the clicks."""
    rows = rows.withColumn("stretch", time_bucket("end", STRETCH_US))
    parts = _join_near(rows, ["user_name", "stretch"], idle_us, F.pmod("start", F.lit(STRETCH_US)) < idle_us)
    return _join_near(parts.drop("stretch"), ["user_name"], idle_us, F.lit(False))


def visits_stream(clicks: DataFrame, orders: DataFrame, times: DataFrame, output: str, checkpoint: str, idle_us: int = IDLE_US, available_now: bool = False):
    """Start reporting visits from streams of files, whose earliest arrival times
    (microseconds) are in ``times``. A record given twice counts once."""

    def step(rows: DataFrame, before: int | None, bound: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
        settled = F.lit(True) if bound is None else F.col("start") < bound
        visits = merge_visits(rows.where(settled), idle_us).persist()
        over = F.lit(True) if bound is None else F.col("end") + idle_us < bound
        report = visits.where(over).select("user_name", F.timestamp_micros("start").alias("visit_start"), F.timestamp_micros("end").alias("visit_end"),
                                           "clicks", "entry_url", "exit_url", "orders")
        return report, rows.where(~settled).unionByName(visits.where(~over).select(rows.columns)), visits

    return settle_stream(visit_rows(clicks, orders), times, lambda batch: batch, step, output, checkpoint, available_now)


def user_visit_report(spark: SparkSession, data_dir: str, files: int = 3) -> DataFrame:
    """Every visit with its clicks, entry page, exit page and orders, closed
    after two idle minutes, from two streams that are stopped and resumed."""
    output, streams, times = scratch_path(spark, "visits"), [], []
    for name, record in (("page_clicks", "click_id"), ("order_events", "event_id")):
        path, at_once = arrival_files(spark, data_dir, name, record, files)
        streams.append(folder_stream(spark, path, name, max_files_per_trigger=at_once).select("*", "_metadata.file_path"))
        times.append(first_times(spark, path, F.unix_micros(F.col("ingest_ts").cast("timestamp"))))
    run_with_a_stop(lambda to_the_end: visits_stream(*streams, times[0].unionByName(times[1]), output, f"{output}-checkpoint", available_now=to_the_end))
    return settled_results(spark, output)


USER_VISIT_REPORT_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, url, epoch_us(ingest_ts) AS t FROM page_clicks WHERE user_name IS NOT NULL),
n AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 120000000 THEN 0 ELSE 1 END AS fresh FROM c WINDOW w AS (PARTITION BY user_name ORDER BY t, click_id)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_name ORDER BY t, click_id ROWS UNBOUNDED PRECEDING) AS visit FROM n),
v AS (SELECT user_name, min(t) AS a, max(t) AS b, count(*) AS clicks, min(struct_pack(t := t, i := click_id, u := url)).u AS entry_url,
             max(struct_pack(t := t, i := click_id, u := url)).u AS exit_url FROM s GROUP BY user_name, visit),
o AS (SELECT DISTINCT event_id, user_id, epoch_us(ingest_ts) AS t FROM order_events WHERE event_type = 'create')
SELECT user_name, make_timestamp(a) AS visit_start, make_timestamp(b) AS visit_end, clicks, entry_url, exit_url,
       (SELECT count(*) FROM o WHERE o.user_id = v.user_name AND o.t BETWEEN a AND b + 120000000) AS orders
FROM v
"""
