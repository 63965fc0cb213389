"""History of every order's status, kept from the stream of order events.

The stream keeps the events of each order as an updating aggregate. An order
with a new event, however late, gets its whole history anew, and only parts of
the table with such an order are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.session import scratch_path
from evflow.streaming.jobs import upsert_parts
from evflow.streaming.settled import arrival_files, run_with_a_stop
from evflow.streaming.sources import folder_stream

STATUSES = ("create", "modify", "pay", "cancel")


def is_status_event() -> Column:
    return F.col("ts").isNotNull() & F.coalesce(F.col("event_type").isin(*STATUSES), F.lit(False))


def status_periods(events: DataFrame) -> DataFrame:
    """One row per order with the array ``periods`` of its statuses, by event time.

    Events may come in any order and more than once. Of events at the same time
    the one with the largest id counts, and a repeated status extends its period.
    An order's events are a few, so they are held together.
    """
    history = events.where(is_status_event()).groupBy("order_id").agg(F.collect_set(F.struct("ts", "event_id", "event_type", "user_id")).alias("events"))
    history = history.withColumn("events", F.array_sort("events"))
    next_to = lambda i, by: F.get("events", i + by)
    last_of_time = F.filter("events", lambda e, i: ~e.ts.eqNullSafe(next_to(i, 1).ts))
    history = history.withColumn("events", last_of_time)
    history = history.withColumn("events", F.filter("events", lambda e, i: ~e.event_type.eqNullSafe(F.when(i > 0, next_to(i, -1).event_type))))
    period = lambda e, i: F.struct(e.event_type.alias("status"), F.timestamp_millis(e.ts).alias("valid_from"),
                                   F.timestamp_millis(next_to(i, 1).ts).alias("valid_to"), e.event_id.alias("event_id"), e.user_id.alias("user_id"))
    return history.select("order_id", F.transform("events", period).alias("periods"))


def order_history_stream(events: DataFrame, table: str, checkpoint: str, parts: int = 64, available_now: bool = False):
    """Start keeping the table of histories equal to the events seen so far."""
    return upsert_parts(status_periods(events), "order_id", table, checkpoint, parts, available_now)


def quarantine_stream(events: DataFrame, output: str, checkpoint: str, available_now: bool = False):
    """Start writing events without a time or a known status to a folder."""
    writer = events.where(~is_status_event()).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def order_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per order and period from the table of histories."""
    return spark.read.parquet(table).select("order_id", F.inline("periods"))


def statuses_at(history: DataFrame, at: Column) -> DataFrame:
    """The status that each order had at a time."""
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def order_status_history(spark: SparkSession, data_dir: str, files: int = 3, parts: int = 8) -> DataFrame:
    """Every period in which an order had one status, from a stream of order events
    that is stopped and resumed; late events correct what was written before."""
    path, at_once = arrival_files(spark, data_dir, "order_events", "event_id", files)
    output = scratch_path(spark, "order-history")
    events = folder_stream(spark, path, "order_events", max_files_per_trigger=at_once)
    run_with_a_stop(lambda to_the_end: order_history_stream(events, f"{output}/table", f"{output}/checkpoint", parts, to_the_end))
    quarantine_stream(events, f"{output}/quarantine", f"{output}/quarantine-checkpoint", available_now=True).awaitTermination()
    return order_history(spark, f"{output}/table")


ORDER_STATUS_HISTORY_SQL = """
WITH e AS (SELECT order_id, ts, max(event_id) AS event_id FROM order_events
           WHERE ts IS NOT NULL AND event_type IN ('create', 'modify', 'pay', 'cancel') GROUP BY ALL),
r AS (SELECT DISTINCT e.*, o.event_type, o.user_id FROM e JOIN order_events o USING (event_id)),
s AS (SELECT *, lag(event_type) OVER (PARTITION BY order_id ORDER BY ts) AS before FROM r)
SELECT order_id, event_type AS status, epoch_ms(ts) AS valid_from, epoch_ms(lead(ts) OVER (PARTITION BY order_id ORDER BY ts)) AS valid_to, event_id, user_id
FROM s WHERE before IS DISTINCT FROM event_type
"""
