"""Streaming forms of the clickstream jobs.

Each function takes a streaming DataFrame of clicks (see
``evflow.streaming.sources``) and returns a streaming DataFrame or a
started query. Window results are final once the watermark passes the
window end (append mode); counts without windows are upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evflow.sinks.tables import replace_parts
from evflow.streaming.aggregates import window_top_n, window_url_counts
from evflow.streaming.sources import with_event_time


def url_view_count_stream(clicks: DataFrame, delay: str, size: str = "10 seconds") -> DataFrame:
    """Views per URL per tumbling window, one final row per (url, window).

    Clicks that arrive more than ``delay`` behind the newest one are not
    counted, so it has no default: choose it from the measured lateness."""
    return window_url_counts(with_event_time(clicks, delay=delay), size)


def sliding_top_urls_stream(clicks: DataFrame, delay: str, size: str = "10 seconds",
                            slide: str = "5 seconds", n: int = 2) -> DataFrame:
    """Top ``n`` URLs per sliding window, emitted once per window after it
    closes (a window count chained into a per-window ranking). ``delay`` as
    in ``url_view_count_stream``."""
    counts = window_url_counts(with_event_time(clicks, delay=delay), size, slide, flatten=False)
    return window_top_n(counts, n).select("window_start", "window_end", "rank", "url", "cnt")


def user_click_count_stream(clicks: DataFrame) -> DataFrame:
    """Per-user counts of clicks with a URL and of all clicks, as an
    updating aggregate (use update or complete output mode)."""
    return clicks.groupBy("user_name").agg(F.count("url").alias("cnt_url"),
                                           F.count(F.lit(1)).alias("cnt_all"))


def upsert_counts_to_table(counts: DataFrame, table: str, checkpoint: str,
                           available_now: bool = False):
    """Keep ``table`` equal to the current counts: every trigger writes the
    complete result over the table (idempotent on replay, so a restarted
    query leaves the right final state)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").saveAsTable(table)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upsert_parts(changes: DataFrame, key: str, path: str, checkpoint: str, parts: int = 64, available_now: bool = False):
    """Keep the Parquet table at ``path`` equal to an updating aggregate.

    Each trigger brings only the rows that changed. The table has a folder for
    each of ``parts`` hash values of ``key``, and only folders with a changed row
    are written anew. Rows hold full values, so a replayed batch changes nothing.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("part", part).persist()
        try:
            touched = [r.part for r in batch.select("part").distinct().collect()]
            if not touched:
                return
            batch.limit(0).write.mode("append").partitionBy("part").parquet(path)
            same_key = lambda old: old[key].eqNullSafe(batch[key]) & (old["part"] == batch["part"])
            old = spark.read.schema(batch.schema).parquet(path).where(F.col("part").isin(touched))
            replace_parts(old.join(batch, same_key(old), "left_anti").unionByName(batch), path, "part")
        finally:
            batch.unpersist()

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Running count per word over a stream of lines (update mode)."""
    from evflow.functions.strings import split_on_space
    words = lines.select(F.explode(split_on_space("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def full_history_join_stream(logins: DataFrame, creates: DataFrame) -> DataFrame:
    """Every successful login with every order creation of the same user,
    in either arrival order: a stream-stream inner join without a
    watermark, so both sides' history stays in state."""
    lg = logins.where(F.col("event_type") == "success").select(
        "user_id", "attempt_id", F.col("ts").alias("login_ts"))
    cr = creates.where(F.col("event_type") == "create").select(
        F.col("user_id").alias("o_user"), "event_id", F.col("ts").alias("order_ts"))
    return lg.join(cr, lg["user_id"] == cr["o_user"]).select(
        "user_id", "attempt_id", "login_ts", "event_id", "order_ts")


def global_top_users_stream(clicks: DataFrame, table: str, checkpoint: str, n: int = 2,
                            available_now: bool = False):
    """Keep ``table`` equal to the current top ``n`` users by non-null URL
    views: counts update in complete mode and each trigger ranks them."""
    from evflow.operators.ranking import global_top_n
    counts = (clicks.where(F.col("user_name").isNotNull())
              .groupBy("user_name").agg(F.count("url").alias("cnt")))

    def write(batch: DataFrame, batch_id: int) -> None:
        top = global_top_n(batch, [F.desc("cnt"), F.asc("user_name")], n, "row_num")
        top.write.mode("overwrite").saveAsTable(table)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
