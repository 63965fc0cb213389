"""Window counts over a stream that keep late clicks.

Spark's own watermark drops the rows behind it. Here the largest event time
seen so far is carried from one micro-batch to the next instead, so every click
is classed by the rules of the batch job ``late_tolerant_url_count``: it counts
towards its window, also after the window has fired, or it goes to the side
output if the allowed lateness has passed. No click is lost.

A micro-batch writes three folders named by its id: the changes of window
counts, the too-late clicks, and the largest event time. A batch that runs again
after a stop replaces its own folders, so each click has its effect once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.plans.lateness import DELAY_MS, LATENESS_MS, WINDOW_MS, with_max_before, with_status


def late_tolerant_stream(clicks: DataFrame, output: str, checkpoint: str, delay_ms: int = DELAY_MS,
                         lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS,
                         available_now: bool = False):
    """Start counting clicks per URL and tumbling window into ``output``.

    Batches must arrive in the order of ``click_id``. Clicks without a time or
    URL belong to no window and are left out.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = None
        if batch_id:
            newest = spark.read.schema("newest long").parquet(f"{output}/newest/batch={batch_id - 1}").first()[0]
        batch = batch.select("click_id", "user_name", "url", "ts").persist()
        try:
            (batch.agg(F.greatest(F.max("ts"), F.lit(newest).cast("long")).alias("newest"))
             .write.mode("overwrite").parquet(f"{output}/newest/batch={batch_id}"))
            seen = with_max_before(batch).withColumn("m", F.greatest("m", F.lit(newest).cast("long")))
            rows = with_status(seen, delay_ms, lateness_ms, window_ms)
            bounds = [F.timestamp_millis("ws_ms").alias("window_start"),
                      F.timestamp_millis(F.col("ws_ms") + window_ms).alias("window_end")]
            (rows.where("status <> 'too_late'").groupBy("url", "ws_ms")
             .agg(F.count("*").alias("cnt"), F.count_if(F.col("status") == "late").alias("late_rows"))
             .select("url", *bounds, "cnt", "late_rows")
             .write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}"))
            (rows.where("status = 'too_late'").select("click_id", "user_name", "url", "ts", *bounds)
             .write.mode("overwrite").parquet(f"{output}/too_late/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = clicks.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current count of every window, with all late clicks so far."""
    return (spark.read.parquet(f"{output}/changes").groupBy("url", "window_start", "window_end")
            .agg(F.sum("cnt").alias("cnt"), F.sum("late_rows").alias("late_rows")))


def too_late(spark: SparkSession, output: str) -> DataFrame:
    """Side output: clicks that came after their window's allowed lateness."""
    return spark.read.parquet(f"{output}/too_late").drop("batch")
