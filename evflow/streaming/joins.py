"""Stream-stream joins with watermarks (append mode).

Both inputs carry an event-time watermark; Spark keeps each side's rows in
state only until the other side's watermark makes a match impossible, so
state stays bounded by the join's time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_join_stream(pays: DataFrame, clicks: DataFrame, size_ms: int = 5_000,
                       delay: str = "30 minutes") -> DataFrame:
    """Pairs of a user's payment event and click in the same tumbling
    window (inputs: pays ``event_id, user_id, ts``; clicks ``click_id,
    user_name, ts``)."""
    p = (pays.where(F.col("ts").isNotNull())
         .select("event_id", "user_id", F.col("ts").alias("pay_ts"),
                 F.timestamp_millis("ts").alias("pay_time"),
                 (F.col("ts") - F.pmod("ts", F.lit(size_ms))).alias("p_ws"))
         .withWatermark("pay_time", delay))
    c = (clicks.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
         .select("click_id", "user_name", F.col("ts").alias("click_ts"),
                 F.timestamp_millis("ts").alias("click_time"),
                 (F.col("ts") - F.pmod("ts", F.lit(size_ms))).alias("c_ws"))
         .withWatermark("click_time", delay))
    # The time-range condition lets Spark evict each side's state once the
    # other side's watermark has passed the window.
    cond = ((p["user_id"] == c["user_name"]) & (p["p_ws"] == c["c_ws"])
            & (c["click_time"] >= p["pay_time"] - F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
            & (c["click_time"] <= p["pay_time"] + F.expr(f"INTERVAL {size_ms} MILLISECONDS")))
    return p.join(c, cond).select("user_id", F.timestamp_millis("p_ws").alias("window_start"),
                                  "event_id", "pay_ts", "click_id", "click_ts")


def interval_join_stream(creates: DataFrame, clicks: DataFrame, lower_ms: int = -5_000,
                         upper_ms: int = 10_000, delay: str = "30 minutes") -> DataFrame:
    """Each order creation with the same user's clicks from ``lower_ms`` to
    ``upper_ms`` around it, both bounds inclusive."""
    o = (creates.where(F.col("ts").isNotNull())
         .select("event_id", "order_id", "user_id", F.col("ts").alias("order_ts"),
                 F.timestamp_millis("ts").alias("order_time"))
         .withWatermark("order_time", delay))
    c = (clicks.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
         .select("click_id", "user_name", "url", F.col("ts").alias("click_ts"),
                 F.timestamp_millis("ts").alias("click_time"))
         .withWatermark("click_time", delay))
    cond = ((o["user_id"] == c["user_name"])
            & (c["click_time"] >= o["order_time"] + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
            & (c["click_time"] <= o["order_time"] + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")))
    return o.join(c, cond).select("event_id", "order_id", "user_id", "order_ts", "click_id",
                                  "url", "click_ts")


def union_streams(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of two streams of one type; the combined watermark follows
    the slower input (Spark's default ``min`` policy)."""
    a.sparkSession.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    return a.unionByName(b)


def window_cogroup_stream(pays: DataFrame, clicks: DataFrame, size: str = "5 seconds",
                          delay: str = "30 minutes") -> DataFrame:
    """Per user and tumbling window, the sorted payment and click times
    (either list may be empty), emitted once the window closes."""
    p = pays.where(F.col("ts").isNotNull()).select("user_id", "ts", F.lit("p").alias("side"))
    c = (clicks.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
         .select(F.col("user_name").alias("user_id"), "ts", F.lit("c").alias("side")))
    both = (p.unionByName(c).withColumn("event_time", F.timestamp_millis("ts"))
            .withWatermark("event_time", delay))
    g = both.groupBy("user_id", F.window("event_time", size).alias("w")).agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "p", F.col("ts"))))
        .alias("pay_ts_list"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "c", F.col("ts"))))
        .alias("click_ts_list"))
    return g.select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "pay_ts_list", "click_ts_list")
