"""Watermarked streaming window aggregates and rankings.

Append mode emits each window once, after the watermark passes its end; the
watermark delay decides how late a row may be and still count (rows behind
it are dropped by Spark, which a batch run over the same input never does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_url_counts(events: DataFrame, size: str = "10 seconds",
                      slide: str | None = None, key: str = "url",
                      time_col: str = "event_time", flatten: bool = True) -> DataFrame:
    """Rows per key and event-time window (needs a watermark on ``time_col``).

    With ``flatten`` the window becomes ``window_start``/``window_end``;
    otherwise the ``window`` struct is kept (it carries the watermark, so a
    chained aggregation can group by it).
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    counts = events.where(F.col(key).isNotNull()).groupBy(w.alias("window"), key).agg(
        F.count(F.lit(1)).alias("cnt"))
    if not flatten:
        return counts
    return counts.select(key, "cnt", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"))


def window_top_n(counts: DataFrame, n: int, key: str = "url") -> DataFrame:
    """Top ``n`` keys per window from an unflattened streaming window count
    (a second aggregation chained on the ``window`` column; ties by key)."""
    ranked = counts.groupBy("window").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"),
                                                     F.col(key).alias("k")))), 1, n)
        .alias("top"))
    return ranked.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"),
                         F.posexplode("top").alias("pos", "e")).select(
        "window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.k").alias(key), (-F.col("e.neg")).alias("cnt"))


def run_to_completion(df: DataFrame, checkpoint: str, sink_format: str = "memory",
                      query_name: str | None = None, output_mode: str = "append",
                      path: str | None = None):
    """Run a streaming query over everything available now and wait."""
    writer = (df.writeStream.format(sink_format).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    if path:
        writer = writer.option("path", path)
    q = writer.start()
    q.awaitTermination()
    return q
