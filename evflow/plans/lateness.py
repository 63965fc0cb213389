"""Watermarks and late data on ``page_clicks``.

A bounded-out-of-orderness watermark trails the largest event time seen so
far by a delay. In arrival order (ascending ``click_id``) every row's
position relative to the watermark is a global prefix maximum of ``ts``,
computed per id bucket with a carry from the small table of bucket maxima
(no single-task window over all events).

Row classes for a tumbling window ``[s, e)`` with delay ``d`` and allowed
lateness ``L``, where ``m`` is the largest ts among earlier arrivals:
``too_late`` if ``m - d >= e + L``, ``late`` if ``m - d >= e``, otherwise
``on_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.time import floor_to
from evflow.operators.ordered import id_bucket, prefix_fold, row_number_by_key
from evflow.sources.tables import page_clicks

DELAY_MS = 2_000
LATENESS_MS = 60_000
WINDOW_MS = 10_000


def with_max_before(clicks: DataFrame, name: str = "m") -> DataFrame:
    """Add the largest ``ts`` among earlier arrivals (null for the first).

    Rows without a time are left out (they neither move nor receive a
    watermark).
    """
    timed = clicks.where(F.col("ts").isNotNull())
    return prefix_fold(timed, [], ["click_id"], id_bucket("click_id"),
                       {name: ("max", F.col("ts"))}, inclusive=False)


def watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Watermark before and after each arrival (``max - delay - 1``) and
    whether the row is already behind the watermark it arrived under."""
    clicks = page_clicks(spark, data_dir).select("click_id", "ts")
    out = with_max_before(clicks)
    m_after = F.greatest(F.col("m"), F.col("ts"))
    wm_before = F.col("m") - delay_ms - 1
    return out.select("click_id", "ts", wm_before.alias("wm_before"),
                      (m_after - delay_ms - 1).alias("wm_after"),
                      F.coalesce(F.col("ts") <= wm_before, F.lit(False)).alias("behind"))


WATERMARK_TRACE_SQL = """
WITH c AS (SELECT click_id, ts, max(ts) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND 1 PRECEDING) AS m
           FROM page_clicks WHERE ts IS NOT NULL)
SELECT click_id, ts, m - 2001 AS wm_before, greatest(coalesce(m, ts), ts) - 2001 AS wm_after,
       coalesce(ts <= m - 2001, false) AS behind FROM c
"""


def classify_lateness(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS,
                      lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Clicks with a time and URL, tagged ``on_time``, ``late`` or
    ``too_late`` for their tumbling window."""
    clicks = page_clicks(spark, data_dir).select("click_id", "user_name", "url", "ts")
    return with_status(with_max_before(clicks), delay_ms, lateness_ms, window_ms)


def with_status(clicks: DataFrame, delay_ms: int, lateness_ms: int, window_ms: int) -> DataFrame:
    """Add ``ws_ms`` (window start) and ``status`` to clicks that know the
    largest earlier time ``m``; clicks without a URL are left out."""
    out = clicks.where(F.col("url").isNotNull())
    start = floor_to("ts", window_ms)
    end = start + window_ms
    behind = F.col("m") - delay_ms
    status = (F.when(behind >= end + lateness_ms, F.lit("too_late"))
              .when(behind >= end, F.lit("late")).otherwise(F.lit("on_time")))
    return out.withColumn("ws_ms", start).withColumn("status", status)


def late_tolerant_url_count(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Final per-URL window counts after late updates; too-late rows are not
    counted. ``late_rows`` counts the accepted late rows."""
    rows = classify_lateness(spark, data_dir, **kw).where(F.col("status") != "too_late")
    window_ms = kw.get("window_ms", WINDOW_MS)
    agg = rows.groupBy("url", "ws_ms").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late_rows"))
    return agg.select("url", F.timestamp_millis("ws_ms").alias("window_start"),
                      F.timestamp_millis(F.col("ws_ms") + window_ms).alias("window_end"),
                      "cnt", "late_rows")


_CLASSIFIED_SQL = """
WITH c AS (SELECT click_id, user_name, url, ts,
                  max(ts) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM page_clicks WHERE ts IS NOT NULL),
k AS (SELECT *, ts - (((ts % 10000) + 10000) % 10000) AS ws FROM c WHERE url IS NOT NULL),
s AS (SELECT *, CASE WHEN m - 2000 >= ws + 10000 + 60000 THEN 'too_late'
                     WHEN m - 2000 >= ws + 10000 THEN 'late' ELSE 'on_time' END AS status FROM k)
"""

LATE_TOLERANT_URL_COUNT_SQL = _CLASSIFIED_SQL + """
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt,
       count(*) FILTER (WHERE status = 'late') AS late_rows
FROM s WHERE status != 'too_late' GROUP BY url, ws
"""


def too_late_clicks(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Side output: clicks that arrived after their window's allowed
    lateness expired, with that window."""
    window_ms = kw.get("window_ms", WINDOW_MS)
    rows = classify_lateness(spark, data_dir, **kw).where(F.col("status") == "too_late")
    return rows.select("click_id", "user_name", "url", "ts",
                       F.timestamp_millis("ws_ms").alias("window_start"),
                       F.timestamp_millis(F.col("ws_ms") + window_ms).alias("window_end"))


TOO_LATE_CLICKS_SQL = _CLASSIFIED_SQL + """
SELECT click_id, user_name, url, ts, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end
FROM s WHERE status = 'too_late'
"""


def late_window_firings(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Firing sequence per (url, window): the on-time result first, then one
    updated count per accepted late click in arrival order."""
    window_ms = kw.get("window_ms", WINDOW_MS)
    rows = classify_lateness(spark, data_dir, **kw).where(F.col("status") != "too_late")
    on_time = rows.where(F.col("status") == "on_time").groupBy("url", "ws_ms").agg(
        F.count(F.lit(1)).alias("on_cnt"))
    late = rows.where(F.col("status") == "late").select("click_id", "url", "ws_ms")
    late = row_number_by_key(late, ["url", "ws_ms"], ["click_id"], id_bucket("click_id"), "k")
    late = late.join(on_time, ["url", "ws_ms"], "left").fillna(0, ["on_cnt"])
    late_firings = late.select(
        "url", "ws_ms",
        F.when(F.col("on_cnt") > 0, F.col("k")).otherwise(F.col("k") - 1).cast("int")
        .alias("firing_no"),
        (F.col("on_cnt") + F.col("k")).alias("cnt"), F.lit(True).alias("is_late"))
    first = on_time.select("url", "ws_ms", F.lit(0).alias("firing_no"),
                           F.col("on_cnt").alias("cnt"), F.lit(False).alias("is_late"))
    out = first.unionByName(late_firings)
    return out.select("url", F.timestamp_millis("ws_ms").alias("window_start"),
                      F.timestamp_millis(F.col("ws_ms") + window_ms).alias("window_end"),
                      "firing_no", "cnt", "is_late")


LATE_WINDOW_FIRINGS_SQL = _CLASSIFIED_SQL + """,
o AS (SELECT url, ws, count(*) AS on_cnt FROM s WHERE status = 'on_time' GROUP BY url, ws),
l AS (SELECT url, ws, row_number() OVER (PARTITION BY url, ws ORDER BY click_id) AS k
      FROM s WHERE status = 'late'),
f AS (SELECT url, ws, 0 AS firing_no, on_cnt AS cnt, false AS is_late FROM o
      UNION ALL
      SELECT l.url, l.ws, CASE WHEN coalesce(o.on_cnt, 0) > 0 THEN k ELSE k - 1 END,
             coalesce(o.on_cnt, 0) + k, true
      FROM l LEFT JOIN o ON l.url = o.url AND l.ws = o.ws)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       CAST(firing_no AS INTEGER) AS firing_no, cnt, is_late FROM f
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time: how late clicks arrive (arrival time
    minus event time), in the classes a watermark delay is chosen from:
    within 1 s, 1 s to 70 s, over 70 s, and the largest delay in ms. Rows
    without an event time are left out."""
    clicks = page_clicks(spark, data_dir).where(F.col("ts").isNotNull())
    delay_us = F.unix_micros("ingest_ts") - F.col("ts") * 1000
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(3_600_000))
    agg = clicks.groupBy(hour.alias("h")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us <= 1_000_000, 1)).alias("within_1s"),
        F.count(F.when((delay_us > 1_000_000) & (delay_us <= 70_000_000), 1)).alias("within_70s"),
        F.count(F.when(delay_us > 70_000_000, 1)).alias("over_70s"),
        F.max(delay_us).alias("max_us"))
    max_ms = (F.col("max_us") - F.pmod(F.col("max_us"), F.lit(1000))) / 1000
    return agg.select(F.timestamp_millis("h").alias("window_start"), "rows", "within_1s",
                      "within_70s", "over_70s", max_ms.cast("bigint").alias("max_delay_ms"))


ARRIVAL_DELAY_PROFILE_SQL = """
WITH c AS (SELECT ts - (((ts % 3600000) + 3600000) % 3600000) AS h,
                  epoch_us(ingest_ts) - ts * 1000 AS d FROM page_clicks WHERE ts IS NOT NULL)
SELECT epoch_ms(h) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE d <= 1000000) AS within_1s,
       count(*) FILTER (WHERE d > 1000000 AND d <= 70000000) AS within_70s,
       count(*) FILTER (WHERE d > 70000000) AS over_70s,
       CAST(floor(max(d) / 1000) AS BIGINT) AS max_delay_ms
FROM c GROUP BY h
"""
