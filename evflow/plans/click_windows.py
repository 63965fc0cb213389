"""Windowed clickstream metrics: page views, unique visitors, top-N rankings
and per-user window counts over ``page_clicks``.

Event-time windows are computed on the epoch-millisecond ``ts`` with integer
arithmetic; no row is dropped for lateness (a batch run sees the whole
input, which equals a streaming run whose watermark passed every window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.time import DAY_MS, HOUR_MS, floor_avg
from evflow.operators.ranking import global_top_n, top_n
from evflow.operators.windows import (START, assign_cumulating, assign_sliding,
                                      bounds, window_counts, window_distinct)
from evflow.sources.tables import page_clicks

# ---------------------------------------------------------------- top-N


def sliding_top_urls(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                     slide_ms: int = 5_000, n: int = 2) -> DataFrame:
    """Top ``n`` URLs by views in each sliding event-time window.

    Views are counted per (window, url) with a map-side partial count, then
    ranked per window by count descending and url ascending.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("url").isNotNull())
              .select("url", "ts"))
    counts = window_counts(clicks, ["url"], "ts", size_ms, slide_ms)
    ranked = top_n(counts, [START], [F.desc("cnt"), F.asc("url")], n)
    return ranked.select(*bounds(START, size_ms), "rank", "url", "cnt")


SLIDING_TOP_URLS_SQL = """
WITH c AS (
  SELECT url, ts - (((ts % 5000) + 5000) % 5000) AS last_start
  FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL),
w AS (SELECT url, last_start - r.i * 5000 AS ws FROM c, range(2) AS r(i)),
g AS (SELECT ws, url, count(*) AS cnt FROM w GROUP BY ws, url),
k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS rk FROM g)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       CAST(rk AS INTEGER) AS rank, url, cnt
FROM k WHERE rk <= 2
"""


def sliding_top_users(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                      slide_ms: int = 5_000, n: int = 2) -> DataFrame:
    """Top ``n`` users by clicks (all URLs together) per sliding window."""
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "ts"))
    counts = window_counts(clicks, ["user_name"], "ts", size_ms, slide_ms)
    ranked = top_n(counts, [START], [F.desc("cnt"), F.asc("user_name")], n)
    return ranked.select(*bounds(START, size_ms), "rank", "user_name", "cnt")


SLIDING_TOP_USERS_SQL = """
WITH c AS (
  SELECT user_name, ts - (((ts % 5000) + 5000) % 5000) AS last_start
  FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL),
w AS (SELECT user_name, last_start - r.i * 5000 AS ws FROM c, range(2) AS r(i)),
g AS (SELECT ws, user_name, count(*) AS cnt FROM w GROUP BY ws, user_name),
k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_name) AS rk FROM g)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       CAST(rk AS INTEGER) AS rank, user_name, cnt
FROM k WHERE rk <= 2
"""


def tumbling_top_users(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                       n: int = 2) -> DataFrame:
    """Top ``n`` users per tumbling window by non-null URL views.

    Windows are over the seconds-truncated event time. A user whose rows in
    a window all lack a URL still takes part with count 0.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "url", "ts"))
    counts = window_counts(clicks, ["user_name"], "ts", size_ms,
                           count_col=F.col("url"))
    ranked = top_n(counts, [START], [F.desc("cnt"), F.asc("user_name")], n, "row_num")
    return ranked.select(*bounds(START, size_ms), "user_name", "cnt", "row_num")


TUMBLING_TOP_USERS_SQL = """
WITH g AS (
  SELECT ts - (((ts % 10000) + 10000) % 10000) AS ws, user_name, count(url) AS cnt
  FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_name) AS rk FROM g)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       user_name, cnt, CAST(rk AS INTEGER) AS row_num
FROM k WHERE rk <= 2
"""


def global_top_users(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Final top ``n`` users by non-null URL views over the whole history."""
    counts = (page_clicks(spark, data_dir)
              .where(F.col("user_name").isNotNull())
              .groupBy("user_name").agg(F.count("url").alias("cnt")))
    return global_top_n(counts, [F.desc("cnt"), F.asc("user_name")], n, "row_num") \
        .select("user_name", "cnt", "row_num")


GLOBAL_TOP_USERS_SQL = """
WITH g AS (SELECT user_name, count(url) AS cnt FROM page_clicks
           WHERE user_name IS NOT NULL GROUP BY user_name),
k AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, user_name) AS rk FROM g)
SELECT user_name, cnt, CAST(rk AS INTEGER) AS row_num FROM k WHERE rk <= 2
"""


def udtaf_top2(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Two largest per-user non-null URL counts per tumbling window end.

    The table-aggregate form: per window the largest value gets rank 1 and
    the second largest rank 2; equal values fill both ranks.
    """
    clicks = page_clicks(spark, data_dir).where(F.col("ts").isNotNull())
    counts = window_counts(clicks, ["user_name"], "ts", size_ms,
                           count_col=F.col("url"), name="value")
    ranked = top_n(counts, [START], [F.desc("value")], 2)
    return ranked.select(F.timestamp_millis(F.col(START) + size_ms).alias("window_end"),
                         "value", "rank")


UDTAF_TOP2_SQL = """
WITH g AS (
  SELECT ts - (((ts % 10000) + 10000) % 10000) AS ws, user_name, count(url) AS value
  FROM page_clicks WHERE ts IS NOT NULL GROUP BY 1, 2),
k AS (SELECT ws, value, row_number() OVER (PARTITION BY ws ORDER BY value DESC) AS rk FROM g)
SELECT epoch_ms(ws + 10000) AS window_end, value, CAST(rk AS INTEGER) AS rank
FROM k WHERE rk <= 2
"""

# ------------------------------------------------------- window counts


def url_view_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Views per URL in each tumbling event-time window, with its bounds."""
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("url").isNotNull())
              .select("url", "ts"))
    counts = window_counts(clicks, ["url"], "ts", size_ms)
    return counts.select("url", "cnt", *bounds(START, size_ms))


URL_VIEW_COUNT_SQL = """
SELECT url, count(*) AS cnt,
       epoch_ms(ts - (((ts % 10000) + 10000) % 10000)) AS window_start,
       epoch_ms(ts - (((ts % 10000) + 10000) % 10000) + 10000) AS window_end
FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL
GROUP BY url, ts - (((ts % 10000) + 10000) % 10000)
"""


def fake_window_url_count(spark: SparkSession, data_dir: str,
                          size_ms: int = 10_000) -> DataFrame:
    """Views per URL per bucket, with BIGINT millisecond bucket bounds.

    The keyed-state-with-timer form of a tumbling count: a bucket's count is
    final once event time passes ``bucket_end - 1``; over a bounded input
    that is every bucket.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("url").isNotNull())
              .select("url", "ts"))
    counts = window_counts(clicks, ["url"], "ts", size_ms)
    return counts.select("url", F.col(START).alias("bucket_start"),
                         (F.col(START) + size_ms).alias("bucket_end"), "cnt")


FAKE_WINDOW_URL_COUNT_SQL = """
SELECT url, ts - (((ts % 10000) + 10000) % 10000) AS bucket_start,
       ts - (((ts % 10000) + 10000) % 10000) + 10000 AS bucket_end, count(*) AS cnt
FROM page_clicks WHERE ts IS NOT NULL AND url IS NOT NULL
GROUP BY 1, 2, 3
"""


def window_unique_visitors(spark: SparkSession, data_dir: str,
                           size_ms: int = 10_000) -> DataFrame:
    """Exact distinct users per tumbling window.

    Deduplicates (window, user) first (partial aggregate), then counts per
    window: two shuffles of already-reduced rows, no per-window sets.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "ts"))
    per_user = window_counts(clicks, ["user_name"], "ts", size_ms)
    uv = per_user.groupBy(START).agg(F.count(F.lit(1)).alias("uv"))
    return uv.select(*bounds(START, size_ms), "uv")


WINDOW_UNIQUE_VISITORS_SQL = """
SELECT epoch_ms(ts - (((ts % 10000) + 10000) % 10000)) AS window_start,
       epoch_ms(ts - (((ts % 10000) + 10000) % 10000) + 10000) AS window_end,
       count(DISTINCT user_name) AS uv
FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL
GROUP BY ts - (((ts % 10000) + 10000) % 10000)
"""


def pv_per_uv(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
              slide_ms: int = 2_000) -> DataFrame:
    """Views, distinct users and views per user in each sliding window."""
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "ts"))
    views = window_counts(clicks, [], "ts", size_ms, slide_ms, name="pv")
    agg = views.join(window_distinct(clicks, "user_name", "ts", size_ms, slide_ms), START)
    return agg.select(*bounds(START, size_ms), "pv", "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"))


PV_PER_UV_SQL = """
WITH c AS (
  SELECT user_name, ts - (((ts % 2000) + 2000) % 2000) AS last_start
  FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL),
w AS (SELECT user_name, last_start - r.i * 2000 AS ws FROM c, range(5) AS r(i))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_name) AS pv_per_uv
FROM w GROUP BY ws
"""


def user_window_click_count(spark: SparkSession, data_dir: str,
                            size_ms: int = 5_000) -> DataFrame:
    """Clicks per user in each tumbling event-time window."""
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "ts"))
    counts = window_counts(clicks, ["user_name"], "ts", size_ms)
    return counts.select("user_name", *bounds(START, size_ms), "cnt")


USER_WINDOW_CLICK_COUNT_SQL = """
SELECT user_name, epoch_ms(ts - (((ts % 5000) + 5000) % 5000)) AS window_start,
       epoch_ms(ts - (((ts % 5000) + 5000) % 5000) + 5000) AS window_end, count(*) AS cnt
FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL
GROUP BY user_name, ts - (((ts % 5000) + 5000) % 5000)
"""


def window_avg_timestamp(spark: SparkSession, data_dir: str,
                         size_ms: int = 5_000) -> DataFrame:
    """Row count and integer mean event time per user and tumbling window.

    The sum is taken as decimal(38, 0), so it cannot overflow, and the mean
    is an exact floor division.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "ts"))
    w = assign_sliding(clicks, "ts", size_ms, size_ms)
    agg = w.groupBy("user_name", START).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col("ts").cast("decimal(38,0)")).alias("_sum"))
    return agg.select("user_name", *bounds(START, size_ms), "cnt",
                      floor_avg(F.col("_sum"), F.col("cnt")).alias("avg_ts"))


WINDOW_AVG_TIMESTAMP_SQL = """
SELECT user_name, epoch_ms(ts - (((ts % 5000) + 5000) % 5000)) AS window_start,
       epoch_ms(ts - (((ts % 5000) + 5000) % 5000) + 5000) AS window_end, count(*) AS cnt,
       CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts
FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL
GROUP BY user_name, ts - (((ts % 5000) + 5000) % 5000)
"""


def _et_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with the seconds-truncated event time ``et_ms`` (null ts left out)."""
    return (page_clicks(spark, data_dir).where(F.col("ts").isNotNull())
            .withColumn("et_ms", F.col("ts") - F.pmod(F.col("ts"), F.lit(1000))))


def tumble_window_user_count(spark: SparkSession, data_dir: str,
                             size_ms: int = 10_000) -> DataFrame:
    """Rows per user in tumbling windows over the seconds-truncated event
    time; rows without a user form one group."""
    counts = window_counts(_et_clicks(spark, data_dir), ["user_name"], "et_ms", size_ms)
    return counts.select("user_name", *bounds(START, size_ms), "cnt")


TUMBLE_WINDOW_USER_COUNT_SQL = """
SELECT user_name, epoch_ms(ts - (((ts % 10000) + 10000) % 10000)) AS window_start,
       epoch_ms(ts - (((ts % 10000) + 10000) % 10000) + 10000) AS window_end, count(*) AS cnt
FROM page_clicks WHERE ts IS NOT NULL
GROUP BY user_name, ts - (((ts % 10000) + 10000) % 10000)
"""


def hop_window_user_count(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                          slide_ms: int = 5_000) -> DataFrame:
    """Rows per user in hopping windows over the seconds-truncated event time."""
    counts = window_counts(_et_clicks(spark, data_dir), ["user_name"], "et_ms",
                           size_ms, slide_ms)
    return counts.select("user_name", *bounds(START, size_ms), "cnt")


HOP_WINDOW_USER_COUNT_SQL = """
WITH c AS (SELECT user_name, ts - (((ts % 5000) + 5000) % 5000) AS last_start
           FROM page_clicks WHERE ts IS NOT NULL),
w AS (SELECT user_name, last_start - r.i * 5000 AS ws FROM c, range(2) AS r(i))
SELECT user_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) AS cnt
FROM w GROUP BY user_name, ws
"""


def cumulate_window_user_count(spark: SparkSession, data_dir: str, step_ms: int = 5_000,
                               size_ms: int = 10_000) -> DataFrame:
    """Rows per user in cumulating windows: each period of ``size_ms`` has
    windows whose end grows by ``step_ms``; a window counts the user's rows
    from the period start to its end."""
    w = assign_cumulating(_et_clicks(spark, data_dir), "et_ms", step_ms, size_ms)
    counts = w.groupBy("user_name", START, "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"))
    return counts.select("user_name", F.timestamp_millis(START).alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"), "cnt")


CUMULATE_WINDOW_USER_COUNT_SQL = """
WITH c AS (SELECT user_name, ts - (((ts % 1000) + 1000) % 1000) AS et FROM page_clicks
           WHERE ts IS NOT NULL),
p AS (SELECT user_name, et, et - (((et % 10000) + 10000) % 10000) AS ps FROM c),
w AS (SELECT user_name, ps, ps + 5000 AS we FROM p WHERE et < ps + 5000
      UNION ALL SELECT user_name, ps, ps + 10000 AS we FROM p)
SELECT user_name, epoch_ms(ps) AS window_start, epoch_ms(we) AS window_end, count(*) AS cnt
FROM w GROUP BY user_name, ps, we
"""


def processing_time_window(spark: SparkSession, data_dir: str,
                           size_ms: int = HOUR_MS) -> DataFrame:
    """Clicks per user in tumbling windows of arrival (processing) time."""
    clicks = (page_clicks(spark, data_dir).where(F.col("user_name").isNotNull())
              .select("user_name", F.unix_millis("ingest_ts").alias("pt_ms")))
    counts = window_counts(clicks, ["user_name"], "pt_ms", size_ms)
    return counts.select("user_name", *bounds(START, size_ms), "cnt")


PROCESSING_TIME_WINDOW_SQL = """
SELECT user_name, epoch_ms(epoch_ms(ingest_ts) // 3600000 * 3600000) AS window_start,
       epoch_ms(epoch_ms(ingest_ts) // 3600000 * 3600000 + 3600000) AS window_end, count(*) AS cnt
FROM page_clicks WHERE user_name IS NOT NULL
GROUP BY user_name, epoch_ms(ingest_ts) // 3600000
"""

# ------------------------------------------------------- grouped counts


def user_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows with a URL and all rows (null users form one group)."""
    return (page_clicks(spark, data_dir).groupBy("user_name")
            .agg(F.count("url").alias("cnt_url"), F.count(F.lit(1)).alias("cnt_all")))


USER_CLICK_COUNT_SQL = """
SELECT user_name, count(url) AS cnt_url, count(*) AS cnt_all FROM page_clicks GROUP BY user_name
"""


def udaf_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer weighted average of event time per user, weight 1 per row.

    ``floor(sum(ts * w) / sum(w))`` in decimal arithmetic; null when the
    weights total 0 (no row with a time).
    """
    from evflow.operators.aggregates import weighted_avg
    clicks = page_clicks(spark, data_dir)
    weight = F.when(F.col("ts").isNotNull(), F.lit(1))
    return clicks.groupBy("user_name").agg(
        weighted_avg(F.col("ts"), weight).alias("w_avg"))


UDAF_WEIGHTED_AVG_SQL = """
SELECT user_name, CAST(sum(CAST(ts AS HUGEINT)) // count(ts) AS BIGINT) AS w_avg
FROM page_clicks GROUP BY user_name
"""

# ------------------------------------------------------------- reports


def hourly_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: views, exact unique visitors, views per visitor and the
    most viewed URL with its count (ties by URL)."""
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "url", "ts"))
    per_user = window_counts(clicks, ["user_name"], "ts", HOUR_MS)
    traffic = per_user.groupBy(START).agg(F.sum("cnt").alias("pv"),
                                          F.count(F.lit(1)).alias("uv"))
    url_counts = window_counts(clicks.where(F.col("url").isNotNull()), ["url"], "ts",
                               HOUR_MS, name="top_url_cnt")
    top = top_n(url_counts, [START], [F.desc("top_url_cnt"), F.asc("url")], 1) \
        .select(START, F.col("url").alias("top_url"), "top_url_cnt")
    out = traffic.join(top, [START], "left")
    return out.select(*bounds(START, HOUR_MS), "pv", "uv",
                      (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv"),
                      "top_url", "top_url_cnt")


HOURLY_TRAFFIC_REPORT_SQL = """
WITH c AS (SELECT user_name, url, ts - (((ts % 3600000) + 3600000) % 3600000) AS ws
           FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL),
t AS (SELECT ws, count(*) AS pv, count(DISTINCT user_name) AS uv FROM c GROUP BY ws),
u AS (SELECT ws, url, count(*) AS n FROM c WHERE url IS NOT NULL GROUP BY ws, url),
k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, url) AS rk FROM u)
SELECT epoch_ms(t.ws) AS window_start, epoch_ms(t.ws + 3600000) AS window_end, pv, uv,
       CAST(pv AS DOUBLE) / uv AS pv_per_uv, k.url AS top_url, k.n AS top_url_cnt
FROM t LEFT JOIN k ON t.ws = k.ws AND k.rk = 1
"""


def approx_hourly_uv(spark: SparkSession, data_dir: str,
                     relative_sd: float = 0.005) -> DataFrame:
    """Estimated distinct users per UTC hour (HyperLogLog++).

    Each task keeps one fixed-size sketch per hour, so memory does not grow
    with the number of users; the default precision keeps the error far
    below 2 percent.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
              .select("user_name", "ts"))
    w = assign_sliding(clicks, "ts", HOUR_MS, HOUR_MS)
    est = w.groupBy(START).agg(
        F.approx_count_distinct("user_name", relative_sd).cast("double").alias("uv_estimate"))
    return est.select(*bounds(START, HOUR_MS), "uv_estimate")


def approx_top_urls_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten most viewed URLs per UTC day with their counts.

    Counts are exact (a partial-aggregated count per (day, url)), which
    satisfies any stated count or recall error; ranking keeps only the
    local top n per task before the shuffle.
    """
    clicks = (page_clicks(spark, data_dir)
              .where(F.col("ts").isNotNull() & F.col("url").isNotNull())
              .select("url", "ts"))
    counts = window_counts(clicks, ["url"], "ts", DAY_MS, name="est_cnt")
    ranked = top_n(counts, [START], [F.desc("est_cnt"), F.asc("url")], n)
    return ranked.select(F.timestamp_millis(START).alias("window_start"), "rank", "url",
                         "est_cnt")
