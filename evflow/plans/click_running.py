"""Per-user running folds, count windows, rows frames, sessions, keyed
state snapshots and timers over ``page_clicks``.

Arrival order is ascending ``click_id`` (a replayed copy shares its
original's id and values, so the order between the two copies does not
change any result). Every per-key sequence computation goes through
``evflow.operators.ordered``, which buckets each user's rows by id or time
range so that a hot user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evflow.functions.time import floor_avg
from evflow.operators.ordered import (BUCKET, drop_frame_columns,
                                      framed_rows, id_bucket, prefix_fold,
                                      previous_row, row_number_by_key, time_bucket)
from evflow.operators.periodic import periodic_reports
from evflow.operators.running_top import running_top_changes
from evflow.sources.tables import page_clicks

HOUR_US = 3_600_000_000


def _clicks_with_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_clicks(spark, data_dir).where(F.col("user_name").isNotNull())


# -------------------------------------------------------- running folds


def running_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of the user so far, after each click (running fold)."""
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name")
    out = row_number_by_key(clicks, ["user_name"], ["click_id"], id_bucket("click_id"), "cnt")
    return out.select("click_id", "user_name", "cnt")


RUNNING_CLICK_COUNT_SQL = """
SELECT click_id, user_name, row_number() OVER (PARTITION BY user_name ORDER BY click_id) AS cnt
FROM page_clicks WHERE user_name IS NOT NULL
"""


def running_max_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling maximum of event time per user; the URL stays that of the
    user's first click (only the aggregated field changes)."""
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name", "url", "ts")
    out = prefix_fold(clicks, ["user_name"], ["click_id"], id_bucket("click_id"), {
        "max_ts": ("max", F.col("ts")),
        "first": ("min", F.struct("click_id", "url")),
    })
    return out.select("click_id", "user_name", F.col("first.url").alias("url"),
                      F.col("max_ts").alias("ts"))


RUNNING_MAX_TS_SQL = """
SELECT click_id, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY click_id ROWS UNBOUNDED PRECEDING) AS url,
       max(ts) OVER (PARTITION BY user_name ORDER BY click_id ROWS UNBOUNDED PRECEDING) AS ts
FROM page_clicks WHERE user_name IS NOT NULL
"""


def running_max_by_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling whole row with the largest event time per user; among equal
    times the earliest arrival is kept."""
    clicks = (_clicks_with_user(spark, data_dir).where(F.col("ts").isNotNull())
              .select("click_id", "user_name", "url", "ts"))
    best = F.struct(F.col("ts"), (-F.col("click_id")).alias("neg_id"), "click_id", "url")
    out = prefix_fold(clicks, ["user_name"], ["click_id"], id_bucket("click_id"),
                      {"best": ("max", best)})
    return out.select(F.col("click_id").alias("at_click_id"), "user_name",
                      F.col("best.click_id").alias("click_id"),
                      F.col("best.url").alias("url"), F.col("best.ts").alias("ts"))


RUNNING_MAX_BY_TS_SQL = """
WITH b AS (
  SELECT click_id AS at_click_id, user_name,
         max(struct_pack(t := ts, n := -click_id, id := click_id, u := url))
           OVER (PARTITION BY user_name ORDER BY click_id ROWS UNBOUNDED PRECEDING) AS best
  FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL)
SELECT at_click_id, user_name, best.id AS click_id, best.u AS url, best.t AS ts FROM b
"""


def keyed_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, the keyed-state snapshot after adding it: the last event
    (value state), the history size (list and map state), the first URL
    kept by the reduce with the newest time, and an aggregate text."""
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name", "url", "ts")
    out = prefix_fold(clicks, ["user_name"], ["click_id"], id_bucket("click_id"), {
        "history_len": ("sum", F.lit(1).cast("bigint")),
        "first": ("min", F.struct("click_id", "url")),
    })
    return out.select(F.col("click_id").alias("last_click_id"), "user_name", "history_len",
                      F.col("first.url").alias("first_url"), F.col("ts").alias("latest_ts"),
                      F.concat(F.lit("count: "), F.col("history_len").cast("string"))
                      .alias("count_text"))


KEYED_STATE_PROFILE_SQL = """
WITH c AS (
  SELECT click_id, user_name, ts,
         row_number() OVER (PARTITION BY user_name ORDER BY click_id) AS n,
         first_value(url) OVER (PARTITION BY user_name ORDER BY click_id ROWS UNBOUNDED PRECEDING) AS fu
  FROM page_clicks WHERE user_name IS NOT NULL)
SELECT click_id AS last_click_id, user_name, n AS history_len, fu AS first_url, ts AS latest_ts,
       'count: ' || CAST(n AS VARCHAR) AS count_text FROM c
"""


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running global leader: after each click, the user with the most
    clicks so far; a newer update wins a tie.

    The leader after a row is the maximum of ``(count, arrival)`` over all
    rows so far, a global prefix maximum computed per id bucket with a
    carry from the (small) table of bucket maxima. These come from each user's
    count at the end of a bucket, so the clicks are numbered only once.
    """
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name")
    bucket = id_bucket("click_id")
    counted = row_number_by_key(clicks, ["user_name"], ["click_id"], bucket, "c")
    leader = F.struct(F.col("c"), F.col("click_id"), F.col("user_name"))
    so_far = Window.partitionBy("user_name").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    ends = clicks.groupBy("user_name", bucket.alias(BUCKET)).agg(F.count(F.lit(1)).alias("n"), F.max("click_id").alias("click_id"))
    best = ends.withColumn("c", F.sum("n").over(so_far)).groupBy(BUCKET).agg(F.max(leader).alias("leader"))
    out = prefix_fold(counted, [], ["click_id", "c"], bucket, {"leader": ("max", leader)}, totals=best)
    return out.select("click_id", F.col("leader.user_name").alias("user_name"),
                      F.col("leader.c").alias("cnt"))


MOST_ACTIVE_USER_SQL = """
WITH c AS (
  SELECT click_id, user_name, row_number() OVER (PARTITION BY user_name ORDER BY click_id) AS n
  FROM page_clicks WHERE user_name IS NOT NULL),
l AS (
  SELECT click_id, max(struct_pack(n := n, id := click_id, u := user_name))
           OVER (ORDER BY click_id, n ROWS UNBOUNDED PRECEDING) AS lead
  FROM c)
SELECT click_id, lead.u AS user_name, lead.n AS cnt FROM l
"""


def click_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the per-user count of clicks with a URL: '+I' on the
    user's first click, then '-U'/'+U' pairs whenever the count rises."""
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name", "url")
    out = prefix_fold(clicks, ["user_name"], ["click_id"], id_bucket("click_id"), {
        "rn": ("sum", F.lit(1).cast("bigint")),
        "n": ("sum", F.when(F.col("url").isNotNull(), 1).otherwise(0).cast("bigint")),
    })
    first = F.col("rn") == 1
    rows = (F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col("n").alias("cnt"))))
            .when(F.col("url").isNotNull(),
                  F.array(F.struct(F.lit("-U").alias("op"), (F.col("n") - 1).alias("cnt")),
                          F.struct(F.lit("+U").alias("op"), F.col("n").alias("cnt")))))
    return (out.select("click_id", "user_name", F.explode(rows).alias("r"))
            .select("click_id", "r.op", "user_name", "r.cnt"))


CLICK_CHANGELOG_SQL = """
WITH c AS (
  SELECT click_id, user_name, url,
         row_number() OVER (PARTITION BY user_name ORDER BY click_id, url NULLS LAST) AS rn,
         count(url) OVER (PARTITION BY user_name ORDER BY click_id, url NULLS LAST
                          ROWS UNBOUNDED PRECEDING) AS n
  FROM page_clicks WHERE user_name IS NOT NULL)
SELECT click_id, '+I' AS op, user_name, n AS cnt FROM c WHERE rn = 1
UNION ALL SELECT click_id, '-U', user_name, n - 1 FROM c WHERE rn > 1 AND url IS NOT NULL
UNION ALL SELECT click_id, '+U', user_name, n FROM c WHERE rn > 1 AND url IS NOT NULL
"""


def top_users_changelog(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every change of the first ``n`` users by clicks with a URL, click by
    click: what a dashboard needs to follow the ranking without reading it
    anew. Applied in order, the changes end in the final ranking."""
    changes = running_top_changes(page_clicks(spark, data_dir), "user_name", "click_id", F.col("url").isNotNull(), id_bucket("click_id"), n)
    return changes.select(F.col("at").alias("click_id"), "op", F.col("place").alias("row_num"), F.col("key").alias("user_name"), "cnt")


def state_ttl_last_click(spark: SparkSession, data_dir: str,
                         ttl_us: int = HOUR_US) -> DataFrame:
    """The user's previous click, read from state with a processing-time
    time-to-live refreshed on every access: null when the previous click
    arrived ``ttl`` or more before this one."""
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name", "url",
                                                       "ingest_ts")
    out = previous_row(clicks, ["user_name"], ["click_id"], id_bucket("click_id"),
                       {"click_id": "click_id", "url": "url", "ingest_ts": "ingest_ts"})
    alive = (F.unix_micros("ingest_ts") - F.unix_micros("prev.ingest_ts")) < ttl_us
    return out.select("click_id", "user_name",
                      F.when(alive, F.col("prev.click_id")).alias("prev_click_id"),
                      F.when(alive, F.col("prev.url")).alias("prev_url"))


STATE_TTL_LAST_CLICK_SQL = """
WITH c AS (
  SELECT click_id, user_name, ingest_ts,
         lag(click_id) OVER w AS pid, lag(url) OVER w AS purl, lag(ingest_ts) OVER w AS pts
  FROM page_clicks WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY click_id))
SELECT click_id, user_name,
       CASE WHEN epoch_us(ingest_ts) - epoch_us(pts) < 3600000000 THEN pid END AS prev_click_id,
       CASE WHEN epoch_us(ingest_ts) - epoch_us(pts) < 3600000000 THEN purl END AS prev_url
FROM c
"""

# -------------------------------------------------------- count windows


def count_window(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Tumbling count window per user: one row per full group of ``size``
    clicks in arrival order; an incomplete remainder never fires."""
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name")
    numbered = row_number_by_key(clicks, ["user_name"], ["click_id"], id_bucket("click_id"))
    groups = numbered.groupBy("user_name", ((F.col("rn") - 1) / size).cast("bigint").alias("g")) \
        .agg(F.count(F.lit(1)).alias("cnt"), F.min_by("click_id", "rn").alias("first_click_id"),
             F.max_by("click_id", "rn").alias("last_click_id"))
    return groups.where(F.col("cnt") == size).select(
        "user_name", (F.col("g") + 1).alias("window_no"), "cnt", "first_click_id",
        "last_click_id")


COUNT_WINDOW_SQL = """
WITH c AS (SELECT click_id, user_name,
                  row_number() OVER (PARTITION BY user_name ORDER BY click_id) AS rn
           FROM page_clicks WHERE user_name IS NOT NULL),
g AS (SELECT user_name, (rn - 1) // 10 AS g, count(*) AS cnt, arg_min(click_id, rn) AS f,
             arg_max(click_id, rn) AS l FROM c GROUP BY 1, 2)
SELECT user_name, g + 1 AS window_no, cnt, f AS first_click_id, l AS last_click_id
FROM g WHERE cnt = 10
"""


def every_five_avg_timestamp(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Integer mean event time of each consecutive group of ``size`` clicks
    per user in arrival order; the count resets after every group."""
    clicks = (_clicks_with_user(spark, data_dir).where(F.col("ts").isNotNull())
              .select("click_id", "user_name", "ts"))
    numbered = row_number_by_key(clicks, ["user_name"], ["click_id"], id_bucket("click_id"))
    groups = numbered.groupBy("user_name", ((F.col("rn") - 1) / size).cast("bigint").alias("g")) \
        .agg(F.count(F.lit(1)).alias("cnt"),
             F.sum(F.col("ts").cast("decimal(38,0)")).alias("s"))
    return groups.where(F.col("cnt") == size).select(
        "user_name", (F.col("g") + 1).alias("group_no"),
        floor_avg(F.col("s"), F.col("cnt")).alias("avg_ts"))


EVERY_FIVE_AVG_TIMESTAMP_SQL = """
WITH c AS (SELECT user_name, ts,
                  row_number() OVER (PARTITION BY user_name ORDER BY click_id) AS rn
           FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_name, (rn - 1) // 5 AS g, count(*) AS cnt, sum(CAST(ts AS HUGEINT)) AS s
      FROM c GROUP BY 1, 2)
SELECT user_name, g + 1 AS group_no, CAST(s // cnt AS BIGINT) AS avg_ts FROM g WHERE cnt = 5
"""


def sliding_count_window(spark: SparkSession, data_dir: str, size: int = 10,
                         slide: int = 2) -> DataFrame:
    """Sliding count window per user: at every ``slide``-th click, the count
    of the user's last ``size`` clicks (or fewer) and the window's first id.
    """
    clicks = _clicks_with_user(spark, data_dir).select("click_id", "user_name")
    numbered = row_number_by_key(clicks, ["user_name"], ["click_id"], id_bucket("click_id"))
    fires = numbered.where(F.pmod(F.col("rn"), F.lit(slide)) == 0).select(
        "user_name", F.col("click_id").alias("at_click_id"),
        F.least(F.col("rn"), F.lit(size)).cast("bigint").alias("cnt"),
        F.greatest(F.col("rn") - (size - 1), F.lit(1)).alias("first_rn"))
    firsts = numbered.select("user_name", F.col("rn").alias("first_rn"),
                             F.col("click_id").alias("first_click_id"))
    return fires.join(firsts, ["user_name", "first_rn"]).select(
        "user_name", "at_click_id", "cnt", "first_click_id")


SLIDING_COUNT_WINDOW_SQL = """
WITH c AS (SELECT click_id, user_name,
                  row_number() OVER (PARTITION BY user_name ORDER BY click_id) AS rn
           FROM page_clicks WHERE user_name IS NOT NULL)
SELECT a.user_name, a.click_id AS at_click_id, least(a.rn, 10) AS cnt, b.click_id AS first_click_id
FROM c a JOIN c b ON a.user_name = b.user_name AND b.rn = greatest(a.rn - 9, 1)
WHERE a.rn % 2 = 0
"""

# ---------------------------------------------------------- rows frames


def _frame_over_user(spark: SparkSession, data_dir: str, preceding: int = 3):
    clicks = page_clicks(spark, data_dir).where(F.col("ts").isNotNull()) \
        .select("click_id", "user_name", "url", "ts")
    numbered = row_number_by_key(clicks, ["user_name"], ["ts", "click_id"],
                                 time_bucket("ts"))
    return framed_rows(numbered, ["user_name"], "rn", preceding, 0)


def over_rows_avg(spark: SparkSession, data_dir: str, preceding: int = 3) -> DataFrame:
    """Moving integer average of event time over the user's current and
    ``preceding`` earlier clicks in (ts, click_id) order."""
    rows, w, own = _frame_over_user(spark, data_dir, preceding)
    frame = w.rowsBetween(-preceding, 0)
    out = rows.withColumn("_s", F.sum(F.col("ts").cast("decimal(38,0)")).over(frame)) \
        .withColumn("_n", F.count(F.lit(1)).over(frame)).where(own)
    return drop_frame_columns(out).select("click_id", "user_name", "ts",
                                          floor_avg(F.col("_s"), F.col("_n")).alias("avg_ts"))


OVER_ROWS_AVG_SQL = """
SELECT click_id, user_name, ts,
       CAST(floor(avg(ts) OVER (PARTITION BY user_name ORDER BY ts, click_id
                                ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)) AS BIGINT) AS avg_ts
FROM page_clicks WHERE ts IS NOT NULL
"""


def over_named_window(spark: SparkSession, data_dir: str, preceding: int = 3) -> DataFrame:
    """Two aggregates over one shared frame per user: integer average event
    time and the longest URL (code points) over the current and
    ``preceding`` earlier clicks."""
    rows, w, own = _frame_over_user(spark, data_dir, preceding)
    frame = w.rowsBetween(-preceding, 0)
    out = (rows.withColumn("_s", F.sum(F.col("ts").cast("decimal(38,0)")).over(frame))
           .withColumn("_n", F.count(F.lit(1)).over(frame))
           .withColumn("max_url_len", F.max(F.char_length("url")).over(frame)).where(own))
    return drop_frame_columns(out).select(
        "click_id", "user_name", floor_avg(F.col("_s"), F.col("_n")).alias("avg_ts"),
        "max_url_len")


OVER_NAMED_WINDOW_SQL = """
SELECT click_id, user_name,
       CAST(floor(avg(ts) OVER w) AS BIGINT) AS avg_ts,
       CAST(max(length(url)) OVER w AS INTEGER) AS max_url_len
FROM page_clicks WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

# -------------------------------------------------------------- sessions


def session_window_clicks(spark: SparkSession, data_dir: str,
                          gap_ms: int = 120_000) -> DataFrame:
    """Clicks per user session; a session ends after more than ``gap_ms``
    without a click (clicks exactly ``gap_ms`` apart share a session).

    A session starts where the previous time of the user is more than a gap
    behind; each row then takes the latest start at or before it (a prefix
    maximum), and sessions are counted with a partial aggregate.
    """
    clicks = (_clicks_with_user(spark, data_dir).where(F.col("ts").isNotNull())
              .select("click_id", "user_name", "ts"))
    order = ["ts", "click_id"]
    bucket = time_bucket("ts")
    prev = prefix_fold(clicks, ["user_name"], order, bucket,
                       {"prev_ts": ("max", F.col("ts"))}, inclusive=False)
    starts = F.when(F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms),
                    F.col("ts"))
    sessions = prefix_fold(prev, ["user_name"], order, bucket,
                           {"session_start_ms": ("max", starts)})
    agg = sessions.groupBy("user_name", "session_start_ms").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("cnt"))
    return agg.select("user_name", F.timestamp_millis("session_start_ms").alias("session_start"),
                      F.timestamp_millis(F.col("last_ts") + gap_ms).alias("session_end"), "cnt")


SESSION_WINDOW_CLICKS_SQL = """
WITH c AS (SELECT user_name, ts, lag(ts) OVER (PARTITION BY user_name ORDER BY ts) AS p
           FROM page_clicks WHERE user_name IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_name, ts, sum(CASE WHEN p IS NULL OR ts - p > 120000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM c)
SELECT user_name, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts) + 120000) AS session_end,
       count(*) AS cnt
FROM s GROUP BY user_name, sid
"""

# ---------------------------------------------------------------- timers


def event_time_timer(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """An 'arrival' row per click and one 'timer' row per distinct (user,
    ts + delay): timers of one user at the same instant fire once, and end
    of input fires all of them."""
    clicks = (_clicks_with_user(spark, data_dir).where(F.col("ts").isNotNull())
              .select("user_name", "ts"))
    arrivals = clicks.select("user_name", F.lit("arrival").alias("kind"),
                             F.col("ts").alias("at_ms"))
    timers = clicks.select("user_name", F.lit("timer").alias("kind"),
                           (F.col("ts") + delay_ms).alias("at_ms")).distinct()
    return arrivals.unionByName(timers)


EVENT_TIME_TIMER_SQL = """
SELECT user_name, 'arrival' AS kind, ts AS at_ms FROM page_clicks
WHERE user_name IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT DISTINCT user_name, 'timer', ts + 10000 FROM page_clicks
WHERE user_name IS NOT NULL AND ts IS NOT NULL
"""


def processing_time_timer(spark: SparkSession, data_dir: str,
                          delay_seconds: int = 10) -> DataFrame:
    """The same on processing time: arrivals at ``ingest_ts`` and one timer
    per distinct (user, ingest_ts + delay)."""
    clicks = _clicks_with_user(spark, data_dir).select("user_name", "ingest_ts")
    arrivals = clicks.select("user_name", F.lit("arrival").alias("kind"),
                             F.col("ingest_ts").alias("at_time"))
    timers = clicks.select("user_name", F.lit("timer").alias("kind"),
                           (F.col("ingest_ts") + F.make_dt_interval(
                               secs=F.lit(delay_seconds))).alias("at_time")).distinct()
    return arrivals.unionByName(timers)


PROCESSING_TIME_TIMER_SQL = """
SELECT user_name, 'arrival' AS kind, ingest_ts AS at_time FROM page_clicks WHERE user_name IS NOT NULL
UNION ALL
SELECT DISTINCT user_name, 'timer', ingest_ts + INTERVAL 10 SECOND FROM page_clicks
WHERE user_name IS NOT NULL
"""


def periodic_user_pv(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Cumulative clicks per user reported ``delay_ms`` after the click that
    armed the timer; the first click after a report re-arms it."""
    clicks = _clicks_with_user(spark, data_dir).where("ts is not null").select(F.col("user_name").alias("key"), "ts")
    return periodic_reports(clicks, delay_ms).select(F.col("key").alias("user_name"), "deadline", "cnt")
