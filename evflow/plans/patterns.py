"""Event-pattern detection: consecutive login failures and order payment
timeouts, per key in event-time order.

Both run on a dense per-key position (skew-safe numbering by time bucket).
Adjacency patterns then look a fixed number of rows ahead inside blocks of
positions with a small halo, so no key is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.time import DAY_MS, HOUR_MS, floor_avg
from evflow.operators.ordered import (drop_frame_columns,
                                      framed_rows, prefix_fold, row_number_by_key,
                                      time_bucket)
from evflow.sources.tables import login_attempts, order_events

PAY_WITHIN_MS = 900_000


def fail_matches(attempts: DataFrame, times: int = 3, fail_value: str = "fail") -> DataFrame:
    """Matches of ``times`` adjacent attempts of one user (ts, attempt_id
    order) whose event_type is exactly ``fail_value``; matches overlap.

    Returns user_id, rn (position of the first attempt) and arrays
    ``attempt_ids``, ``ip_addresses`` and ``ts_list`` in order.
    """
    timed = attempts.where(F.col("ts").isNotNull()) \
        .select("attempt_id", "user_id", "ip_address", "event_type", "ts")
    numbered = row_number_by_key(timed, ["user_id"], ["ts", "attempt_id"],
                                 time_bucket("ts"))
    rows, w, own = framed_rows(numbered, ["user_id"], "rn", 0, times - 1)
    ahead = w.rowsBetween(0, times - 1)
    item = F.struct(F.col("rn"), F.col("event_type"), F.col("attempt_id"),
                    F.col("ip_address"), F.col("ts"))
    seq = F.collect_list(item).over(ahead)
    out = rows.withColumn("_seq", seq).where(own)
    out = drop_frame_columns(out).where(
        (F.size("_seq") == times)
        & F.forall("_seq", lambda x: F.coalesce(x["event_type"] == fail_value, F.lit(False))))
    ordered = F.array_sort("_seq")
    return out.select("user_id", "rn",
                      F.transform(ordered, lambda x: x["attempt_id"]).alias("attempt_ids"),
                      F.transform(ordered, lambda x: x["ip_address"]).alias("ip_addresses"),
                      F.transform(ordered, lambda x: x["ts"]).alias("ts_list"))


def login_fail_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three strictly consecutive failed logins of a user in event-time
    order; one row per (overlapping) match with the three attempts."""
    m = fail_matches(login_attempts(spark, data_dir))
    return m.select("user_id",
                    *[F.col("attempt_ids")[i].alias(f"{p}_id")
                      for i, p in enumerate(("first", "second", "third"))],
                    *[F.col("ts_list")[i].alias(f"{p}_ts")
                      for i, p in enumerate(("first", "second", "third"))])


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same matches, each returned as ordered lists of the attempts."""
    return fail_matches(login_attempts(spark, data_dir)) \
        .select("user_id", "attempt_ids", "ip_addresses", "ts_list")


def daily_login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day of a match's first attempt: matches, distinct
    failed attempts and distinct addresses involved."""
    m = fail_matches(login_attempts(spark, data_dir)).withColumn(
        "day_ms", F.col("ts_list")[0] - F.pmod(F.col("ts_list")[0], F.lit(DAY_MS)))
    flat = m.select("user_id", "day_ms", "rn",
                    F.explode(F.arrays_zip("attempt_ids", "ip_addresses")).alias("a"))
    agg = flat.groupBy("user_id", "day_ms").agg(
        F.countDistinct("rn").alias("matches"),
        F.countDistinct("a.attempt_ids").alias("failed_attempts"),
        F.countDistinct("a.ip_addresses").alias("distinct_ips"))
    return agg.select("user_id", F.timestamp_millis("day_ms").alias("day"), "matches",
                      "failed_attempts", "distinct_ips")


_TRIPLES_SQL = """
WITH a AS (SELECT attempt_id, user_id, ip_address, event_type, ts,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, attempt_id) AS rn
           FROM login_attempts WHERE ts IS NOT NULL),
m AS (SELECT x.user_id, x.rn, x.attempt_id AS i1, y.attempt_id AS i2, z.attempt_id AS i3,
             x.ts AS t1, y.ts AS t2, z.ts AS t3, x.ip_address AS p1, y.ip_address AS p2,
             z.ip_address AS p3
      FROM a x JOIN a y ON y.user_id = x.user_id AND y.rn = x.rn + 1
               JOIN a z ON z.user_id = x.user_id AND z.rn = x.rn + 2
      WHERE x.event_type = 'fail' AND y.event_type = 'fail' AND z.event_type = 'fail')
"""

LOGIN_FAIL_TRIPLES_SQL = _TRIPLES_SQL + """
SELECT user_id, i1 AS first_id, i2 AS second_id, i3 AS third_id, t1 AS first_ts,
       t2 AS second_ts, t3 AS third_ts FROM m
"""

LOGIN_FAIL_RUNS_SQL = _TRIPLES_SQL + """
SELECT user_id, [i1, i2, i3] AS attempt_ids, [p1, p2, p3] AS ip_addresses, [t1, t2, t3] AS ts_list
FROM m
"""

DAILY_LOGIN_FAIL_ALERTS_SQL = _TRIPLES_SQL + """,
f AS (SELECT user_id, rn, t1 - (((t1 % 86400000) + 86400000) % 86400000) AS d,
             unnest([i1, i2, i3]) AS aid, unnest([p1, p2, p3]) AS ip FROM m)
SELECT user_id, epoch_ms(d) AS day, count(DISTINCT rn) AS matches,
       count(DISTINCT aid) AS failed_attempts, count(DISTINCT ip) AS distinct_ips
FROM f GROUP BY user_id, d
"""


def order_timeouts(events: DataFrame, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Each create with the first later pay of its order (in (ts, event_id)
    order); paid when that pay comes less than ``within_ms`` later.

    The first later pay is a running minimum taken in reverse order (a
    suffix fold), bucketed by time so a busy order is spread out.
    """
    timed = events.where(F.col("ts").isNotNull()) \
        .select("event_id", "user_id", "order_id", "event_type", "ts")
    pay = F.when(F.col("event_type") == "pay", F.struct(F.col("ts"), F.col("event_id")))
    rev_bucket = -time_bucket("ts")
    out = prefix_fold(timed, ["order_id"], [F.desc("ts"), F.desc("event_id")], rev_bucket,
                      {"next_pay": ("min", pay)}, inclusive=False)
    creates = out.where(F.col("event_type") == "create")
    paid = F.coalesce(F.col("next_pay.ts") - F.col("ts") < within_ms, F.lit(False))
    return creates.select(
        "order_id", "user_id", F.col("event_id").alias("create_event_id"),
        F.col("ts").alias("create_ts"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("next_pay.event_id")).alias("pay_event_id"),
        F.when(paid, F.col("next_pay.ts")).alias("pay_ts"),
        F.when(~paid, F.col("ts") + within_ms).alias("timeout_ts"))


def order_timeout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and timed-out order creations (timeouts are the side output:
    ``status = 'timeout'``)."""
    return order_timeouts(order_events(spark, data_dir))


ORDER_TIMEOUT_SQL = """
WITH e AS (SELECT * FROM order_events WHERE ts IS NOT NULL),
c AS (SELECT *, row_number() OVER () AS rid FROM e WHERE event_type = 'create'),
p AS (SELECT * FROM e WHERE event_type = 'pay'),
m AS (SELECT c.rid, any_value(c.order_id) AS order_id, any_value(c.user_id) AS user_id,
             any_value(c.event_id) AS cid, any_value(c.ts) AS cts,
             min(struct_pack(t := p.ts, i := p.event_id)) AS fp
      FROM c LEFT JOIN p ON p.order_id = c.order_id
                        AND (p.ts > c.ts OR (p.ts = c.ts AND p.event_id > c.event_id))
      GROUP BY c.rid),
s AS (SELECT *, coalesce(fp.t - cts < 900000, false) AS paid FROM m)
"""

ORDER_TIMEOUT_DETECTION_SQL = ORDER_TIMEOUT_SQL + """
SELECT order_id, user_id, cid AS create_event_id, cts AS create_ts,
       CASE WHEN paid THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN paid THEN fp.i END AS pay_event_id, CASE WHEN paid THEN fp.t END AS pay_ts,
       CASE WHEN NOT paid THEN cts + 900000 END AS timeout_ts
FROM s
"""


def order_timeout_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of creation: creates, paid in time, timed out, paid share."""
    t = order_timeouts(order_events(spark, data_dir))
    agg = t.groupBy((F.col("create_ts") - F.pmod("create_ts", F.lit(HOUR_MS))).alias("h")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timed_out"))
    return agg.select(F.timestamp_millis("h").alias("window_start"), "creates", "paid",
                      "timed_out", (F.col("paid") / F.col("creates")).cast("double")
                      .alias("paid_share"))


ORDER_TIMEOUT_RATE_HOURLY_SQL = ORDER_TIMEOUT_SQL + """
SELECT epoch_ms(cts - (((cts % 3600000) + 3600000) % 3600000)) AS window_start,
       count(*) AS creates, count(*) FILTER (WHERE paid) AS paid,
       count(*) FILTER (WHERE NOT paid) AS timed_out,
       CAST(count(*) FILTER (WHERE paid) AS DOUBLE) / count(*) AS paid_share
FROM s GROUP BY 1
"""


def order_payment_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of creation, for creates paid in time: how many, and the
    mean (integer, floored) and largest time from create to pay in ms."""
    t = order_timeouts(order_events(spark, data_dir)).where(F.col("status") == "paid")
    lat = F.col("pay_ts") - F.col("create_ts")
    agg = t.groupBy((F.col("create_ts") - F.pmod("create_ts", F.lit(HOUR_MS))).alias("h")).agg(
        F.count(F.lit(1)).alias("paid"),
        F.sum(lat.cast("decimal(38,0)")).alias("_s"), F.max(lat).alias("max_latency_ms"))
    return agg.select(F.timestamp_millis("h").alias("window_start"), "paid",
                      floor_avg(F.col("_s"), F.col("paid")).alias("avg_latency_ms"),
                      "max_latency_ms")


ORDER_PAYMENT_LATENCY_HOURLY_SQL = ORDER_TIMEOUT_SQL + """
SELECT epoch_ms(cts - (((cts % 3600000) + 3600000) % 3600000)) AS window_start,
       count(*) AS paid, CAST(sum(fp.t - cts) // count(*) AS BIGINT) AS avg_latency_ms,
       max(fp.t - cts) AS max_latency_ms
FROM s WHERE paid GROUP BY 1
"""
