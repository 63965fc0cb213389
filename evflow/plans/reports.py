"""Reports that combine clicks, logins, actions and orders of a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.time import DAY_MS
from evflow.operators.joins import interval_join, latest_before
from evflow.operators.ordered import prefix_fold, time_bucket
from evflow.plans.patterns import PAY_WITHIN_MS, order_timeouts
from evflow.session import scratch_path
from evflow.sinks.tables import replace_parts
from evflow.sources.tables import login_attempts, order_events, page_clicks, user_actions

ORDERS_WITHIN_MS = 900_000


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages lead to orders: for each URL, the orders whose user viewed it
    last before ordering, and how many of them were paid in time. Orders of
    users who viewed nothing before are in the row without a URL."""
    events = order_events(spark, data_dir).dropDuplicates(["event_id"])
    orders = order_timeouts(events, PAY_WITHIN_MS).select(F.col("user_id").alias("user_name"), F.col("create_ts").alias("ts"), "status")
    views = page_clicks(spark, data_dir).where("url is not null and ts is not null and user_name is not null")
    sources = latest_before(orders, views, "user_name", "ts", F.col("url"), "click_id", "url")
    return sources.groupBy("url").agg(F.count("*").alias("orders"), F.count_if(F.col("status") == "paid").alias("paid"))


ORDER_CLICK_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, order_id, event_type, ts FROM order_events WHERE ts IS NOT NULL),
o AS (SELECT c.event_id, c.user_id, c.ts, EXISTS (
        SELECT 1 FROM e p WHERE p.event_type = 'pay' AND p.order_id = c.order_id AND p.ts - c.ts < 900000
                            AND (p.ts > c.ts OR (p.ts = c.ts AND p.event_id > c.event_id))) AS paid
      FROM e c WHERE c.event_type = 'create'),
s AS (SELECT o.event_id, any_value(o.paid) AS paid, max(struct_pack(t := k.ts, i := k.click_id, u := k.url)).u AS url
      FROM o LEFT JOIN page_clicks k ON k.user_name = o.user_id AND k.ts <= o.ts AND k.url IS NOT NULL
      GROUP BY o.event_id)
SELECT url, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid FROM s GROUP BY url
"""


def account_takeover_alerts(spark: SparkSession, data_dir: str, least_fails: int = 3) -> DataFrame:
    """Successful logins right after ``least_fails`` or more failures: how many
    failures, from how many addresses, and the user's orders in the 15 minutes
    after, to find accounts that someone guessed their way into.

    The last attempt that didn't fail names the run of failures behind it. It
    is a running maximum per user, so a run may be of any length and cross any
    bucket, and its failures are counted by grouping.
    """
    attempts = login_attempts(spark, data_dir).where("ts is not null").dropDuplicates(["attempt_id"])
    failed = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    attempts = attempts.select("attempt_id", "user_id", "ip_address", "event_type", "ts", F.when(~failed, F.struct("ts", "attempt_id")).alias("other"))
    runs = prefix_fold(attempts, ["user_id"], ["ts", "attempt_id"], time_bucket("ts"), {"run": ("max", F.col("other"))}, inclusive=False)
    runs = runs.withColumn("run", F.coalesce("run.attempt_id", F.lit(-1)))
    fails = (runs.where(failed).groupBy("user_id", "run").agg(F.count("*").alias("fails"), F.countDistinct("ip_address").alias("fail_ips"))
             .where(F.col("fails") >= least_fails))
    alerts = (runs.where("event_type = 'success'").join(fails, ["user_id", "run"])
              .select("attempt_id", "user_id", F.col("ts").alias("login_ts"), "ip_address", "fails", "fail_ips"))
    creates = (order_events(spark, data_dir).where("ts is not null and event_type = 'create'").dropDuplicates(["event_id"])
               .select(F.col("user_id").alias("buyer"), F.col("ts").alias("order_ts")))
    orders = (interval_join(alerts.select("attempt_id", "user_id", "login_ts"), creates, "user_id", "buyer", "login_ts", "order_ts", 0, ORDERS_WITHIN_MS - 1)
              .groupBy("attempt_id").agg(F.count("*").alias("orders")))
    return alerts.join(orders, "attempt_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT attempt_id, user_id, ip_address, event_type, ts FROM login_attempts WHERE ts IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN event_type = 'fail' THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY ts, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM a),
f AS (SELECT user_id, coalesce(run, 0) AS run, count(*) AS fails, count(DISTINCT ip_address) AS fail_ips
      FROM n WHERE event_type = 'fail' GROUP BY 1, 2 HAVING count(*) >= 3),
o AS (SELECT DISTINCT event_id, user_id, ts FROM order_events WHERE event_type = 'create' AND ts IS NOT NULL)
SELECT s.attempt_id, s.user_id, s.ts AS login_ts, s.ip_address, f.fails, f.fail_ips,
       (SELECT count(*) FROM o WHERE o.user_id = s.user_id AND o.ts >= s.ts AND o.ts < s.ts + 900000) AS orders
FROM n s JOIN f ON f.user_id = s.user_id AND f.run = coalesce(s.run, 0) WHERE s.event_type = 'success'
"""


def daily_activity(clicks: DataFrame, actions: DataFrame, attempts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per user and UTC day with any activity; a record given twice
    counts once, and records without a time or user are ignored."""
    counts = ["clicks", "urls", "actions", "logins", "failed_logins", "orders", "paid_orders"]

    def part(table, record, user, **measures):
        rows = table.where(F.col("ts").isNotNull() & F.col(user).isNotNull()).dropDuplicates([record])
        day = F.col("ts") - F.pmod("ts", F.lit(DAY_MS))
        return (rows.groupBy(F.col(user).alias("user_id"), day.alias("day_ms")).agg(*[m.alias(name) for name, m in measures.items()])
                .select("user_id", "day_ms", *[F.col(c) if c in measures else F.lit(0).cast("bigint").alias(c) for c in counts]))

    kind = F.col("event_type")
    order_of = lambda wanted: F.countDistinct(F.when(kind == wanted, F.col("order_id")))
    parts = [part(clicks, "click_id", "user_name", clicks=F.count("*"), urls=F.countDistinct("url")),
             part(actions, "action_id", "user_id", actions=F.count("*")),
             part(attempts, "attempt_id", "user_id", logins=F.count_if(kind == "success"), failed_logins=F.count_if(kind == "fail")),
             part(events, "event_id", "user_id", orders=order_of("create"), paid_orders=order_of("pay"))]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return (rows.groupBy("user_id", "day_ms").agg(*[F.sum(c).alias(c) for c in counts])
            .select("user_id", F.timestamp_millis("day_ms").alias("day"), *counts))


def user_daily_activity(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the daily activity of every user into a table with one folder per
    day, as the base for reports, and return the table. A rerun replaces the
    days it computes. ``table`` is a folder; without one, the run makes its own."""
    table = table or scratch_path(spark, "daily-activity")
    rows = daily_activity(page_clicks(spark, data_dir), user_actions(spark, data_dir), login_attempts(spark, data_dir), order_events(spark, data_dir))
    replace_parts(rows.withColumn("of_day", F.date_format("day", "yyyy-MM-dd")), table, "of_day")
    return spark.read.schema(rows.schema).parquet(table).select(rows.columns)


USER_DAILY_ACTIVITY_SQL = """
WITH k AS (SELECT DISTINCT click_id, user_name AS u, url, ts FROM page_clicks),
a AS (SELECT DISTINCT action_id, user_id AS u, ts FROM user_actions),
l AS (SELECT DISTINCT attempt_id, user_id AS u, event_type AS e, ts FROM login_attempts),
o AS (SELECT DISTINCT event_id, user_id AS u, event_type AS e, order_id, ts FROM order_events),
r AS (SELECT u, ts, 1 AS c, url, 0 AS a, NULL AS l, NULL AS o, NULL AS p FROM k
      UNION ALL SELECT u, ts, 0, NULL, 1, NULL, NULL, NULL FROM a
      UNION ALL SELECT u, ts, 0, NULL, 0, e, NULL, NULL FROM l
      UNION ALL SELECT u, ts, 0, NULL, 0, NULL, CASE WHEN e = 'create' THEN order_id END, CASE WHEN e = 'pay' THEN order_id END FROM o)
SELECT u AS user_id, epoch_ms(ts - (((ts % 86400000) + 86400000) % 86400000)) AS day, CAST(sum(c) AS BIGINT) AS clicks, count(DISTINCT url) AS urls,
       CAST(sum(a) AS BIGINT) AS actions, count(*) FILTER (WHERE l = 'success') AS logins, count(*) FILTER (WHERE l = 'fail') AS failed_logins,
       count(DISTINCT o) AS orders, count(DISTINCT p) AS paid_orders
FROM r WHERE ts IS NOT NULL AND u IS NOT NULL GROUP BY 1, 2
"""
