"""Joins between the click, order, login and action streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.time import floor_to
from evflow.operators.joins import interval_join, match_rules, side_list, tagged_union
from evflow.operators.ordered import id_bucket, previous_row
from evflow.sources.tables import (action_rules, login_attempts, order_events,
                                   page_clicks, user_actions)


def _pays(spark: SparkSession, data_dir: str) -> DataFrame:
    return (order_events(spark, data_dir)
            .where((F.col("event_type") == "pay") & F.col("ts").isNotNull())
            .select("event_id", "user_id", F.col("ts").alias("pay_ts")))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return (page_clicks(spark, data_dir)
            .where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
            .select("click_id", "user_name", "url", F.col("ts").alias("click_ts")))


def window_join_clicks_orders(spark: SparkSession, data_dir: str,
                              size_ms: int = 5_000) -> DataFrame:
    """Every (payment event, click) pair of one user inside the same
    tumbling window: an equi-join on (user, window start)."""
    pays = _pays(spark, data_dir).withColumn("ws", floor_to("pay_ts", size_ms))
    clicks = _clicks(spark, data_dir).withColumn("ws", floor_to("click_ts", size_ms))
    j = pays.join(clicks, (pays["user_id"] == clicks["user_name"]) & (pays["ws"] == clicks["ws"]))
    return j.select("user_id", F.timestamp_millis(pays["ws"]).alias("window_start"),
                    "event_id", "pay_ts", "click_id", "click_ts")


WINDOW_JOIN_CLICKS_ORDERS_SQL = """
WITH p AS (SELECT event_id, user_id, ts AS pay_ts, ts - (((ts % 5000) + 5000) % 5000) AS ws
           FROM order_events WHERE event_type = 'pay' AND ts IS NOT NULL),
c AS (SELECT click_id, user_name, ts AS click_ts, ts - (((ts % 5000) + 5000) % 5000) AS ws
      FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL)
SELECT user_id, epoch_ms(p.ws) AS window_start, event_id, pay_ts, click_id, click_ts
FROM p JOIN c ON p.user_id = c.user_name AND p.ws = c.ws
"""


def window_cogroup_clicks_orders(spark: SparkSession, data_dir: str,
                                 size_ms: int = 5_000) -> DataFrame:
    """Per user and tumbling window: the sorted payment times and click
    times; either list may be empty."""
    pays = _pays(spark, data_dir).select("user_id", F.col("pay_ts").alias("t"))
    clicks = _clicks(spark, data_dir).select(F.col("user_name").alias("user_id"),
                                             F.col("click_ts").alias("t"))
    both = tagged_union(pays, clicks).withColumn("ws", floor_to("t", size_ms))
    g = both.groupBy("user_id", "ws").agg(
        side_list(F.col("t"), F.col("_side"), "left").alias("pay_ts_list"),
        side_list(F.col("t"), F.col("_side"), "right").alias("click_ts_list"))
    return g.select("user_id", F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + size_ms).alias("window_end"),
                    "pay_ts_list", "click_ts_list")


WINDOW_COGROUP_CLICKS_ORDERS_SQL = """
WITH u AS (SELECT user_id, ts, 'p' AS side FROM order_events WHERE event_type = 'pay' AND ts IS NOT NULL
           UNION ALL SELECT user_name, ts, 'c' FROM page_clicks WHERE ts IS NOT NULL AND user_name IS NOT NULL)
SELECT user_id, epoch_ms(ts - (((ts % 5000) + 5000) % 5000)) AS window_start,
       epoch_ms(ts - (((ts % 5000) + 5000) % 5000) + 5000) AS window_end,
       coalesce(list_sort(list(ts) FILTER (WHERE side = 'p')), []) AS pay_ts_list,
       coalesce(list_sort(list(ts) FILTER (WHERE side = 'c')), []) AS click_ts_list
FROM u GROUP BY user_id, ts - (((ts % 5000) + 5000) % 5000)
"""


def interval_join_orders_clicks(spark: SparkSession, data_dir: str, lower_ms: int = -5_000,
                                upper_ms: int = 10_000) -> DataFrame:
    """Each order creation with the same user's clicks from 5 s before to
    10 s after it (both bounds inclusive)."""
    creates = (order_events(spark, data_dir)
               .where((F.col("event_type") == "create") & F.col("ts").isNotNull())
               .select("event_id", "order_id", "user_id", F.col("ts").alias("order_ts")))
    j = interval_join(creates, _clicks(spark, data_dir), "user_id", "user_name",
                      "order_ts", "click_ts", lower_ms, upper_ms)
    return j.select("event_id", "order_id", "user_id", "order_ts", "click_id", "url", "click_ts")


INTERVAL_JOIN_ORDERS_CLICKS_SQL = """
SELECT o.event_id, o.order_id, o.user_id, o.ts AS order_ts, c.click_id, c.url, c.ts AS click_ts
FROM order_events o JOIN page_clicks c
  ON o.user_id = c.user_name AND c.ts BETWEEN o.ts - 5000 AND o.ts + 10000
WHERE o.event_type = 'create' AND o.ts IS NOT NULL AND c.ts IS NOT NULL
"""


def full_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful login paired with every order creation of the same
    user, whatever their times (an inner join over the full history)."""
    logins = (login_attempts(spark, data_dir).where(F.col("event_type") == "success")
              .select("user_id", "attempt_id", F.col("ts").alias("login_ts")))
    creates = (order_events(spark, data_dir).where(F.col("event_type") == "create")
               .select("user_id", "event_id", F.col("ts").alias("order_ts")))
    return logins.join(creates, "user_id").select("user_id", "attempt_id", "login_ts",
                                                   "event_id", "order_ts")


FULL_HISTORY_JOIN_SQL = """
SELECT l.user_id, l.attempt_id, l.ts AS login_ts, o.event_id, o.ts AS order_ts
FROM login_attempts l JOIN order_events o ON l.user_id = o.user_id
WHERE l.event_type = 'success' AND o.event_type = 'create'
"""


def action_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action (except a user's first) with the user's previous action
    in arrival order."""
    actions = user_actions(spark, data_dir).select("action_id", "user_id", "action", "ingest_ts")
    out = previous_row(actions, ["user_id"], ["action_id"], id_bucket("action_id"),
                       {"action": "action"})
    return out.where(F.col("prev").isNotNull()).withColumn("prev_action",
                                                          F.col("prev.action")).drop("prev")


def _rule_match(spark: SparkSession, data_dir: str, newest_only: bool) -> DataFrame:
    pairs = action_pairs(spark, data_dir)
    rules = action_rules(spark, data_dir)
    m = match_rules(pairs, rules, "ingest_ts", newest_only)
    return m.select("action_id", "user_id", "prev_action", "action", "rule_id")


def behavior_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive action pairs matching the newest rule at their arrival
    time; the small rule set is broadcast to every task."""
    return _rule_match(spark, data_dir, True)


def behavior_rule_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive action pairs matching any rule published so far."""
    return _rule_match(spark, data_dir, False)


_PAIRS_SQL = """
WITH a AS (SELECT action_id, user_id, action, ingest_ts,
                  lag(action) OVER (PARTITION BY user_id ORDER BY action_id) AS prev_action,
                  row_number() OVER (PARTITION BY user_id ORDER BY action_id) AS rn
           FROM user_actions)
"""

BEHAVIOR_RULE_MATCH_SQL = _PAIRS_SQL + """,
r AS (SELECT rule_id, action1, action2, valid_from,
             lead(valid_from) OVER (ORDER BY valid_from, rule_id) AS valid_to FROM action_rules)
SELECT a.action_id, a.user_id, a.prev_action, a.action, r.rule_id
FROM a JOIN r ON a.prev_action = r.action1 AND a.action = r.action2
  AND r.valid_from <= a.ingest_ts AND (r.valid_to IS NULL OR a.ingest_ts < r.valid_to)
WHERE a.rn > 1
"""

BEHAVIOR_RULE_MATCH_ALL_SQL = _PAIRS_SQL + """
SELECT a.action_id, a.user_id, a.prev_action, a.action, r.rule_id
FROM a JOIN action_rules r ON a.prev_action = r.action1 AND a.action = r.action2
  AND r.valid_from <= a.ingest_ts
WHERE a.rn > 1
"""


def action_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each action follows each other action within a user's
    arrival order (a behaviour transition table, the basis for choosing
    behaviour rules). A user's first action has no predecessor and is not
    counted; null actions are kept as their own value."""
    pairs = action_pairs(spark, data_dir)
    return pairs.groupBy("prev_action", "action").agg(F.count(F.lit(1)).alias("cnt"))


ACTION_TRANSITION_COUNTS_SQL = _PAIRS_SQL + """
SELECT prev_action, action, count(*) AS cnt FROM a WHERE rn > 1 GROUP BY prev_action, action
"""
