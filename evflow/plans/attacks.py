"""Addresses that try to log in to many accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evflow.functions.time import floor_to
from evflow.operators.ordered import prefix_fold, time_bucket
from evflow.operators.presence import presence_changes, presence_spans
from evflow.sources.tables import login_attempts

WITHIN_MS = 900_000


def suspicious_failures(failures: DataFrame, least_users: int, within_ms: int) -> DataFrame:
    """(ip_address, ts) of failures up to which at least ``least_users`` accounts
    failed from their address in less than ``within_ms``.

    A failure keeps its account among the recent ones for ``within_ms``, so their
    number is a running sum of changes. It is carried between time buckets, and a
    busy address is shared by many tasks.
    """
    changes = presence_changes(presence_spans(failures, ["ip_address"], "user_id", "ts", within_ms), ["ip_address"])
    both = (changes.select("ip_address", F.col("at_ms").alias("ts"), F.lit(0).alias("kind"), "change")
            .unionByName(failures.select("ip_address", "ts", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("change"))))
    counted = prefix_fold(both, ["ip_address"], ["ts", "kind"], time_bucket("ts"), {"users": ("sum", F.col("change"))})
    return counted.where((F.col("kind") == 1) & (F.col("users") >= least_users)).select("ip_address", "ts")


def attack_spans(suspicious: DataFrame, within_ms: int) -> DataFrame:
    """(ip_address, first_ts, last_ts) of suspicious failures that follow each
    other in less than ``within_ms``. Those of one cell of that length always do,
    so an address brings one row per cell."""
    cells = suspicious.groupBy("ip_address", floor_to("ts", within_ms).alias("cell")).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    in_order = Window.partitionBy("ip_address").orderBy("cell")
    gap = F.col("first_ts") - F.lag("last_ts").over(in_order)
    cells = cells.withColumn("start", F.when(gap.isNull() | (gap >= within_ms), F.col("first_ts")))
    return (cells.withColumn("attack", F.max("start").over(in_order)).groupBy("ip_address", "attack")
            .agg(F.max("last_ts").alias("last_ts")).withColumnRenamed("attack", "first_ts"))


def address_attack_report(spark: SparkSession, data_dir: str, least_users: int = 3, within_ms: int = WITHIN_MS) -> DataFrame:
    """Attacks on accounts: addresses from which logins to ``least_users`` or more
    accounts fail within 15 minutes, with the failures, the accounts tried, and
    those that the address got into afterwards."""
    attempts = (login_attempts(spark, data_dir).where("ts is not null and ip_address is not null and event_type in ('fail', 'success')")
                .dropDuplicates(["attempt_id"]).select("ip_address", "user_id", "event_type", "ts"))
    failures = attempts.where("event_type = 'fail'")
    attacks = attack_spans(suspicious_failures(failures, least_users, within_ms), within_ms)
    cells = F.sequence(floor_to(F.col("first_ts") - within_ms, within_ms), floor_to(F.col("last_ts") + within_ms, within_ms), F.lit(within_ms))
    near = (attempts.withColumn("cell", floor_to("ts", within_ms)).join(attacks.withColumn("cell", F.explode(cells)), ["ip_address", "cell"])
            .where((F.col("ts") > F.col("first_ts") - within_ms) & (F.col("ts") < F.col("last_ts") + within_ms)))
    covered = (F.col("event_type") == "fail") & (F.col("ts") <= F.col("last_ts"))
    users = near.groupBy("ip_address", "first_ts", "last_ts", "user_id").agg(
        F.count_if(covered).alias("failures"), F.min(F.when(covered, F.col("ts"))).alias("failed"),
        F.max(F.when(F.col("event_type") == "success", F.col("ts"))).alias("entered"))
    return (users.where("failures > 0").groupBy("ip_address", "first_ts", "last_ts")
            .agg(F.sum("failures").alias("failures"), F.count("*").alias("users_tried"), F.count_if(F.col("entered") > F.col("failed")).alias("users_entered")))


ADDRESS_ATTACK_REPORT_SQL = """
WITH l AS (SELECT DISTINCT attempt_id, ip_address AS ip, user_id AS u, event_type AS e, ts FROM login_attempts
           WHERE ts IS NOT NULL AND ip_address IS NOT NULL),
f AS (SELECT * FROM l WHERE e = 'fail'),
s AS (SELECT f.attempt_id, f.ip, f.ts FROM f JOIN f g ON g.ip = f.ip AND g.ts <= f.ts AND g.ts > f.ts - 900000
      GROUP BY ALL HAVING count(DISTINCT g.u) >= 3),
g AS (SELECT ip, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, attempt_id) < 900000 THEN 0 ELSE 1 END AS new, attempt_id FROM s),
n AS (SELECT ip, ts, sum(new) OVER (PARTITION BY ip ORDER BY ts, attempt_id) AS attack FROM g),
t AS (SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts FROM n GROUP BY ip, attack),
c AS (SELECT t.*, f.u, f.ts FROM t JOIN f ON f.ip = t.ip AND f.ts > first_ts - 900000 AND f.ts <= last_ts),
i AS (SELECT DISTINCT c.ip, c.first_ts, c.u FROM c JOIN l ON l.ip = c.ip AND l.u = c.u AND l.e = 'success' AND l.ts > c.ts AND l.ts < c.last_ts + 900000)
SELECT c.ip AS ip_address, first_ts, last_ts, count(*) AS failures, count(DISTINCT c.u) AS users_tried,
       (SELECT count(*) FROM i WHERE i.ip = c.ip AND i.first_ts = c.first_ts) AS users_entered
FROM c GROUP BY c.ip, first_ts, last_ts
"""
