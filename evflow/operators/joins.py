"""Two-stream joins: window join, window cogroup, interval join and
rule matching against a small broadcast rule set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evflow.functions.time import floor_to
from evflow.operators.broadcast import broadcast_if_small
from evflow.operators.ordered import prefix_fold, time_bucket


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Both sides also join on a time bucket as wide as the interval: a right
    row sits in one bucket and a left row is copied into the (at most two)
    buckets its interval touches. Every pair is found exactly once, and a
    hot key is split by time instead of pairing all its rows.
    """
    width = upper_ms - lower_ms + 1
    r = right.withColumn("_jb", (floor_to(right_ts, width) / width).cast("bigint"))
    lo = (floor_to(F.col(left_ts) + lower_ms, width) / width).cast("bigint")
    hi = (floor_to(F.col(left_ts) + upper_ms, width) / width).cast("bigint")
    lft = left.withColumn("_jb", F.explode(F.sequence(lo, hi)))
    cond = [lft[left_key] == r[right_key], lft["_jb"] == r["_jb"],
            r[right_ts] >= lft[left_ts] + lower_ms, r[right_ts] <= lft[left_ts] + upper_ms]
    return lft.join(r, cond, "inner").drop(lft["_jb"]).drop(r["_jb"])


def latest_before(rows: DataFrame, facts: DataFrame, key: str, at: str, fact: Column, tie: str, name: str = "latest") -> DataFrame:
    """Attach to each row the latest fact of its key at or before its time.

    Both sides have ``key`` and ``at`` (epoch ms); of facts at the same time the
    one with the largest ``tie`` counts. ``fact`` is what is attached as
    ``name``, null where there is none. Both sides are ordered together by time
    bucket, so a busy key is shared by many tasks and no pair is formed.
    """
    columns = rows.columns
    entry = F.struct(F.col(at), F.col(tie), fact.alias("fact"))
    both = (facts.select(key, at, F.lit(0).alias("_kind"), entry.alias("_fact"))
            .unionByName(rows.select(key, at, F.lit(1).alias("_kind"), F.struct(*[F.col(c) for c in columns]).alias("_row")), allowMissingColumns=True))
    found = prefix_fold(both, [key], [at, "_kind"], time_bucket(at), {"_latest": ("max", F.col("_fact"))})
    return found.where("_kind = 1").select(*[F.col("_row")[c].alias(c) for c in columns], F.col("_latest.fact").alias(name))


def active_intervals(rules: DataFrame, valid_from: str = "valid_from",
                     tie: str = "rule_id") -> DataFrame:
    """Give each rule the span during which it is the newest: from its
    ``valid_from`` to the next rule's (ties go to the larger ``tie``).

    Runs over the (small, size-checked) rule table only.
    """
    w = Window.orderBy(F.col(valid_from), F.col(tie))
    return rules.withColumn("valid_to", F.lead(valid_from).over(w))


def match_rules(pairs: DataFrame, rules: DataFrame, at: str, newest_only: bool,
                first: str = "prev_action", second: str = "action") -> DataFrame:
    """Join action pairs with the rules active at time ``at``.

    With ``newest_only`` only the newest published rule is active, else
    every rule published at or before ``at``. Comparisons are exact and a
    null action never matches.
    """
    if newest_only:
        rules = active_intervals(rules)
    rules = broadcast_if_small(rules)
    cond = [pairs[first] == rules["action1"], pairs[second] == rules["action2"],
            rules["valid_from"] <= pairs[at]]
    if newest_only:
        cond.append(rules["valid_to"].isNull() | (pairs[at] < rules["valid_to"]))
    return pairs.join(rules, cond, "inner")


def tagged_union(left: DataFrame, right: DataFrame, tag: str = "_side") -> DataFrame:
    """Union two differently shaped inputs with a side tag."""
    return (left.withColumn(tag, F.lit("left"))
            .unionByName(right.withColumn(tag, F.lit("right")), allowMissingColumns=True))


def side_list(values: Column, side: Column, which: str) -> Column:
    """Sorted list of one side's values in a cogroup (empty, never null)."""
    return F.sort_array(F.collect_list(F.when(side == which, values)))
