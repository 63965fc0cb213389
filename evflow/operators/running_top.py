"""The first places of a ranking after every event, as a changelog.

Keys are ranked by a count that never falls, so a key outside the first places
can only come in with an event of its own. The first places of a stretch of
events, with each key's latest count, are therefore all that later stretches
need to know. Stretches are ranges of the arrival id:

1. the first places at the end of every stretch, from counts per stretch;
2. a fold of these few rows gives every stretch the ranking it starts with;
3. each stretch goes through its own events that can reach a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evflow.operators.ordered import prefix_fold
from evflow.operators.ranking import top_n
from evflow.operators.sequential import GroupFold, fold_sorted_groups

PLACES = "array<struct<key:string,cnt:bigint>>"


def _placed(places: list[tuple[str, int]], key: str, cnt: int, n: int) -> list[tuple[str, int]]:
    """The ranking after ``key`` has reached ``cnt``."""
    rest = [p for p in places if p[0] != key]
    return sorted([*rest, (key, cnt)], key=lambda p: (-p[1], p[0].encode()))[:n]


class _Carry(GroupFold):
    """The ranking at the start of each stretch."""

    def __init__(self, n: int):
        self.n = n

    def start(self, key):
        return None, [], []

    def rows(self, key, state, cols):
        now, before, places = state
        out = []
        for stretch, name, cnt in zip(cols["stretch"].tolist(), cols["key"].tolist(), cols["cnt"].tolist()):
            if stretch != now:
                now, before = stretch, places
                out.append((stretch, [{"key": k, "cnt": c} for k, c in before]))
            places = _placed(places, name, cnt, self.n)
        return (now, before, places), out


class _Changes(GroupFold):
    """Every change of a place within a stretch."""

    def __init__(self, n: int):
        self.n = n

    def start(self, key):
        return None

    def rows(self, key, places, cols):
        if places is None:
            places = [(p["key"], int(p["cnt"])) for p in cols["places"][0]]
        out = []
        for at, name, cnt in zip(cols["at"].tolist(), cols["key"].tolist(), cols["cnt"].tolist()):
            new = _placed(places, name, cnt, self.n)
            if new == places:
                continue
            for place, now in enumerate(new):
                old = places[place] if place < len(places) else None
                if now != old:
                    if old:
                        out.append((at, "-U", place + 1, *old))
                    out.append((at, "+U" if old else "+I", place + 1, *now))
            places = new
        return places, out


def running_top_changes(events: DataFrame, key: str, order: str, counts: Column, stretch: Column, n: int) -> DataFrame:
    """(at, op, place, key, cnt) for every change of the first ``n`` places.

    An event counts for its ``key`` where ``counts`` is true; larger counts come
    first, then keys in binary order. Events are taken by ``order``, an
    increasing id. ``op`` is +I for a new place, and -U and +U for the old and
    the new holder of a changed one. Events without a key are ignored.
    """
    add = F.when(counts, 1).otherwise(0).cast("bigint")
    events = events.where(F.col(key).isNotNull()).select(F.col(order).alias("at"), F.col(key).alias("key"), add.alias("add"), stretch.alias("stretch"))
    so_far = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    ends = events.groupBy("key", "stretch").agg(F.sum("add").alias("add")).withColumn("cnt", F.sum("add").over(so_far))
    best = top_n(ends.select("stretch", "key", "cnt"), ["stretch"], [F.desc("cnt"), F.asc("key")], n)
    carry = fold_sorted_groups(best.select(F.lit(0).alias("all"), "stretch", "key", "cnt"), ["all"], ["stretch"], _Carry(n),
                               _schema(f"stretch bigint, places {PLACES}"))
    counted = prefix_fold(events, ["key"], ["at"], F.col("stretch"), {"cnt": ("sum", F.col("add"))})
    # A place only ever gets better, so a count below the last place has no effect.
    hopeful = (F.size("places") < n) | (F.col("cnt") >= F.element_at("places", -1)["cnt"])
    rows = counted.join(carry, "stretch").where(hopeful).select("stretch", "at", "key", "cnt", "places")
    return fold_sorted_groups(rows, ["stretch"], ["at", "cnt"], _Changes(n), _schema("at bigint, op string, place int, key string, cnt bigint"))


def _schema(ddl: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl)
