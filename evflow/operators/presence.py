"""How many members are present at a time, when every sign of a member holds
for a while: visitors on a site, or accounts that failed to log in lately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evflow.functions.time import floor_to


def presence_spans(rows: DataFrame, keys: Sequence[str], member: str, at: str, hold_ms: int) -> DataFrame:
    """Spans ``[start_ms, end_ms)`` in which members are present under their keys.

    A row keeps its member present from ``at`` until ``hold_ms`` later. Spans of a
    member never overlap, so the spans that hold an instant count each member
    once. Rows of a member within one cell of ``hold_ms`` always touch, so they
    are reduced to their first and last time before the shuffle: a member brings
    one row per cell, however many signs it gives.
    """
    cells = rows.groupBy(*keys, member, floor_to(at, hold_ms).alias("_cell")).agg(F.min(at).alias("start_ms"), F.max(at).alias("_last"))
    following = F.lead("start_ms").over(Window.partitionBy(*keys, member).orderBy("_cell"))
    return cells.select(*keys, "start_ms", F.least(F.col("_last") + hold_ms, following).alias("end_ms"))


def presence_changes(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """By how much the number of members present changes (``change``) at each
    time ``at_ms``. The sum of all changes up to a time is the number then."""
    steps = F.inline(F.array(F.struct(F.col("start_ms").alias("at_ms"), F.lit(1).alias("change")), F.struct(F.col("end_ms").alias("at_ms"), F.lit(-1).alias("change"))))
    return spans.select(*keys, steps).groupBy(*keys, "at_ms").agg(F.sum("change").alias("change"))
