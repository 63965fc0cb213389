"""Top-N per group.

A ``row_number() <= n`` filter over a window partitioned by the group lets
Spark plan a ``WindowGroupLimit``: each map task keeps only its local top n
per group before the shuffle, so a hot group sends at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` with their rank.

    ``order`` must be a total order inside a group (add the key as the last
    tie-breaker) for the result to be deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n))


def global_top_n(df: DataFrame, order: Sequence[Column], n: int,
                 rank_name: str = "row_num") -> DataFrame:
    """The first ``n`` rows overall, ranked 1..n.

    Planned as a take-ordered (per-partition top n, then a merge of at most
    n rows per partition); the final numbering runs over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))
