"""User-defined functions for SQL users.

The jobs use built-in expressions (JVM-side, code-generated); these
registrations expose the same logic to SQL text: a scalar string hash, a
table function that splits URLs, and a weighted-average aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import IntegerType, LongType


def _java_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pandas_udf(IntegerType())
def string_hash_udf(names: pd.Series) -> pd.Series:
    """Signed 32-bit 31-multiplier hash over UTF-16 code units (vectorised
    over an Arrow batch; null stays null)."""
    return names.map(lambda s: None if s is None else _java_hash(s)).astype("Int32")


@pandas_udf(LongType())
def weighted_avg_udf(values: pd.Series, weights: pd.Series) -> int | None:
    """floor(sum(v * w) / sum(w)); null when the weights total 0."""
    mask = values.notna() & weights.notna()
    v = values[mask].astype(object)
    w = weights[mask].astype(object)
    den = int(np.sum(w)) if len(w) else 0
    if den == 0:
        return None
    return int(sum(int(a) * int(b) for a, b in zip(v, w))) // den


class SplitPieces:
    """Table function: one row per '?'-separated piece and its length, with
    the classic split rules (trailing empty pieces dropped)."""

    def eval(self, text: str | None):
        if text is None:
            return
        pieces = text.split("?")
        if text != "":
            while pieces and pieces[-1] == "":
                pieces.pop()
        for piece in pieces:
            yield piece, len(piece)


def register_all(spark: SparkSession) -> None:
    """Register ``my_hash``, ``weighted_avg`` and ``my_split`` for SQL."""
    spark.udf.register("my_hash", string_hash_udf)
    spark.udf.register("weighted_avg", weighted_avg_udf)
    spark.udtf.register("my_split", udtf(SplitPieces, returnType="word: string, length: int"))
