"""Broadcast joins behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size, written as JSON, that a side may have to be shipped to every task.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``max_bytes``.

    The size is summed over ``df`` itself, in all its partitions, so the bound is
    proven rather than assumed. A larger side is returned unmarked and joins by
    shuffle instead.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
