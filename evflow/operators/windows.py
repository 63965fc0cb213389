"""Event-time windows over epoch-millisecond columns.

Windows are aligned to the epoch and half-open, ``[start, end)``. Bounds are
computed as BIGINT milliseconds (exact integer arithmetic) and converted to
timestamps only for output, so grouping happens on longs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evflow.functions.time import floor_to

START = "window_start_ms"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tumbling_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds ``ts_ms``."""
    return floor_to(_c(ts_ms), size_ms)


def sliding_starts(ts_ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts_ms``.

    Windows start at every multiple of ``slide_ms``; each holds the times in
    ``[start, start + size_ms)``. The array is built from plain arithmetic
    (no lambda), so it stays inside whole-stage code generation.
    """
    ts = _c(ts_ms)
    last = floor_to(ts, slide_ms)
    k = -(-size_ms // slide_ms)
    starts = [last - i * slide_ms for i in range(k)]
    if size_ms % slide_ms:
        starts = [starts[0]] + [F.when(s + size_ms > ts, s) for s in starts[1:]]
        return F.array_compact(F.array(*starts))
    return F.array(*starts)


def assign_tumbling(df: DataFrame, ts_ms: str, size_ms: int, name: str = START) -> DataFrame:
    return df.withColumn(name, tumbling_start(ts_ms, size_ms))


def assign_sliding(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int,
                   name: str = START) -> DataFrame:
    """One row per (input row, window holding it)."""
    if slide_ms == size_ms:
        return assign_tumbling(df, ts_ms, size_ms, name)
    return df.withColumn(name, F.explode(sliding_starts(ts_ms, size_ms, slide_ms)))


def assign_cumulating(df: DataFrame, ts_ms: str, step_ms: int, size_ms: int,
                      name_start: str = START, name_end: str = "window_end_ms") -> DataFrame:
    """Cumulating windows: each period ``[p, p + size)`` has windows
    ``[p, p + step)``, ``[p, p + 2 step)``, ... ``[p, p + size)``; a row is
    in every window of its period whose end lies after it."""
    ts = F.col(ts_ms)
    p = floor_to(ts, size_ms)
    k = -(-size_ms // step_ms)
    ends = [F.least(p + i * step_ms, p + size_ms) for i in range(1, k + 1)]
    ends = F.array_compact(F.array(*[F.when(e > ts, e) for e in ends[:-1]], ends[-1]))
    return (df.withColumn(name_start, p)
            .withColumn(name_end, F.explode(ends)))


def bounds(start_ms: Column | str, size_ms: int,
           names: tuple[str, str] = ("window_start", "window_end")) -> list[Column]:
    """``window_start`` and ``window_end`` timestamp columns for output."""
    s = _c(start_ms)
    return [F.timestamp_millis(s).alias(names[0]),
            F.timestamp_millis(s + size_ms).alias(names[1])]


def window_counts(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                  slide_ms: int | None = None, count_col: Column | None = None,
                  name: str = "cnt") -> DataFrame:
    """Rows (or non-null ``count_col`` values) per key and window.

    Returns the keys, ``window_start_ms`` and ``name``. The count runs as a
    partial (map-side) aggregate before the shuffle on (keys, window).
    """
    slide_ms = slide_ms or size_ms
    w = assign_sliding(df, ts_ms, size_ms, slide_ms)
    agg = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return w.groupBy(*keys, START).agg(agg.alias(name))


def window_distinct(df: DataFrame, key: str, ts_ms: str, size_ms: int, slide_ms: int,
                    name: str = "uv") -> DataFrame:
    """Exact number of distinct values of ``key`` in each sliding window.

    Time is cut into steps that no window bound divides. A key's steps within a
    stretch of time are the bits of one number, so a task holds one row per key
    and stretch, not one per key and window. Windows of more than 32 steps are
    counted from rows per key and window.
    """
    step = gcd(size_ms, slide_ms)
    steps = size_ms // step
    if steps > 32:
        per_key = window_counts(df, [key], ts_ms, size_ms, slide_ms)
        return per_key.groupBy(START).agg(F.count(F.lit(1)).alias(name))
    # The windows that start in a stretch reach ``steps - 1`` steps into the next one.
    starts = 65 - steps
    stretch = floor_to(F.col(ts_ms), starts * step)
    bit = ((F.col(ts_ms) - stretch) / step).cast("int")
    seen = F.array(F.struct(stretch.alias("at"), bit.alias("bit")),
                   F.when(bit < steps - 1, F.struct((stretch - starts * step).alias("at"),
                                                    (bit + starts).alias("bit"))))
    seen = df.select(key, F.explode(seen).alias("seen")).where("seen is not null").select(key, "seen.*")
    bits = seen.groupBy(key, "at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    windows = reduce(Column.bitwiseOR, [F.shiftrightunsigned("bits", i) for i in range(steps)])
    alike = bits.groupBy("at", windows.alias("windows")).agg(F.count(F.lit(1)).alias("keys"))
    each = alike.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(starts - 1)))) \
        .where("shiftrightunsigned(windows, i) & 1 = 1")
    return each.withColumn(START, F.col("at") + F.col("i") * step).where(F.pmod(START, F.lit(slide_ms)) == 0) \
        .groupBy(START).agg(F.sum("keys").alias(name))
