"""Epoch-millisecond arithmetic and conversions.

Raw event times are BIGINT epoch milliseconds. Window and bucket bounds are
computed with integer arithmetic on those longs (exact, and correct before
1970 because the remainder is taken non-negative) and only converted to
timestamps for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_to(ms: Column | str, size_ms: int) -> Column:
    """Largest multiple of ``size_ms`` not above ``ms`` (the bucket start)."""
    ms = _c(ms)
    return ms - F.pmod(ms, F.lit(size_ms))


def floor_div(num: Column | str, den: Column | str | int) -> Column:
    """Exact floor division for integral or decimal(p, 0) operands."""
    num = _c(num)
    den = F.lit(den) if isinstance(den, int) else _c(den)
    return (num - F.pmod(num, den)).cast("decimal(38,0)") / den


def floor_avg(total: Column, count: Column) -> Column:
    """floor(total / count) as BIGINT, exact for sums beyond 64 bits.

    ``total`` should be a decimal(38, 0) sum; ``count`` a positive integer.
    """
    rem = F.pmod(total, count.cast("decimal(38,0)"))
    return ((total - rem) / count).cast("bigint")


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (millisecond precision)."""
    return F.timestamp_millis(_c(ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    return F.unix_millis(_c(ts))


def truncate_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds truncated down to the whole second, as a timestamp."""
    return F.timestamp_millis(floor_to(ms, SECOND_MS))


def ingest_ms(ts: Column | str) -> Column:
    """A timestamp column (e.g. arrival time) as epoch milliseconds."""
    return F.unix_millis(_c(ts))


def ingest_micros(ts: Column | str) -> Column:
    return F.unix_micros(_c(ts))
