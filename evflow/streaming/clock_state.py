"""Keyed state that goes by the clock of the machine instead of event times:
values that expire, and timers that fire without another row of their key."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from evflow.streaming.stateful import ROCKSDB_PROVIDER

LAST_CLICK = "click_id long, url string"


class ExpiringLastClick(StatefulProcessor):
    """Each click with the one before it of the same user, if that is still kept.
    Every click reads the value and writes it anew, which restarts its time to live."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", LAST_CLICK, self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last = self.last.get() if self.last.exists() else None
        clicks = sorted(((int(r.click_id), None if pd.isna(r.url) else r.url) for pdf in rows for r in pdf.itertuples(index=False)), key=lambda c: c[0])
        out = []
        for click in clicks:
            out.append((click[0], key[0], *(last or (None, None))))
            last = click
        if clicks:
            self.last.update(last)
            found = pd.DataFrame(out, columns=["click_id", "user_name", "prev_click_id", "prev_url"])
            yield found.astype({"prev_click_id": "Int64"})

    def close(self) -> None:
        pass


class ClockTimer(StatefulProcessor):
    """An ``arrival`` row for each input row, and a ``timer`` row once ``delay_ms``
    have passed. Rows of a key in the same batch share a timer."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        self.handle.registerTimer(now + self.delay_ms)
        for pdf in rows:
            yield pd.DataFrame({"user_name": key[0], "kind": "arrival", "at_ms": [now] * len(pdf)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"user_name": [key[0]], "kind": ["timer"], "at_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def _by_clock(clicks: DataFrame, processor: StatefulProcessor, columns: str) -> DataFrame:
    clicks.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = clicks.where(F.col("user_name").isNotNull()).select("user_name", "click_id", "url")
    return rows.groupBy("user_name").transformWithStateInPandas(statefulProcessor=processor, outputStructType=columns, outputMode="Append", timeMode="ProcessingTime")


def last_click_stream(clicks: DataFrame, ttl_ms: int = 3_600_000) -> DataFrame:
    """Every click with the user's previous one, which is forgotten when the user
    doesn't click for ``ttl_ms``. State holds active users only."""
    return _by_clock(clicks, ExpiringLastClick(ttl_ms), "click_id long, user_name string, prev_click_id long, prev_url string")


def clock_timer_stream(clicks: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """Arrivals of users' clicks, and a follow-up ``delay_ms`` later by the clock,
    whether or not the user clicks again."""
    return _by_clock(clicks, ClockTimer(delay_ms), "user_name string, kind string, at_ms long")
