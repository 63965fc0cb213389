"""Keyed stateful stream operators on ``transformWithStateInPandas``.

Rows of a key reach the processor unsorted and in several micro-batches.
``OrderedReleaseProcessor`` keeps them in list state and registers an
event-time timer at each row's time; when the watermark passes a timer,
the buffered rows up to that time are released in (time, id) order and fed
to a per-key step function whose own state is also kept in list state.
Rows behind the watermark are dropped by Spark before they reach the
processor, so results equal the batch forms when the watermark delay
covers the input's lateness and the input ends with a far-future row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor
from pyspark.sql.types import LongType, StringType, StructField, StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LOGIN_ROW = StructType([StructField("attempt_id", LongType()),
                        StructField("ip_address", StringType()),
                        StructField("event_type", StringType()),
                        StructField("ts", LongType())])

FAIL_MATCH = StructType([
    StructField("user_id", StringType()),
    StructField("first_id", LongType()), StructField("second_id", LongType()),
    StructField("third_id", LongType()),
    StructField("first_ip", StringType()), StructField("second_ip", StringType()),
    StructField("third_ip", StringType()),
    StructField("first_ts", LongType()), StructField("second_ts", LongType()),
    StructField("third_ts", LongType())])


class OrderedReleaseProcessor(StatefulProcessor):
    """Buffer rows per key and release them in event-time order.

    Subclasses define ``row_schema`` (buffered columns, with ``ts`` and the
    id column ``id_col``), ``carry_schema`` and ``step(key, carry, row)``,
    which returns the new carry list and a list of output tuples.
    """

    row_schema: StructType
    carry_schema: StructType
    id_col: str
    output_columns: list[str]

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", self.row_schema)
        self.carry = handle.getListState("carry", self.carry_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = [f.name for f in self.row_schema.fields]
        for pdf in rows:
            batch = [tuple(None if pd.isna(v) else v for v in r)
                     for r in pdf[names].itertuples(index=False)]
            if batch:
                self.pending.appendList(batch)
            for ts in set(int(t) for t in pdf["ts"]):
                self.handle.registerTimer(ts)
            for row in batch:
                for t in self.extra_timers(row):
                    self.handle.registerTimer(int(t))
        return iter([])

    def order_key(self, ts_i: int, id_i: int):
        """Release order of buffered rows: (time, id) unless overridden."""
        return lambda r: (r[ts_i], r[id_i])

    def extra_timers(self, row: tuple) -> list[int]:
        """More event times at which this key must be woken up."""
        return []

    def advance(self, key, carry: list, limit: int) -> tuple[list, list[tuple]]:
        """Called after every release, with event time at ``limit``."""
        return carry, []

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        # Every row at or before the watermark is final (later ones would be
        # dropped as late), so release up to the watermark, not only to this
        # timer; timers registered while firing then need no later batch.
        limit = max(expiredTimerInfo.getExpiryTimeInMs(),
                    timerValues.getCurrentWatermarkInMs())
        names = [f.name for f in self.row_schema.fields]
        ts_i, id_i = names.index("ts"), names.index(self.id_col)
        held = list(self.pending.get()) if self.pending.exists() else []
        ready = sorted((r for r in held if r[ts_i] <= limit), key=self.order_key(ts_i, id_i))
        rest = [r for r in held if r[ts_i] > limit]
        carry = list(self.carry.get()) if self.carry.exists() else []
        out: list[tuple] = []
        for r in ready:
            carry, emitted = self.step(key, carry, r)
            out.extend(emitted)
        carry, emitted = self.advance(key, carry, limit)
        out.extend(emitted)
        if rest:
            self.pending.put(rest)
        elif ready:
            self.pending.clear()
        if carry:
            self.carry.put(carry)
        else:
            self.carry.clear()
        if not out:
            return iter([])
        return iter([pd.DataFrame.from_records(out, columns=self.output_columns)])

    def close(self) -> None:
        pass


class ConsecutiveFailures(OrderedReleaseProcessor):
    """Three adjacent attempts whose event_type is exactly 'fail'."""

    row_schema = LOGIN_ROW
    carry_schema = LOGIN_ROW
    id_col = "attempt_id"
    output_columns = [f.name for f in FAIL_MATCH.fields]
    times = 3

    def step(self, key, carry, row):
        window = (carry + [row])[-self.times:]
        out = []
        if len(window) == self.times and all(r[2] == "fail" for r in window):
            out.append((key[0], *[r[0] for r in window], *[r[1] for r in window],
                        *[r[3] for r in window]))
        return window[-(self.times - 1):], out


def login_fail_stream(attempts: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Streaming consecutive-failure detection per user in event-time
    order (append mode); the same rows as the batch ``login_fail_triples``
    for input whose lateness stays within ``delay``."""
    spark = attempts.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    timed = (attempts.where(F.col("ts").isNotNull())
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withWatermark("event_time", delay)
             .select("user_id", "attempt_id", "ip_address", "event_type", "ts", "event_time"))
    matches = timed.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=ConsecutiveFailures(), outputStructType=FAIL_MATCH,
        outputMode="Append", timeMode="EventTime")
    return matches


ORDER_ROW = StructType([StructField("event_id", LongType()),
                        StructField("user_id", StringType()),
                        StructField("event_type", StringType()),
                        StructField("ts", LongType())])

ORDER_RESULT = StructType([
    StructField("order_id", StringType()), StructField("user_id", StringType()),
    StructField("create_event_id", LongType()), StructField("create_ts", LongType()),
    StructField("status", StringType()), StructField("pay_event_id", LongType()),
    StructField("pay_ts", LongType()), StructField("timeout_ts", LongType())])


class PayWithin(OrderedReleaseProcessor):
    """Creates wait for the first later pay of their order; a create whose
    first later pay is not within ``within_ms`` (or that has none when event
    time reaches ``create + within``) times out."""

    row_schema = ORDER_ROW
    carry_schema = ORDER_ROW
    id_col = "event_id"
    output_columns = [f.name for f in ORDER_RESULT.fields]

    def __init__(self, within_ms: int = 900_000):
        self.within_ms = within_ms

    def extra_timers(self, row):
        return [row[3] + self.within_ms] if row[2] == "create" else []

    def _result(self, key, create, pay):
        eid, user, _, ts = create
        if pay is not None and pay[3] - ts < self.within_ms:
            return (key[0], user, eid, ts, "paid", pay[0], pay[3], None)
        return (key[0], user, eid, ts, "timeout", None, None, ts + self.within_ms)

    def step(self, key, carry, row):
        if row[2] == "create":
            return carry + [row], []
        if row[2] == "pay":
            return [], [self._result(key, c, row) for c in carry]
        return carry, []

    def advance(self, key, carry, limit):
        expired = [c for c in carry if c[3] + self.within_ms <= limit]
        keep = [c for c in carry if c[3] + self.within_ms > limit]
        return keep, [self._result(key, c, None) for c in expired]


def order_timeout_stream(events: DataFrame, within_ms: int = 900_000,
                         delay: str = "30 minutes") -> DataFrame:
    """Streaming create/pay matching per order in event-time order; paid
    creates and timeouts in one append stream (``status``)."""
    spark = events.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    timed = (events.where(F.col("ts").isNotNull())
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withWatermark("event_time", delay)
             .select("order_id", "event_id", "user_id", "event_type", "ts", "event_time"))
    return timed.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=PayWithin(within_ms), outputStructType=ORDER_RESULT,
        outputMode="Append", timeMode="EventTime")


class ArrivalFoldProcessor(StatefulProcessor):
    """Fold each key's rows in arrival order (ascending ``id_col``).

    Micro-batches arrive in order, so sorting each key's rows of a batch by
    id and folding them onto the carried state reproduces the arrival
    order. Subclasses define ``row_schema``, ``carry_schema``,
    ``output_columns`` and ``step(key, carry, row)`` returning the new carry
    (a list of tuples) and output tuples.
    """

    row_schema: StructType
    carry_schema: StructType
    id_col: str
    output_columns: list[str]

    def init(self, handle) -> None:
        self.handle = handle
        self.carry = handle.getListState("carry", self.carry_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        names = [f.name for f in self.row_schema.fields]
        id_i = names.index(self.id_col)
        batch = []
        for pdf in rows:
            batch.extend(tuple(None if pd.isna(v) else v for v in r)
                         for r in pdf[names].itertuples(index=False))
        batch.sort(key=lambda r: r[id_i])
        carry = list(self.carry.get()) if self.carry.exists() else []
        out: list[tuple] = []
        for r in batch:
            carry, emitted = self.step(key, carry, r)
            out.extend(emitted)
        if carry:
            self.carry.put(carry)
        else:
            self.carry.clear()
        if out:
            yield pd.DataFrame.from_records(out, columns=self.output_columns)

    def close(self) -> None:
        pass


CLICK_ROW = StructType([StructField("click_id", LongType()), StructField("url", StringType()),
                        StructField("ts", LongType())])
COUNTER = StructType([StructField("n", LongType()), StructField("total", LongType()),
                      StructField("first_id", LongType())])

COUNT_WINDOW_OUT = StructType([
    StructField("user_name", StringType()), StructField("window_no", LongType()),
    StructField("cnt", LongType()), StructField("first_click_id", LongType()),
    StructField("last_click_id", LongType())])

EVERY_N_OUT = StructType([StructField("user_name", StringType()),
                          StructField("group_no", LongType()),
                          StructField("avg_ts", LongType())])


class CountWindow(ArrivalFoldProcessor):
    """Fire for every ``size`` rows of a key; the carry is (rows so far,
    unused, first id of the open window)."""

    row_schema = CLICK_ROW
    carry_schema = COUNTER
    id_col = "click_id"
    output_columns = [f.name for f in COUNT_WINDOW_OUT.fields]

    def __init__(self, size: int = 10):
        self.size = size

    def step(self, key, carry, row):
        n, _, first = carry[0] if carry else (0, 0, None)
        n += 1
        if (n - 1) % self.size == 0:
            first = row[0]
        out = []
        if n % self.size == 0:
            out.append((key[0], n // self.size, self.size, first, row[0]))
        return [(n, 0, first)], out


class EveryNAverage(ArrivalFoldProcessor):
    """Integer mean ts of each consecutive group of ``size`` rows of a key
    (rows without ts are not fed in); the carry is (rows, sum in group)."""

    row_schema = CLICK_ROW
    carry_schema = COUNTER
    id_col = "click_id"
    output_columns = [f.name for f in EVERY_N_OUT.fields]

    def __init__(self, size: int = 5):
        self.size = size

    def step(self, key, carry, row):
        n, total, _ = carry[0] if carry else (0, 0, None)
        n += 1
        total += row[2]
        out = []
        if n % self.size == 0:
            out.append((key[0], n // self.size, total // self.size))
            total = 0
        return [(n, total, None)], out


def _arrival_fold(clicks: DataFrame, processor, out_schema: StructType) -> DataFrame:
    spark = clicks.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = clicks.where(F.col("user_name").isNotNull()).select("user_name", "click_id", "url", "ts")
    return rows.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=out_schema,
        outputMode="Append", timeMode="None")


def count_window_stream(clicks: DataFrame, size: int = 10) -> DataFrame:
    """Streaming tumbling count window per user (arrival order)."""
    return _arrival_fold(clicks, CountWindow(size), COUNT_WINDOW_OUT)


def every_n_average_stream(clicks: DataFrame, size: int = 5) -> DataFrame:
    """Streaming integer mean event time of every ``size`` clicks per user."""
    return _arrival_fold(clicks.where(F.col("ts").isNotNull()), EveryNAverage(size), EVERY_N_OUT)


PV_COUNTER = StructType([StructField("count", LongType()), StructField("deadline", LongType())])
PV_OUT = StructType([StructField("user_name", StringType()), StructField("deadline", LongType()),
                     StructField("cnt", LongType())])
PV_ROW = StructType([StructField("click_id", LongType()), StructField("ts", LongType())])


class PeriodicCount(OrderedReleaseProcessor):
    """Cumulative count per key reported at a deadline armed ``delay_ms``
    after a row; the first row after a report re-arms it."""

    row_schema = PV_ROW
    carry_schema = PV_COUNTER
    id_col = "click_id"
    output_columns = [f.name for f in PV_OUT.fields]

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def step(self, key, carry, row):
        count, deadline = carry[0] if carry else (0, None)
        out = []
        if deadline is not None and row[1] > deadline:
            # The deadline passed before this row: report it first. (A timer
            # registered while timers fire may run after later rows.)
            out.append((key[0], deadline, count))
            deadline = None
        count += 1
        if deadline is None:
            deadline = row[1] + self.delay_ms
            self.handle.registerTimer(int(deadline))
        return [(count, deadline)], out

    def advance(self, key, carry, limit):
        if not carry:
            return carry, []
        count, deadline = carry[0]
        if deadline is not None and deadline <= limit:
            return [(count, None)], [(key[0], deadline, count)]
        return carry, []


def periodic_pv_stream(clicks: DataFrame, delay_ms: int = 10_000,
                       watermark_delay: str = "30 minutes") -> DataFrame:
    """Streaming periodic per-user cumulative counts with event-time timers."""
    spark = clicks.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    timed = (clicks.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withWatermark("event_time", watermark_delay)
             .select("user_name", "click_id", "ts", "event_time"))
    return timed.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=PeriodicCount(delay_ms), outputStructType=PV_OUT,
        outputMode="Append", timeMode="EventTime")


PAY_ROW = StructType([StructField("rid", LongType()), StructField("side", LongType()),
                      StructField("ts", LongType())])
# Carry rows: kind 0/1 = pending app/gateway row (rid, ts); kind 2 = armed timer at ts.
PAY_CARRY = StructType([StructField("kind", LongType()), StructField("rid", LongType()),
                        StructField("ts", LongType())])
RECONCILE_OUT = StructType([
    StructField("order_id", StringType()), StructField("outcome", StringType()),
    StructField("app_payment_id", LongType()), StructField("gateway_payment_id", LongType()),
    StructField("app_ts", LongType()), StructField("gateway_ts", LongType())])


class Reconcile(OrderedReleaseProcessor):
    """Streaming two-sided reconciliation per order (see
    ``evflow.operators.reconcile``): pending rows and armed timers live in
    keyed state, rows are applied in (ts, side, id) order as the watermark
    passes them, and a timer at T fires before any row later than T."""

    row_schema = PAY_ROW
    carry_schema = PAY_CARRY
    id_col = "rid"
    output_columns = [f.name for f in RECONCILE_OUT.fields]

    def __init__(self, wait_ms: int = 5_000):
        self.wait_ms = wait_ms

    def _fire(self, key, pending, timers, until):
        out = []
        while timers and (until is None or timers[0] <= until):
            timers.pop(0)
            if 0 in pending:
                rid, ts = pending.pop(0)
                out.append((key[0], "missing_gateway", rid, None, ts, None))
            if 1 in pending:
                rid, ts = pending.pop(1)
                out.append((key[0], "missing_app", None, rid, None, ts))
        return out

    @staticmethod
    def _unpack(carry):
        pending = {k: (rid, ts) for k, rid, ts in carry if k in (0, 1)}
        timers = sorted(ts for k, _, ts in carry if k == 2)
        return pending, timers

    @staticmethod
    def _pack(pending, timers):
        return [(k, rid, ts) for k, (rid, ts) in pending.items()] + [(2, None, t) for t in timers]

    def step(self, key, carry, row):
        rid, side, ts = row
        pending, timers = self._unpack(carry)
        out = self._fire(key, pending, timers, ts - 1)
        other = 1 - side
        if other in pending:
            orid, ots = pending.pop(other)
            out.append((key[0], "matched", rid, orid, ts, ots) if side == 0 else
                       (key[0], "matched", orid, rid, ots, ts))
        else:
            pending[side] = (rid, ts)
            timers.append(ts + self.wait_ms)
            timers.sort()
            self.handle.registerTimer(int(ts + self.wait_ms))
        return self._pack(pending, timers), out

    def order_key(self, ts_i: int, id_i: int):
        return lambda r: (r[2], r[1], r[0])

    def advance(self, key, carry, limit):
        pending, timers = self._unpack(carry)
        out = self._fire(key, pending, timers, limit)
        return self._pack(pending, timers), out


def reconcile_stream(app: DataFrame, gateway: DataFrame, wait_ms: int = 5_000,
                     delay: str = "30 minutes") -> DataFrame:
    """Streaming reconciliation of app and gateway payment streams keyed by
    order id (append mode). Pending rows and timers are checkpointed with
    the query, so a restarted query resumes them."""
    spark = app.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    a = app.where(F.col("ts").isNotNull()).select(
        "order_id", F.col("app_payment_id").alias("rid"), F.lit(0).cast("bigint").alias("side"),
        "ts")
    g = gateway.where(F.col("ts").isNotNull()).select(
        "order_id", F.col("gateway_payment_id").alias("rid"),
        F.lit(1).cast("bigint").alias("side"), "ts")
    rows = (a.unionByName(g).withColumn("event_time", F.timestamp_millis("ts"))
            .withWatermark("event_time", delay))
    return rows.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=Reconcile(wait_ms), outputStructType=RECONCILE_OUT,
        outputMode="Append", timeMode="EventTime")


TIMER_OUT = StructType([StructField("user_name", StringType()), StructField("kind", StringType()),
                        StructField("at_ms", LongType())])


class FollowUpTimer(StatefulProcessor):
    """An 'arrival' row per input row and an event-time timer ``delay_ms``
    later; timers of one key at the same instant fire once."""

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def init(self, handle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            ts = [int(t) for t in pdf["ts"]]
            for t in set(ts):
                self.handle.registerTimer(t + self.delay_ms)
            yield pd.DataFrame({"user_name": key[0], "kind": "arrival", "at_ms": ts})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"user_name": [key[0]], "kind": ["timer"],
                            "at_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def event_time_timer_stream(clicks: DataFrame, delay_ms: int = 10_000,
                            watermark_delay: str = "30 minutes") -> DataFrame:
    """Streaming arrival records and per-user event-time follow-up timers."""
    spark = clicks.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    timed = (clicks.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withWatermark("event_time", watermark_delay)
             .select("user_name", "ts", "event_time"))
    return timed.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=FollowUpTimer(delay_ms), outputStructType=TIMER_OUT,
        outputMode="Append", timeMode="EventTime")


PROFILE_OUT = StructType([
    StructField("last_click_id", LongType()), StructField("user_name", StringType()),
    StructField("history_len", LongType()), StructField("first_url", StringType()),
    StructField("latest_ts", LongType()), StructField("count_text", StringType())])
EVENT = StructType([StructField("click_id", LongType()), StructField("url", StringType()),
                    StructField("ts", LongType())])


class KeyedStateProfile(StatefulProcessor):
    """The five keyed-state kinds, per click in arrival order: value state
    (last event), list state (history), map state (count per user),
    reducing state (first url with the newest time) and aggregating state
    (count rendered as text)."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", EVENT)
        self.history = handle.getListState("history", EVENT)
        self.counts = handle.getMapState("counts", "user string", "n long")
        self.reduced = handle.getValueState(
            "reduced", "url string, ts long")
        self.aggregated = handle.getValueState("aggregated", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = []
        for pdf in rows:
            batch.extend(tuple(None if pd.isna(v) else v for v in r)
                         for r in pdf[["click_id", "url", "ts"]].itertuples(index=False))
        batch.sort(key=lambda r: r[0])
        out = []
        user = key[0]
        n = self.counts.getValue((user,))[0] if self.counts.containsKey((user,)) else 0
        agg = self.aggregated.get()[0] if self.aggregated.exists() else 0
        reduced = self.reduced.get() if self.reduced.exists() else None
        for r in batch:
            self.last.update(r)
            self.history.appendValue(r)
            n += 1
            agg += 1
            reduced = (r[1], r[2]) if reduced is None else (reduced[0], r[2])
            out.append((r[0], user, n, reduced[0], r[2], f"count: {agg}"))
        if batch:
            self.counts.updateValue((user,), (n,))
            self.aggregated.update((agg,))
            self.reduced.update(reduced)
            yield pd.DataFrame.from_records(out, columns=[f.name for f in PROFILE_OUT.fields])

    def close(self) -> None:
        pass


def keyed_state_profile_stream(clicks: DataFrame) -> DataFrame:
    """Streaming per-click keyed-state snapshots (arrival order)."""
    spark = clicks.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = clicks.where(F.col("user_name").isNotNull()).select("user_name", "click_id", "url", "ts")
    return rows.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=KeyedStateProfile(), outputStructType=PROFILE_OUT,
        outputMode="Append", timeMode="None")


CHANGELOG_OUT = StructType([StructField("click_id", LongType()), StructField("op", StringType()),
                            StructField("user_name", StringType()), StructField("cnt", LongType())])
SLIDING_COUNT_OUT = StructType([
    StructField("user_name", StringType()), StructField("at_click_id", LongType()),
    StructField("cnt", LongType()), StructField("first_click_id", LongType())])
ID_ROW = StructType([StructField("v", LongType())])


class UrlCountChangelog(ArrivalFoldProcessor):
    """Changelog of a per-key count of rows with a URL: '+I' on the key's
    first row, then '-U'/'+U' whenever the count rises (retractions as
    data). The carry is (rows, count)."""

    row_schema = CLICK_ROW
    carry_schema = COUNTER
    id_col = "click_id"
    output_columns = [f.name for f in CHANGELOG_OUT.fields]

    def step(self, key, carry, row):
        rows, n, _ = carry[0] if carry else (0, 0, None)
        rows += 1
        out = []
        if row[1] is not None:
            n += 1
        if rows == 1:
            out.append((row[0], "+I", key[0], n))
        elif row[1] is not None:
            out += [(row[0], "-U", key[0], n - 1), (row[0], "+U", key[0], n)]
        return [(rows, n, None)], out


class SlidingCountWindow(ArrivalFoldProcessor):
    """Every ``slide``-th row of a key, the count of its last ``size`` rows
    and the first id among them. The carry holds the last ``size - 1`` ids
    and the row count (as a final id-less entry)."""

    row_schema = CLICK_ROW
    carry_schema = COUNTER
    id_col = "click_id"
    output_columns = [f.name for f in SLIDING_COUNT_OUT.fields]

    def __init__(self, size: int = 10, slide: int = 2):
        self.size, self.slide = size, slide

    def step(self, key, carry, row):
        n = carry[-1][0] if carry else 0
        ids = [c[2] for c in carry[:-1]] if carry else []
        n += 1
        ids = (ids + [row[0]])[-self.size:]
        out = []
        if n % self.slide == 0:
            out.append((key[0], row[0], len(ids), ids[0]))
        keep = ids[-(self.size - 1):] if self.size > 1 else []
        return [(0, 0, i) for i in keep] + [(n, 0, None)], out


def click_changelog_stream(clicks: DataFrame) -> DataFrame:
    """Streaming changelog of the per-user count of clicks with a URL."""
    return _arrival_fold(clicks, UrlCountChangelog(), CHANGELOG_OUT)


def sliding_count_window_stream(clicks: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """Streaming sliding count window per user (arrival order)."""
    return _arrival_fold(clicks, SlidingCountWindow(size, slide), SLIDING_COUNT_OUT)


ACTION_ROW = StructType([StructField("action_id", LongType()), StructField("action", StringType()),
                         StructField("ingest_us", LongType())])
ACTION_PAIR_OUT = StructType([
    StructField("action_id", LongType()), StructField("user_id", StringType()),
    StructField("prev_action", StringType()), StructField("action", StringType()),
    StructField("ingest_us", LongType())])


class PreviousAction(ArrivalFoldProcessor):
    """Pairs each action with the key's previous action (value state)."""

    row_schema = ACTION_ROW
    carry_schema = ACTION_ROW
    id_col = "action_id"
    output_columns = [f.name for f in ACTION_PAIR_OUT.fields]

    def step(self, key, carry, row):
        out = [(row[0], key[0], carry[0][1], row[1], row[2])] if carry else []
        return [row], out


def action_pairs_stream(actions: DataFrame) -> DataFrame:
    """Each action (except a user's first) with the previous action of the
    same user in arrival order, as an append stream."""
    spark = actions.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = actions.select("user_id", "action_id", "action",
                          F.unix_micros("ingest_ts").alias("ingest_us"))
    pairs = rows.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=PreviousAction(), outputStructType=ACTION_PAIR_OUT,
        outputMode="Append", timeMode="None")
    return pairs.withColumn("ingest_ts", F.timestamp_micros("ingest_us")).drop("ingest_us")


def rule_match_stream(actions: DataFrame, load_rules, output: str, checkpoint: str,
                      newest_only: bool = True, available_now: bool = False):
    """Match streaming action pairs against the rule table as it stands at
    each micro-batch (``load_rules()`` re-reads it, so newly published rules
    apply from the next batch on); matches are written per batch id."""
    from evflow.operators.joins import match_rules
    pairs = action_pairs_stream(actions)

    def write(batch: DataFrame, batch_id: int) -> None:
        m = match_rules(batch, load_rules(), "ingest_ts", newest_only)
        (m.select("action_id", "user_id", "prev_action", "action", "rule_id")
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    writer = pairs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


MOVING_ROW = StructType([StructField("click_id", LongType()), StructField("ts", LongType())])
MOVING_OUT = StructType([StructField("click_id", LongType()), StructField("user_name", StringType()),
                         StructField("ts", LongType()), StructField("avg_ts", LongType())])


class MovingAverage(OrderedReleaseProcessor):
    """Integer moving average of ts over a key's current and ``preceding``
    earlier rows in (ts, id) order; the carry keeps the last ``preceding``
    rows."""

    row_schema = MOVING_ROW
    carry_schema = MOVING_ROW
    id_col = "click_id"
    output_columns = [f.name for f in MOVING_OUT.fields]

    def __init__(self, preceding: int = 3):
        self.preceding = preceding

    def step(self, key, carry, row):
        frame = carry + [row]
        avg = sum(r[1] for r in frame) // len(frame)
        return frame[-self.preceding:], [(row[0], key[0], row[1], avg)]


def over_rows_avg_stream(clicks: DataFrame, preceding: int = 3,
                         delay: str = "30 minutes") -> DataFrame:
    """Streaming per-user moving integer average of event time (rows
    without a user or time are left out)."""
    spark = clicks.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    timed = (clicks.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull())
             .withColumn("event_time", F.timestamp_millis("ts"))
             .withWatermark("event_time", delay)
             .select("user_name", "click_id", "ts", "event_time"))
    return timed.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=MovingAverage(preceding), outputStructType=MOVING_OUT,
        outputMode="Append", timeMode="EventTime")
