"""Pattern, join and reconciliation jobs."""

from collections import Counter, defaultdict

import pytest

from evflow.plans import joins, patterns
from tests.conftest import assert_same

CASES = [
    (patterns.login_fail_triples, patterns.LOGIN_FAIL_TRIPLES_SQL),
    (patterns.login_fail_runs, patterns.LOGIN_FAIL_RUNS_SQL),
    (patterns.daily_login_fail_alerts, patterns.DAILY_LOGIN_FAIL_ALERTS_SQL),
    (patterns.order_timeout_detection, patterns.ORDER_TIMEOUT_DETECTION_SQL),
    (patterns.order_timeout_rate_hourly, patterns.ORDER_TIMEOUT_RATE_HOURLY_SQL),
    (patterns.order_payment_latency_hourly, patterns.ORDER_PAYMENT_LATENCY_HOURLY_SQL),
    (joins.window_join_clicks_orders, joins.WINDOW_JOIN_CLICKS_ORDERS_SQL),
    (joins.window_cogroup_clicks_orders, joins.WINDOW_COGROUP_CLICKS_ORDERS_SQL),
    (joins.interval_join_orders_clicks, joins.INTERVAL_JOIN_ORDERS_CLICKS_SQL),
    (joins.full_history_join, joins.FULL_HISTORY_JOIN_SQL),
    (joins.behavior_rule_match, joins.BEHAVIOR_RULE_MATCH_SQL),
    (joins.behavior_rule_match_all, joins.BEHAVIOR_RULE_MATCH_ALL_SQL),
    (joins.action_transition_counts, joins.ACTION_TRANSITION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def reconcile_model(app, gw, wait=5000):
    """Event-by-event model: rows and timers in time order per order id."""
    by_order = defaultdict(list)
    for i, o, ts in app:
        if ts is not None:
            by_order[o].append((ts, 0, i))
    for i, o, ts in gw:
        if ts is not None:
            by_order[o].append((ts, 1, i))
    out = Counter()
    for o, rows in by_order.items():
        rows.sort()
        pending, timers = {}, []
        events = []
        k = 0
        while k < len(rows) or timers:
            if timers and (k >= len(rows) or min(timers) < rows[k][0]):
                timers.remove(min(timers))
                for side, name in ((0, "missing_gateway"), (1, "missing_app")):
                    if side in pending:
                        ts, i = pending.pop(side)
                        events.append((name, i if side == 0 else None, i if side == 1 else None,
                                       ts if side == 0 else None, ts if side == 1 else None))
                continue
            ts, side, i = rows[k]
            k += 1
            if (1 - side) in pending:
                ots, oi = pending.pop(1 - side)
                events.append(("matched", i, oi, ts, ots) if side == 0 else
                              ("matched", oi, i, ots, ts))
            else:
                pending[side] = (ts, i)
                timers.append(ts + wait)
        for e in events:
            out[(o,) + e] += 1
    return out


def test_only_small_sides_are_broadcast(spark):
    """Two rows are few, but not small if one of them is long."""
    from evflow.operators.broadcast import broadcast_if_small
    side = spark.createDataFrame([(1, "x" * 5000), (2, None)], "id long, text string")
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(side, 6000)) and not hinted(broadcast_if_small(side, 4000))
    assert hinted(broadcast_if_small(side.limit(0), 10))
