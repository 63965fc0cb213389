"""Property tests: operators on small generated inputs (ties, boundary
times, repeated rows, nulls) against direct Python models."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from evflow.operators.joins import interval_join
from evflow.plans.patterns import fail_matches, order_timeouts
from tests.conftest import spark_rows

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

users = st.sampled_from(["a", "b", "B"])
times = st.integers(min_value=0, max_value=40).map(lambda t: t * 500)


def reconcile_model(rows, wait):
    """Event-queue model: rows and timers in time order, timers at T after
    rows with ts <= T."""
    rows = sorted(rows)
    pending, timers, out = {}, [], []
    i = 0
    while i < len(rows) or timers:
        if timers and (i >= len(rows) or min(timers) < rows[i][0]):
            timers.remove(min(timers))
            if 0 in pending:
                ts, r = pending.pop(0)
                out.append(("missing_gateway", r, None, ts, None))
            if 1 in pending:
                ts, r = pending.pop(1)
                out.append(("missing_app", None, r, None, ts))
            continue
        ts, side, r = rows[i]
        i += 1
        if 1 - side in pending:
            ots, orid = pending.pop(1 - side)
            out.append(("matched", r, orid, ts, ots) if side == 0 else
                       ("matched", orid, r, ots, ts))
        else:
            pending[side] = (ts, r)
            timers.append(ts + wait)
    return Counter(out)


@SETTINGS
@given(st.lists(st.tuples(users, st.sampled_from(["fail", "FAIL", "success", None]), times),
                max_size=14))
def test_fail_matches_model(spark, raw):
    # made-up login attempts for the test; every third row is repeated as a replay
    rows = [(i, u, f"10.0.0.{i % 3}", e, t) for i, (u, e, t) in enumerate(raw)]
    rows += [r for r in rows if r[0] % 3 == 0]
    df = spark.createDataFrame(rows, "attempt_id bigint, user_id string, ip_address string, "
                                     "event_type string, ts bigint")
    got = spark_rows(fail_matches(df).select("user_id", "attempt_ids"))
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[1]].append(r)
    expected = Counter()
    for u, rs in by_user.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        for k in range(len(rs) - 2):
            trip = rs[k:k + 3]
            if all(r[3] == "fail" for r in trip):
                expected[(u, tuple(r[0] for r in trip))] += 1
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]),
                          st.sampled_from(["create", "pay", "modify"]),
                          st.integers(0, 8).map(lambda t: t * 450_000)), max_size=10))
def test_order_timeouts_model(spark, raw):
    rows = [(i, "u", o, e, t) for i, (o, e, t) in enumerate(raw)]
    df = spark.createDataFrame(rows, "event_id bigint, user_id string, order_id string, "
                                     "event_type string, ts bigint")
    got = spark_rows(order_timeouts(df).select("create_event_id", "status", "pay_event_id"))
    expected = Counter()
    for c in rows:
        if c[3] != "create":
            continue
        later = sorted((r for r in rows if r[2] == c[2] and r[3] == "pay"
                        and (r[4], r[0]) > (c[4], c[0])), key=lambda r: (r[4], r[0]))
        if later and later[0][4] - c[4] < 900_000:
            expected[(c[0], "paid", later[0][0])] += 1
        else:
            expected[(c[0], "timeout", None)] += 1
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(users, times), max_size=8), st.lists(st.tuples(users, times),
                                                              max_size=12))
def test_interval_join_brute_force(spark, left, right):
    lrows = [(i, u, t) for i, (u, t) in enumerate(left)]
    rrows = [(i, u, t) for i, (u, t) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "lid bigint, lk string, lt bigint")
    rdf = spark.createDataFrame(rrows, "rid bigint, rk string, rt bigint")
    got = spark_rows(interval_join(ldf, rdf, "lk", "rk", "lt", "rt", -5_000, 10_000)
                     .select("lid", "rid"))
    expected = Counter((a[0], b[0]) for a in lrows for b in rrows
                       if a[1] == b[1] and a[2] - 5_000 <= b[2] <= a[2] + 10_000)
    assert got == expected
