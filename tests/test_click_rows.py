"""Row-level jobs against SQL statements or plain-Python models."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from evflow.operators.rows import _pack_rows, spread_evenly
from evflow.plans import click_rows as cr
from evflow.sources.tables import page_clicks
from tests.conftest import assert_same, spark_rows

CASES = [
    (cr.project_user, cr.PROJECT_USER_SQL),
    (cr.filter_user, cr.FILTER_USER_SQL),
    (cr.select_where, cr.SELECT_WHERE_SQL),
    (cr.select_where_sql, cr.SELECT_WHERE_SQL),
    (cr.flatten_fields, cr.FLATTEN_FIELDS_SQL),
    (cr.conditional_flat_map, cr.CONDITIONAL_FLAT_MAP_SQL),
    (cr.split_stream_routing, cr.SPLIT_STREAM_ROUTING_SQL),
    (cr.repartition_even, cr.REPARTITION_EVEN_SQL),
    (cr.repartition_custom, cr.REPARTITION_CUSTOM_SQL),
    (cr.replicate_rows, cr.REPLICATE_ROWS_SQL),
    (cr.rich_map_url_length, cr.URL_LENGTH_SQL),
    (cr.string_length, cr.URL_LENGTH_SQL),
    (cr.epoch_to_timestamp, cr.EPOCH_TO_TIMESTAMP_SQL),
    (cr.time_bucket, cr.TIME_BUCKET_SQL),
    (cr.event_time_table, cr.EVENT_TIME_TABLE_SQL),
    (cr.stream_table_view, cr.STREAM_TABLE_VIEW_SQL),
    (cr.connect_co_map, cr.CONNECT_CO_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def java_hash(s):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_split(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_ts_text(ms):
    if ms is None:
        return "null"
    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    frac = f"{ms % 1000:03d}".rstrip("0") or "0"
    return t.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def event_text(u, r, ts):
    u = "null" if u is None else u
    r = "null" if r is None else r
    return f"Event{{user='{u}', url='{r}', timestamp={java_ts_text(ts)}}}"


@pytest.mark.parametrize("variant", ["java_string_hash", "java_string_hash_fold"])
def test_string_hash_examples(spark, variant):
    from evflow.functions import strings
    fn = getattr(strings, variant)
    df = spark.createDataFrame([("",), ("ab",), (None,), ("ø",), ("Mary",), ("Alice",),
                                ("Bob",), ("x\U0001F600y",)], "s string")
    got = [r[0] for r in df.select(fn("s")).collect()]
    assert got == [0, 3105, None, 248, 2390779, 63350368, 66965, java_hash("x\U0001F600y")]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_string_hash_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = page_clicks(spark, data_dir).select("click_id", "user_name").collect()
    expected = Counter((r[0], r[1], None if r[1] is None else java_hash(r[1])) for r in rows)
    assert spark_rows(cr.udf_string_hash(spark, data_dir)) == expected


def test_string_hash_udf_agrees(spark, small_dir):
    from evflow.functions.udfs import string_hash_udf
    from evflow.functions.strings import java_string_hash
    df = page_clicks(spark, small_dir)
    diff = df.where(~java_string_hash("user_name").eqNullSafe(string_hash_udf("user_name")))
    assert diff.count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_format_event_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = page_clicks(spark, data_dir).collect()
    expected = Counter((r.click_id, event_text(r.user_name, r.url, r.ts)) for r in rows)
    assert spark_rows(cr.format_event_text(spark, data_dir)) == expected


def test_format_event_fraction_digits(spark):
    from evflow.functions.strings import format_event
    df = spark.createDataFrame([("guest", "/start", 1777852800600), ("a", None, 1777852800617),
                                ("b", "/x", 1777852800000), (None, "/y", None)],
                               "u string, r string, t bigint")
    got = [r[0] for r in df.select(format_event("u", "r", "t")).collect()]
    assert got == ["Event{user='guest', url='/start', timestamp=2026-05-04 00:00:00.6}",
                   "Event{user='a', url='null', timestamp=2026-05-04 00:00:00.617}",
                   "Event{user='b', url='/x', timestamp=2026-05-04 00:00:00.0}",
                   "Event{user='null', url='/y', timestamp=null}"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_udtf_split_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = page_clicks(spark, data_dir).where("url is not null").select("click_id", "url").collect()
    expected = Counter()
    for r in rows:
        for i, p in enumerate(java_split(r.url, "?")):
            expected[(r.click_id, r.url, i, p, len(p))] += 1
    assert spark_rows(cr.udtf_split(spark, data_dir)) == expected


def test_split_examples(spark):
    from evflow.functions.strings import split_on_question_mark, split_on_space
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("a\tb \r",), ("x",)], "s string")
    got = [r[0] for r in df.select(split_on_space("s")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "\r"], ["x"]]
    df2 = spark.createDataFrame([("/p/7?sku=7&ref=search",), ("???",), ("/start",), ("?a??",)],
                                "s string")
    got2 = [r[0] for r in df2.select(split_on_question_mark("s")).collect()]
    assert got2 == [["/p/7", "sku=7&ref=search"], [], ["/start"], ["", "a"]]


def test_split_udtf_registered(spark):
    from evflow.functions.udfs import register_all
    register_all(spark)
    rows = spark.sql("SELECT word, length FROM my_split('/p/7?sku=7')").collect()
    assert [tuple(r) for r in rows] == [("/p/7", 4), ("sku=7", 5)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_process_rows_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = Counter()
    for r in page_clicks(spark, data_dir).collect():
        out = []
        if r.user_name == "guest":
            out.append(r.user_name + "clicks" + ("null" if r.url is None else r.url))
        elif r.user_name == "lumvo0":
            out += [r.user_name, r.user_name]
        out.append(event_text(r.user_name, r.url, r.ts))
        for i, v in enumerate(out):
            expected[(r.click_id, i, v)] += 1
    assert spark_rows(cr.process_rows(spark, data_dir)) == expected


def test_partition_placement(spark, small_dir):
    custom = cr.repartition_custom(spark, small_dir)
    assert custom.rdd.getNumPartitions() == 4
    placed = custom.select(F.spark_partition_id().alias("p"), "partition_id")
    assert placed.where("p != partition_id").count() == 0
    copies = cr.replicate_rows(spark, small_dir)
    assert copies.select(F.spark_partition_id().alias("p"), "copy_no") \
        .where("p != copy_no").count() == 0
    even = cr.repartition_even(spark, small_dir)
    sizes = even.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    total = sum(r[1] for r in sizes)
    assert len(sizes) == 4 and all(abs(r[1] - total / 4) <= total * 0.05 for r in sizes)


def test_packed_rows_are_small_even_and_unchanged(spark):
    """Chunks hold every kind of value as it was, and take a small part of a click's bytes."""
    rows = spark.range(0, 40_000, numPartitions=3).selectExpr(
        "id * 4096 + 838927947204132864 as click_id",
        "if(id % 7 = 0, null, concat('user', id % 50)) as user_name", "concat('/p/', id % 900) as url",
        "if(id % 11 = 0, null, id * 997 - 5000000) as ts", "timestamp_millis(id * 997 - 5000000) as ingest_ts")
    sent = _pack_rows(rows, 4).selectExpr("sum(length(rows))").first()[0]
    assert sent < 16 * 40_000
    nested = rows.limit(500).selectExpr(
        "*", "array(named_struct('a', ts, 'b', url)) as parts", "map(url, ts) as times",
        "if(ts % 2 = 0, double('nan'), ts / 3) as share", "cast(ts as decimal(30, 3)) as exact")
    for df in (rows, rows.union(rows), rows.repartition(12).limit(0), nested.coalesce(1)):
        spread = spread_evenly(df, 4, packed=True)
        assert spread.schema == df.schema and spread.rdd.getNumPartitions() == 4
        assert Counter(map(str, spread.collect())) == Counter(map(str, df.collect()))
    for count, tasks in ((40_000, 3), (12, 12), (2, 1)):
        spread = spread_evenly(spark.range(0, count, numPartitions=tasks), 4, packed=True)
        sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == count and max(sizes) - count / 4 <= 2


def test_format_event_ignores_session_time_zone(spark):
    from evflow.functions.strings import format_event
    df = spark.createDataFrame([("u", "/x", 1777852800617), ("v", "/y", -1777854160700)],
                               "u string, r string, t bigint")
    before = [r[0] for r in df.select(format_event("u", "r", "t")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [r[0] for r in df.select(format_event("u", "r", "t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[0] == "Event{user='u', url='/x', timestamp=2026-05-04 00:00:00.617}"
    assert before[1] == f"Event{{user='v', url='/y', timestamp={java_ts_text(-1777854160700)}}}"
