"""Watermark/late-data jobs, text jobs and raw-topic jobs."""

from collections import Counter, defaultdict

import pytest

from evflow.plans import feed, lateness, text
from evflow.sources.tables import text_lines
from tests.conftest import assert_same, spark_rows

CASES = [
    (lateness.watermark_trace, lateness.WATERMARK_TRACE_SQL),
    (lateness.late_tolerant_url_count, lateness.LATE_TOLERANT_URL_COUNT_SQL),
    (lateness.too_late_clicks, lateness.TOO_LATE_CLICKS_SQL),
    (lateness.late_window_firings, lateness.LATE_WINDOW_FIRINGS_SQL),
    (lateness.arrival_delay_profile, lateness.ARRIVAL_DELAY_PROFILE_SQL),
    (feed.parse_click_lines, feed.PARSE_CLICK_LINES_SQL),
    (feed.csv_table_scan, feed.CSV_TABLE_SCAN_SQL),
    (feed.click_csv_table_etl, feed.CLICK_CSV_TABLE_ETL_SQL),
    (feed.topic_source, feed.TOPIC_SOURCE_SQL),
    (feed.feed_url_view_count, feed.FEED_URL_VIEW_COUNT_SQL),
    (feed.union_click_streams, feed.UNION_CLICK_STREAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def java_split(s, sep=" "):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_word_jobs_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = sorted((r.line_id, r.value) for r in text_lines(spark, data_dir).collect())
    toks, counts, running = Counter(), Counter(), Counter()
    seen = defaultdict(int)
    for line_id, value in lines:
        for pos, w in enumerate(java_split(value)):
            toks[(line_id, pos, w)] += 1
            counts[w] += 1
            seen[w] += 1
            running[(line_id, pos, w, seen[w])] += 1
    assert spark_rows(text.tokenize(spark, data_dir)) == toks
    assert spark_rows(text.batch_word_count(spark, data_dir)) == \
        Counter({(w, c): 1 for w, c in counts.items()})
    assert spark_rows(text.running_word_count(spark, data_dir)) == running


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_text_scan_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = Counter((r.value,) for r in text_lines(spark, data_dir).collect())
    assert spark_rows(text.text_scan(spark, data_dir)) == expected


def test_parse_examples(spark):
    from evflow.functions.parse import parse_click_line
    # made-up raw lines for the test, including malformed ones
    vals = ["a, /x, 12", "a, /x", "a, /x, 1.5", None, "", " \tb ,/y,  -7\r", "c,/z,+3",
            "d, /w, 99999999999999999999", ", /v, 5", "e, /u, 5,"]
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    got = [tuple(r[0]) for r in df.select(parse_click_line("value")).collect()]
    assert got == [(True, "a", "/x", 12), (False, None, None, None), (False, None, None, None),
                   (False, None, None, None), (False, None, None, None),
                   (True, "b", "/y", -7), (False, None, None, None), (False, None, None, None),
                   (True, "", "/v", 5), (False, None, None, None)]
