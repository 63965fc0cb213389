"""Views per URL and window from the raw click topic, as a stream.

Whether a line is late depends on the lines that arrived before it, so lines are
judged in arrival order even where files are read in another one: a line waits
until no earlier one can come (see ``settled``). Copies of a line have its
arrival id and are settled together with it, so none has to be remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.operators.ordered import id_bucket, prefix_fold
from evflow.plans.feed import PARSE_SQL, parsed_lines
from evflow.plans.lateness import DELAY_MS, LATENESS_MS, WINDOW_MS, with_status
from evflow.session import scratch_path
from evflow.streaming.settled import arrival_files, first_times, run_with_a_stop, settle_stream, settled_results
from evflow.streaming.sources import folder_stream


def feed_counts_stream(lines: DataFrame, first_ids: DataFrame, output: str, checkpoint: str, delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                       window_ms: int = WINDOW_MS, available_now: bool = False):
    """Start counting the lines of a stream of files, whose smallest arrival ids are
    in ``first_ids``.

    Each batch writes ``changes`` of window counts, in which a late line corrects
    its window, the side output ``too_late``, and the lines that don't parse as
    ``quarantine``. Of settled lines only the one with the latest event time stays.
    """

    def gather(batch: DataFrame) -> DataFrame:
        return parsed_lines(batch.select("feed_id", "value"))

    def step(waiting: DataFrame, before: int | None, bound: int | None) -> tuple[dict[str, DataFrame], DataFrame]:
        waiting = waiting.dropDuplicates(["feed_id"])
        settled = F.lit(True) if bound is None else F.col("feed_id") < bound
        is_new = F.lit(True) if before is None else F.col("feed_id") >= before
        done = waiting.where(settled)
        valid = prefix_fold(done.where("ok"), [], ["feed_id"], id_bucket("feed_id"), {"m": ("max", F.col("ts"))}, inclusive=False)
        judged = with_status(valid.where(is_new), delay_ms, lateness_ms, window_ms)
        window = [F.timestamp_millis("ws_ms").alias("window_start"), F.timestamp_millis(F.col("ws_ms") + window_ms).alias("window_end")]
        status = F.col("status")
        changes = judged.groupBy("url", "ws_ms").agg(F.count_if(status != "too_late").alias("cnt"), F.count_if(status == "late").alias("late_rows"),
                                                     F.count_if(status == "too_late").alias("too_late_rows"))
        results = {"changes": changes.select("url", *window, "cnt", "late_rows", "too_late_rows"),
                   "too_late": judged.where(status == "too_late").select("feed_id", "user_name", "url", "ts", *window),
                   "quarantine": done.where(~F.col("ok") & is_new).select("feed_id", "value")}
        latest = done.where("ok").agg(F.max(F.struct("ts", *[c for c in done.columns if c != "ts"])).alias("line")).where("line is not null")
        return results, waiting.where(~settled).unionByName(latest.select("line.*"))

    return settle_stream(lines, first_ids, gather, step, output, checkpoint, available_now)


def feed_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current counts of all windows."""
    counts = ("cnt", "late_rows", "too_late_rows")
    return settled_results(spark, output, "changes").groupBy("url", "window_start", "window_end").agg(*[F.sum(c).alias(c) for c in counts])


def late_feed_url_count(spark: SparkSession, data_dir: str, files: int = 3) -> DataFrame:
    """Views per URL and 10-second window from raw topic lines, with how many came
    late and how many too late to count, from a stream that is stopped and resumed."""
    path, at_once = arrival_files(spark, data_dir, "click_feed", "feed_id", files)
    output = scratch_path(spark, "feed-counts")
    lines = folder_stream(spark, path, "click_feed", max_files_per_trigger=at_once).select("*", "_metadata.file_path")
    first_ids = first_times(spark, path, "feed_id")
    run_with_a_stop(lambda to_the_end: feed_counts_stream(lines, first_ids, output, f"{output}-checkpoint", available_now=to_the_end))
    return feed_counts(spark, output)


LATE_FEED_URL_COUNT_SQL = PARSE_SQL + """,
d AS (SELECT DISTINCT feed_id, f2 AS url, CAST(f3 AS BIGINT) AS ts FROM v WHERE ok),
m AS (SELECT *, max(ts) OVER (ORDER BY feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
             ts - (((ts % 10000) + 10000) % 10000) AS ws FROM d),
l AS (SELECT *, CASE WHEN m - 2000 >= ws + 70000 THEN 2 WHEN m - 2000 >= ws + 10000 THEN 1 ELSE 0 END AS late FROM m)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) FILTER (WHERE late < 2) AS cnt,
       count(*) FILTER (WHERE late = 1) AS late_rows, count(*) FILTER (WHERE late = 2) AS too_late_rows
FROM l GROUP BY url, ws
"""
