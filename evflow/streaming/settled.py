"""Streams that wait for late rows as long as any can still come.

A watermark with a fixed delay loses the rows that are later than that. Here the
input itself says when a time is over: the earliest event time of every file is
known before the stream starts, so after each micro-batch the earliest time
among the files not read yet is a bound that no later row can undercut. Rows
stay open until the bound has passed them and have their effect exactly once.

A micro-batch writes its results, the rows still open, the bound and the files
that it read into folders named by its id. A batch that runs again after a stop
replaces its own folders. The open rows are all the state there is.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evflow.operators.ranking import top_n
from evflow.operators.windows import START, bounds, window_counts
from evflow.plans.patterns import fail_matches
from evflow.session import scratch_path
from evflow.sources.tables import read_table, table_path
from evflow.streaming.sources import folder_stream

Results = DataFrame | dict[str, DataFrame]
Step = Callable[[DataFrame, int | None, int | None], tuple[Results, DataFrame] | tuple[Results, DataFrame, DataFrame]]


def first_times(spark: SparkSession, path: str, time_column: Column | str = "ts") -> DataFrame:
    """(file_path, first) of every Parquet file with timed rows in a folder."""
    return spark.read.parquet(path).groupBy("_metadata.file_path").agg(F.min(time_column).alias("first")).where("first is not null")


def settle_stream(rows: DataFrame, times: DataFrame, gather: Callable[[DataFrame], DataFrame], step: Step, output: str, checkpoint: str,
                  available_now: bool = False):
    """Start a stream over files whose earliest times are in ``times``.

    ``rows`` has the column ``file_path``. ``gather`` reduces a batch to what has to
    stay open. ``step`` gets all that is open, the bound before the batch and the
    bound after it (in the unit of ``times``; null before the first batch, and once all files are
    read), and returns the results to write and what stays open. Several kinds of
    results are given by name. A third table that both come from, and that the
    step has persisted, is released after they are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = lambda name, n=batch_id: f"{output}/{name}/batch={n}"
        batch, shared = batch.persist(), []
        try:
            batch.select("file_path").distinct().write.mode("overwrite").parquet(part("read"))
            read = spark.read.parquet(f"{output}/read").where(F.col("batch") <= batch_id)
            bound = spark.read.parquet(f"{output}/files").join(read, "file_path", "left_anti").agg(F.min("first")).first()[0]
            still_open, before = gather(batch.drop("file_path")), None
            if batch_id:
                still_open = still_open.unionByName(spark.read.schema(still_open.schema).parquet(part("open", batch_id - 1)))
                before = spark.read.schema("bound long").parquet(part("bound", batch_id - 1)).first()[0]
            results, still_open, *shared = step(still_open, before, bound)
            for name, found in (results if isinstance(results, dict) else {"results": results}).items():
                found.write.mode("overwrite").parquet(part(name))
            still_open.write.mode("overwrite").parquet(part("open"))
            spark.range(1).select(F.lit(bound).cast("long").alias("bound")).write.mode("overwrite").parquet(part("bound"))
        finally:
            for table in [batch, *shared]:
                table.unpersist()

    times.write.mode("ignore").parquet(f"{output}/files")
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def settled_results(spark: SparkSession, output: str, name: str = "results") -> DataFrame:
    return spark.read.parquet(f"{output}/{name}").drop("batch")


def top_urls_stream(clicks: DataFrame, times: DataFrame, output: str, checkpoint: str, size_ms: int = 10_000, slide_ms: int = 5_000, n: int = 2,
                    available_now: bool = False):
    """The ``n`` most viewed URLs of each sliding window, written once when no
    more click can fall into it. Counts per window and URL stay open."""

    def gather(batch: DataFrame) -> DataFrame:
        return window_counts(batch.where("ts is not null and url is not null").select("url", "ts"), ["url"], "ts", size_ms, slide_ms)

    def step(counts: DataFrame, before: int | None, bound: int | None) -> tuple[DataFrame, DataFrame]:
        counts = counts.groupBy(START, "url").agg(F.sum("cnt").alias("cnt"))
        over = F.lit(True) if bound is None else F.col(START) + size_ms <= bound
        ranked = top_n(counts.where(over), [START], [F.desc("cnt"), F.asc("url")], n)
        return ranked.select(*bounds(START, size_ms), "rank", "url", "cnt"), counts.where(~over)

    return settle_stream(clicks, times, gather, step, output, checkpoint, available_now)


def login_fails_stream(attempts: DataFrame, times: DataFrame, output: str, checkpoint: str, available_now: bool = False):
    """Three failed logins of a user in a row, by event time, each written once.

    An attempt is settled when no earlier one can come. Of settled attempts only
    a user's last failures stay, two at most, since new ones may follow them.
    """

    def gather(batch: DataFrame) -> DataFrame:
        return batch.where("ts is not null").select("attempt_id", "user_id", "ip_address", "event_type", "ts")

    def step(waiting: DataFrame, before: int | None, bound: int | None) -> tuple[DataFrame, DataFrame]:
        settled = F.lit(True) if bound is None else F.col("ts") < bound
        done = waiting.where(settled)
        found = fail_matches(done)
        if before is not None:
            found = found.where(F.col("ts_list")[2] >= before)
        places = ("first", "second", "third")
        matches = found.select("user_id", *[F.col("attempt_ids")[i].alias(f"{p}_id") for i, p in enumerate(places)],
                               *[F.col("ts_list")[i].alias(f"{p}_ts") for i, p in enumerate(places)])
        last = top_n(done, ["user_id"], [F.desc("ts"), F.desc("attempt_id")], 2)
        failed = F.coalesce(F.col("event_type") == "fail", F.lit(False))
        only_fails = F.min(failed).over(Window.partitionBy("user_id").orderBy("rank"))
        return matches, waiting.where(~settled).unionByName(last.withColumn("open", only_fails).where("open").select(waiting.columns))

    return settle_stream(attempts, times, gather, step, output, checkpoint, available_now)


def arrival_files(spark: SparkSession, data_dir: str, name: str, order: str, batches: int) -> tuple[str, int]:
    """Path of a table's files, and how many to read at once for about ``batches``
    batches. A table in fewer files is copied into so many first, each with a
    range of the arrival id ``order``."""
    table, path = read_table(spark, data_dir, name), table_path(data_dir, name)
    files = len(table.inputFiles())
    if files < batches:
        path = scratch_path(spark, f"{name}-files")
        table.repartitionByRange(batches, order).write.parquet(path)
        files = len(spark.read.parquet(path).inputFiles())
    return path, -(-files // batches)


def run_with_a_stop(start: Callable[[bool], object], batches: int = 1) -> None:
    """Run a stream until ``batches`` are done, stop it, and resume it from its
    checkpoint to the end of the input. ``start`` starts it; with True, it
    ends by itself."""
    query = start(False)
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < batches):
        time.sleep(0.05)
    if query.exception():
        raise query.exception()
    query.stop()
    start(True).awaitTermination()


def _stopped_and_resumed(spark: SparkSession, data_dir: str, name: str, order: str, job: Callable, files: int) -> DataFrame:
    path, at_once = arrival_files(spark, data_dir, name, order, files)
    output = scratch_path(spark, f"{name}-settled")
    rows = folder_stream(spark, path, name, max_files_per_trigger=at_once).select("*", "_metadata.file_path")
    times = first_times(spark, path)
    run_with_a_stop(lambda to_the_end: job(rows, times, output, f"{output}-checkpoint", available_now=to_the_end))
    return settled_results(spark, output)


def stream_restart_top_urls(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """The most viewed URLs per sliding window from a stream of clicks that is
    stopped partway and resumed, as when a job is redeployed: the same rows as
    the batch job, each window once."""
    return _stopped_and_resumed(spark, data_dir, "page_clicks", "click_id", top_urls_stream, files)


def login_fail_stream(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Three failed logins in a row from a stream of attempts that come late and
    in several batches: the same matches as the batch job, each once."""
    return _stopped_and_resumed(spark, data_dir, "login_attempts", "attempt_id", login_fails_stream, files)
