"""Streaming ETL over raw click topic records (partition, offset, value).

Redelivered records (same partition and offset) are dropped within a
watermark on arrival time, lines are parsed with the fixed three-field
schema, valid records are rendered as event text and invalid ones go to a
quarantine with their partition, offset and raw value. Each micro-batch is
written under its batch id, so a replay after a restart rewrites the same
folder instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evflow.functions.parse import parse_click_line
from evflow.functions.strings import format_event
from evflow.streaming.aggregates import window_url_counts
from evflow.streaming.sources import with_event_time


def distinct_records_stream(records: DataFrame, redelivery_window: str = "10 minutes") -> DataFrame:
    """Drop redelivered copies that arrive within ``redelivery_window`` of
    the original (state is kept only that long)."""
    return (records.withWatermark("ingest_ts", redelivery_window)
            .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]))


def parsed_records(records: DataFrame) -> DataFrame:
    return records.withColumn("_p", parse_click_line("value")).select("*", "_p.*").drop("_p")


def topic_etl_stream(records: DataFrame, output: str, quarantine: str, checkpoint: str,
                     available_now: bool = False, redelivery_window: str = "10 minutes"):
    """Start the ETL query: formatted events to ``output``, invalid records
    to ``quarantine`` (both Parquet, one folder per micro-batch)."""
    parsed = parsed_records(distinct_records_stream(records, redelivery_window))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where("ok").select("kafka_partition", "kafka_offset",
                                      format_event("user_name", "url", "ts").alias("value"))
             .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))
            (batch.where(~F.col("ok")).select("kafka_partition", "kafka_offset", "value")
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def feed_url_view_count_stream(records: DataFrame, delay: str, size: str = "10 seconds") -> DataFrame:
    """Views per URL per tumbling window from the topic, after dropping
    redeliveries and unparsable lines.

    A redelivered record has the event time of its original, so one watermark
    on event time serves both the duplicates and the windows. Lines more than
    ``delay`` behind the newest one are not counted."""
    timed = with_event_time(parsed_records(records).where("ok"), delay=delay)
    return window_url_counts(timed.dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]), size)
