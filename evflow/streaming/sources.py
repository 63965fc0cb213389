"""Streaming reads of the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream of new files (declared schema).

    ``name`` may be stored as a single file or as a folder of part files.
    Timestamp columns are cast to the session's ``timestamp`` type.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parq*")


def folder_stream(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files with a table's schema, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_event_time(df: DataFrame, ts_ms: str = "ts", name: str = "event_time",
                    delay: str | None = None) -> DataFrame:
    """Attach an event-time column from epoch milliseconds and, with
    ``delay``, a bounded-out-of-orderness watermark on it. Rows without a
    time are dropped (they have no place in event time)."""
    out = df.where(F.col(ts_ms).isNotNull()).withColumn(name, F.timestamp_millis(ts_ms))
    return out.withWatermark(name, delay) if delay else out
