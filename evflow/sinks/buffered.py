"""A sink that writes rows in fixed-size groups and survives restarts.

Every task buffers its rows and writes them ``group_size`` at a time, with a
smaller last group, so nothing stays pending when a micro-batch ends. The target
is JSON Lines in one folder per batch id, on any storage that Spark can write.
A batch that runs again after a stop replaces its whole folder, in however many
partitions it comes, so the target holds every row exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType


def in_groups(lines: DataFrame, group_size: int) -> DataFrame:
    """Join each task's lines into texts of ``group_size`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[str] = []
        for batch in batches:
            pending += batch.column(0).to_pylist()
            full = len(pending) - len(pending) % group_size
            groups = ["\n".join(pending[i:i + group_size]) for i in range(0, full, group_size)]
            pending = pending[full:]
            yield pa.RecordBatch.from_pydict({"value": pa.array(groups, pa.string())})
        if pending:
            yield pa.RecordBatch.from_pydict({"value": pa.array(["\n".join(pending)])})

    return lines.mapInArrow(run, "value string")


def write_groups(batch: DataFrame, root: str, batch_id: int, group_size: int = 10) -> None:
    """Write one batch in groups, in place of an earlier attempt. Timestamps
    are stored as epoch microseconds."""
    plain = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
             for f in batch.schema.fields]
    lines = batch.select(F.to_json(F.struct(*plain), {"ignoreNullFields": "false"}).alias("value"))
    in_groups(lines, group_size).write.mode("overwrite").text(f"{root}/batch={batch_id}")


def buffered_sink_stream(df: DataFrame, root: str, checkpoint: str, group_size: int = 10,
                         available_now: bool = False, processing_time: str | None = None):
    """Start a streaming query that writes every micro-batch in groups."""
    writer = (df.writeStream.foreachBatch(lambda batch, batch_id: write_groups(batch, root, batch_id, group_size))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_groups(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read back what the sink wrote, with the rows' original schema."""
    stored = StructType([StructField(f.name, LongType() if isinstance(f.dataType, TimestampType)
                                     else f.dataType) for f in schema.fields])
    raw = spark.read.schema(stored).option("lineSep", "\n").json(f"{root}/batch=*")
    return raw.select(*[F.timestamp_micros(f.name).alias(f.name)
                        if isinstance(f.dataType, TimestampType) else F.col(f.name)
                        for f in schema.fields])
