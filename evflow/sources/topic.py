"""Message-topic records (Kafka shape: partition, offset, value).

A record is identified by ``(partition, offset)``; a redelivered copy has
the same identity and contents and is processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset)."""
    return records.dropDuplicates(["kafka_partition", "kafka_offset"])


def topic_columns(messages: DataFrame) -> DataFrame:
    """Topic messages in the columns of this library: where a record stands in the
    topic, when it arrived, and its value as text."""
    return messages.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                           F.col("timestamp").alias("ingest_ts"), F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      group_id: str | None = None, starting_offsets: str = "latest",
                      extra: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of string values with their arrival times,
    as ``topic_etl_stream`` takes it.

    ``starting_offsets`` is ``latest`` (only records written after the
    query starts) or ``earliest``; consumed offsets are recorded in the
    query's checkpoint. Requires the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    return topic_columns(reader.load())


def write_topic_stream(df: DataFrame, bootstrap_servers: str, topic: str,
                       checkpoint: str, value_col: str = "value",
                       key_col: str | None = None):
    """Write string values to a topic; progress is checkpointed, so a
    restarted query resumes where it stopped."""
    cols = [F.col(value_col).alias("value")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    return (df.select(*cols).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
