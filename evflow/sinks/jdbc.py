"""Appending rows to a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 1000) -> None:
    """Append rows to ``table``; inserts go out in batches of ``batch_size``
    per task. Connection URL, driver and credentials come from the caller."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def append_jdbc_stream(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       checkpoint: str, batch_size: int = 1000):
    """Append every micro-batch of a stream to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, properties, batch_size)

    return (df.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).start())
