"""Upserting the latest value per key into a key-value hash."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashClient:
    """Minimal client interface: set ``field = value`` in hash ``name``."""

    def hset_many(self, name: str, mapping: dict[str, str]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def redis_client_factory(host: str = "localhost", port: int = 6379) -> Callable[[], HashClient]:
    """A factory for a Redis-backed client (needs the ``redis`` package on
    the executors)."""

    def make() -> HashClient:
        import redis

        class _Redis(HashClient):
            def __init__(self):
                self.conn = redis.Redis(host=host, port=port)

            def hset_many(self, name, mapping):
                self.conn.hset(name, mapping=mapping)

            def close(self):
                self.conn.close()
        return _Redis()
    return make


def latest_per_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The ``value`` of each key's last row in ``order`` (rows with a null
    key or value are ignored); a partial aggregate, so hot keys are cheap."""
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key).agg(F.max_by(value, order).alias(value)))


def upsert_hash(latest: DataFrame, hash_name: str, make_client: Callable[[], HashClient],
                key: str, value: str, chunk: int = 500) -> None:
    """Write each (key, value) into the hash from the executors, in chunks,
    with one client per task."""

    def write(rows: Iterable) -> None:
        client = make_client()
        try:
            buf: dict[str, str] = {}
            for r in rows:
                buf[r[key]] = r[value]
                if len(buf) >= chunk:
                    client.hset_many(hash_name, buf)
                    buf = {}
            if buf:
                client.hset_many(hash_name, buf)
        finally:
            client.close()

    latest.select(key, value).foreachPartition(write)


def upsert_hash_stream(df: DataFrame, hash_name: str, make_client: Callable[[], HashClient],
                       key: str, value: str, order: str, checkpoint: str):
    """Per micro-batch, upsert the latest value of each key in the batch;
    batches apply in order, so the latest arrival wins overall."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_hash(latest_per_key(batch, key, value, order), hash_name, make_client, key, value)

    return (df.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).start())
