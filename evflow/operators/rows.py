"""Row-level operators: flat maps, routing, explicit partitioning and maps
with per-task setup and teardown."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PACK_BYTES = 8 << 20  # Arrow bytes of the rows that are dealt out together


def flat_map_values(df: DataFrame, keep: Sequence[str], values: Column,
                    pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per element of the array ``values`` (a null array gives no
    rows, null elements are kept), numbered from 0 in ``pos``."""
    return df.select(*keep, F.posexplode(values).alias(pos, value)) \
        .withColumn(pos, F.col(pos).cast("int"))


def route(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Tag every row with the first route whose predicate holds (exclusive
    routing; a null predicate does not match)."""
    expr = F.lit(default)
    for label, pred in reversed(list(routes)):
        expr = F.when(F.coalesce(pred, F.lit(False)), F.lit(label)).otherwise(expr)
    return df.withColumn(name, expr)


def split_routes(routed: DataFrame, labels: Sequence[str], name: str = "route",
                 cache: bool = True) -> dict[str, DataFrame]:
    """One consumable DataFrame per route label (the side outputs).

    The routed input is persisted so that consuming several outputs scans
    the source once.
    """
    if cache:
        routed = routed.persist()
    return {label: routed.where(F.col(name) == label) for label in labels}


def spread_evenly(df: DataFrame, n: int, seed: int | None = None, packed: bool = False) -> DataFrame:
    """Round-robin (or, with a seed, random) redistribution into ``n``
    partitions; rows are unchanged and partitions end up near equal whatever
    the key skew.

    Few partitions of a large table read a lot each. ``packed`` deals the rows
    out in compressed chunks, which take about a quarter of the bytes for
    clicks. It takes no seed, and is for rows that come in the same order when
    a task runs again, such as those of a stored table.
    """
    if packed:
        if seed is not None:
            raise ValueError("packed rows are dealt out in turn, not at random")
        return _unpack_rows(place_by_id(_pack_rows(df, n), n, F.col("place")), df.schema)
    if seed is None:
        return df.repartition(n)
    return df.repartition(n, F.rand(seed))


def _pack_rows(df: DataFrame, n: int) -> DataFrame:
    """Chunks of rows as Parquet bytes in ``rows``, each for the partition ``place``."""

    def deal(held: list[pa.RecordBatch], turn: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        deltas = {f.name: "DELTA_BINARY_PACKED" for f in table.schema
                  if pa.types.is_int64(f.type) or pa.types.is_timestamp(f.type)}
        others = [name for name in table.column_names if name not in deltas]
        cuts = [table.num_rows * k // n for k in range(n + 1)]
        places, chunks = [], []
        for k, (first, last) in enumerate(zip(cuts, cuts[1:])):
            if first < last:
                sink = pa.BufferOutputStream()
                pq.write_table(table.slice(first, last - first), sink, compression="zstd",
                               use_dictionary=others, column_encoding=deltas)
                places.append((k + turn) % n)
                chunks.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(chunks, pa.binary())],
                                          names=["place", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turn = [], TaskContext.get().partitionId()
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= PACK_BYTES:
                yield deal(held, turn)
                held, turn = [], turn + 1
        if held:
            yield deal(held, turn)

    return df.mapInArrow(run, "place int, rows binary")


def _unpack_rows(packed: DataFrame, schema: StructType) -> DataFrame:
    """The rows of ``_pack_rows``, in the partition where their chunk is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column("rows"):
                yield from pq.ParquetFile(pa.BufferReader(chunk.as_buffer())).iter_batches()

    return packed.mapInArrow(run, schema)


def place_by_id(df: DataFrame, n: int, partition_id: Column) -> DataFrame:
    """Put each row into the partition given by the integer ``partition_id``
    (a custom partitioner): ids outside ``[0, n)`` are rejected by Spark."""
    return df.repartitionById(n, partition_id)


def replicate(df: DataFrame, n: int, name: str = "copy_no") -> DataFrame:
    """Copy every row into each of ``n`` partitions: copy k lands in
    partition k, so every partition holds the whole input."""
    copies = df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col(name))


class TaskLifecycle:
    """Per-task hooks for ``map_with_lifecycle``: ``open`` runs once before a
    task's first batch, ``close`` once after its last (also on failure)."""

    def open(self, partition_id: int) -> None:
        pass

    def close(self) -> None:
        pass


def map_with_lifecycle(df: DataFrame, make_lifecycle: Callable[[], TaskLifecycle],
                       fn: Callable[[pd.DataFrame], pd.DataFrame],
                       schema: StructType | str) -> DataFrame:
    """Vectorised map over Arrow batches with per-task setup and teardown.

    ``fn`` maps one pandas batch to one output batch; ``make_lifecycle`` is
    called inside each task, so it may hold connections or models that must
    not be shipped from the driver.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        life = make_lifecycle()
        life.open(ctx.partitionId() if ctx else 0)
        try:
            for batch in batches:
                yield fn(batch)
        finally:
            life.close()

    return df.mapInPandas(run, schema)
