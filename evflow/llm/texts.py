"""Columnar access to document texts inside Arrow-batched tasks.

A batch of texts is one array of UTF-8 bytes with offsets, so words, lines
and shingles of thousands of documents are found and hashed by a few numpy
calls. A word is a run of bytes other than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
SPACES = (32, 9, 10, 11, 12, 13)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

U64 = np.uint64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_count(text) -> F.Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15)) | U64(1)
_STEP = U64(0x9E3779B97F4A7C15 | 5)


def byte_table(zero: tuple[int, ...] = ()) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for bytes that don't count."""
    table = _BYTE_VALUES.copy()
    table[list(zero)] = 0
    return table


def is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(SPACES)] = True
    return table


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets); a null text is
    empty, and a text is never divided.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def run_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes that begins at ``starts`` and ends before
    the next one; bytes whose table value is 0 don't count."""
    if not len(starts):
        return np.zeros(0, U64)
    lengths = np.diff(np.append(starts, len(data)))
    first = int(starts[0])
    place = np.arange(first, len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _STEP, U64))
    return mixed(np.add.reduceat(table[data[first:]] * powers[place], starts - first))


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte and row number of every word."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    word = ~is_space()[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[edges] = word[edges]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[edges[1:] - 1] = word[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return run_hashes(data, starts, byte_table(SPACES))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes, across rows too:
    callers drop shingles whose first and last word lie in different rows."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * _STEP + words[k:k + n]
    return mixed(total)


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte values over each row."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def map_chunks(df: DataFrame, text: str, measure: Callable, fields: str, keep: list[str] | None = None) -> DataFrame:
    """Append columns computed by ``measure(data, offsets)`` for chunks of texts.

    ``measure`` returns one array per appended column; ``fields`` names and
    types them as DDL. ``keep`` lists the input columns to carry along.
    """
    keep = df.columns if keep is None else keep
    schema = df.select(keep).schema
    for field in df.sparkSession.createDataFrame([], fields).schema:
        schema = schema.add(field)
    positions = [df.columns.index(name) for name in keep]
    at = df.columns.index(text)

    def run(batches):
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(at)):
                part = batch.slice(first, last - first)
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(data, offsets)]
                yield pa.RecordBatch.from_arrays([part.column(p) for p in positions] + new, names=schema.names)

    return df.mapInArrow(run, schema)
