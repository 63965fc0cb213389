"""Remove every byte that lies in a long string seen earlier in the corpus.

*Anchors.* Of the ``ANCHOR``-byte strings in a window of ``LENGTH`` bytes, the
one with the smallest hash is the window's anchor. Equal windows have equal
anchors, wherever they stand, so only windows whose anchor occurs twice can
repeat. Neighbouring windows with the same anchor form a block.

*Filter.* One pass counts the anchors. Those that occur twice are marked in a
table of bits that every task gets, and a second pass sends only their blocks
on. The table has a fixed size; if it fills up, the repeated anchors are joined
with the documents instead. A block sent on for nothing changes no result.

*Suffix arrays.* The blocks of an anchor meet in one shard. A shard's blocks
are joined to a text in document order; its suffix array is induced from the
leftmost-smaller suffixes, and the permuted common prefixes show which windows
are equal. The first of equal windows stays, the others are removed.

An anchor with very many documents is dealt to several shards. Each then
reports the first of its equal windows by a 128-bit digest, and the earliest
report stays. Texts of the largest groups of equal texts are known to all tasks,
and their copies are removed as a whole from the start.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.storage import shared_object, stored
from evflow.llm.suffix_arrays import common_prefixes, suffix_array
from evflow.llm.texts import U64, byte_table, mixed, read_documents, text_chunks

LENGTH = 100
ANCHOR = 32
SHARD_DOCUMENTS = 1000
SHARD_BYTES = 2 << 20
CHUNK_BYTES = 1 << 17  # its arrays fit into a core's cache
KNOWN_COPIES = 100_000  # groups of equal texts
FILTER_BITS = 1 << 28
NO_ID = -2 ** 63
SEPARATOR = 255  # never part of UTF-8
_FACTOR = 0x9E3779B97F4A7C15
_SECOND_FACTOR = 0xD1342543DE82EF95


def string_hashes(data: np.ndarray, size: int, factor: int = _FACTOR) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, by joining halves."""
    power = lambda n: U64(pow(factor, n, 1 << 64))
    part, width, total, done = byte_table()[data], 1, None, 0
    while True:
        if size & width:
            if total is None:
                total = part
            else:
                n = len(part) - done
                total = total[:n] * power(width) + part[done:]
            done += width
        if 2 * width > size:
            return mixed(total)
        part = part[:-width] * power(width) + part[width:]
        width *= 2


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, anchor, first window and number of windows of each block."""
    empty = (np.zeros(0, np.int64),) * 4
    if len(data) < LENGTH:
        return empty
    hashes = string_hashes(data, ANCHOR)
    least = (hashes >> U64(32) << U64(32)) | np.arange(len(hashes), dtype=U64)
    width, span = 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    row = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - LENGTH + 1, 0))
    if not len(row):
        return empty
    first_of_row = np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - LENGTH + 1, 0))])
    window = offsets[row] + np.arange(len(row)) - first_of_row[row]
    anchor = (least[window] & U64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    names = (hashes[anchor[begins]] >> U64(16)).astype(np.int64)
    return row[begins], names, window[begins], np.diff(np.append(begins, len(row)))


def anchors(docs: DataFrame) -> DataFrame:
    """(doc_id, owner, anchor, times) for the distinct anchors of each text;
    ``times`` is 2 for an anchor that the text has more than once."""
    names = ["doc_id", "owner", "anchor", "times"]

    def run(batches):
        for batch in batches:
            ids, owners = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, _, data, offsets in text_chunks(batch.column(2), CHUNK_BYTES):
                row, name, _, _ = blocks(data, offsets)
                order = np.lexsort((name, row))
                row, name = row[order], name[order]
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (name[1:] != name[:-1])])) if len(row) else row
                times = np.minimum(np.diff(np.append(new, len(row))), 2)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[first + row[new]], owners[first + row[new]], name[new], times))], names=names)

    return docs.select("doc_id", "owner", "text").mapInArrow(run, "doc_id long, owner long, anchor long, times long")


class AnchorFilter:
    """Bits of the repeated anchors, and how many documents the busy ones have.

    Anchors that share a word of bits share the larger number.
    """

    def __init__(self, words: np.ndarray, bits: np.ndarray, documents: np.ndarray, size: int):
        self.size, self.bits = size, np.zeros(size // 64, U64)
        self.bits[words] = bits.view(U64)
        busy = np.flatnonzero(documents > SHARD_DOCUMENTS)
        busy = busy[np.argsort(words[busy])]
        self.busy, self.documents = np.append(words[busy], size), np.append(documents[busy], 0)

    def full(self) -> bool:
        return int(np.bitwise_count(self.bits).sum()) > self.size // 4

    def find(self, names: np.ndarray, rows: np.ndarray, hits) -> tuple[np.ndarray, np.ndarray]:
        """Places of the anchors that may be repeated, and their documents."""
        slot = names & (self.size - 1)
        found = np.flatnonzero(self.bits[slot >> 6] >> (slot & 63).astype(U64) & U64(1))
        word = slot[found] >> 6
        at = np.searchsorted(self.busy, word)
        return found, np.where(self.busy[at] == word, self.documents[at], 0)


def listed_anchors(names: np.ndarray, rows: np.ndarray, hits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same from a list of (anchor, documents) for each text."""
    sizes = hits.value_lengths().fill_null(0).to_numpy()
    flat = hits.flatten()
    hit_row, hit = np.repeat(np.arange(len(sizes)), sizes), flat.field(0).to_numpy()
    if not len(hit):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, own = mixed(hit.astype(U64)) + hit_row.astype(U64), mixed(names.astype(U64)) + rows.astype(U64)
    order = np.argsort(key)
    at = order[np.minimum(np.searchsorted(key[order], own), len(key) - 1)]
    found = np.flatnonzero(key[at] == own)
    return found, flat.field(1).to_numpy()[at[found]]


def repeated_blocks(docs: DataFrame, find) -> DataFrame:
    """The blocks whose anchor is repeated, with their bytes.

    ``find`` returns the filter's function. Of equal blocks in a batch only the
    first in document order goes to a shard. The others are spans to remove
    already, and have no bytes.
    """
    names = ["anchor", "shard", "doc_id", "owner", "start", "stop", "body"]

    def run(batches):
        for batch in batches:
            leaders: dict[bytes, tuple] = {}
            spans: list[tuple] = []
            ids, owners = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, data, offsets in text_chunks(batch.column(2), CHUNK_BYTES):
                row, name, start, count = blocks(data, offsets)
                found, documents = find()(name, row, batch.column(3).slice(first, last - first) if batch.num_columns > 3 else None)
                row, name, start, count = row[found], name[found], start[found], count[found]
                shards = documents // SHARD_DOCUMENTS + 1
                shard = np.where(shards > 1, (mixed(ids[first + row].astype(U64)) % shards.astype(U64)).astype(np.int64), -1)
                raw, ends = data.tobytes(), start + count + LENGTH - 1
                for a, b, doc, owner, place, anchor, part in zip(start.tolist(), ends.tolist(), ids[first + row].tolist(), owners[first + row].tolist(),
                                                                 (start - offsets[row]).tolist(), name.tolist(), shard.tolist()):
                    body, new = raw[a:b], (doc, owner, place, anchor, part)
                    old = leaders.setdefault(body, new)
                    if old[:3] != new[:3]:
                        if new < old:
                            leaders[body], new = new, old
                        doc, owner, place = new[:3]
                        if spans and spans[-1][:2] == (doc, owner) and spans[-1][2] <= place <= spans[-1][3]:
                            spans[-1] = (doc, owner, spans[-1][2], max(spans[-1][3], place + len(body)))
                        else:
                            spans.append((doc, owner, place, place + len(body)))
            if leaders:
                bodies = pa.array(list(leaders), pa.binary())
                doc, owner, start, anchor, shard = (np.array(c, np.int64) for c in zip(*leaders.values()))
                stop = start + np.array(list(map(len, leaders)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, shard, doc, owner, start, stop)), bodies], names=names)
            if spans:
                doc, owner, start, stop = (np.array(c, np.int64) for c in zip(*spans))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (doc, start, doc, owner, start, stop)), pa.nulls(len(doc), pa.binary())], names=names)

    columns = [c for c in ("doc_id", "owner", "text", "hits") if c in docs.columns]
    return docs.select(columns).mapInArrow(run, "anchor long, shard long, doc_id long, owner long, start long, stop long, body binary")


def equal_windows(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Settle the blocks of one shard.

    ``rows`` holds (document, start, body, open) in document order. Returns the
    spans to remove as (document, start, stop), and (digests, document, start)
    of the first of each group of equal windows in open blocks.
    """
    text = np.frombuffer(b"\xff".join([r[2] for r in rows]) + b"\xff", np.uint8)
    sizes = np.array([len(r[2]) + 1 for r in rows])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(text, LENGTH)
    shared = common_prefixes(text, order, LENGTH)[order]
    group = np.cumsum(shared < LENGTH) - 1
    block = np.repeat(np.arange(len(rows)), sizes)
    inside = np.arange(len(text)) - begins[block] <= sizes[block] - 1 - LENGTH
    order, group = order[inside[order]], group[inside[order]]
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    leader = np.zeros(len(text), bool)
    leader[np.minimum.reduceat(order, starts)] = True
    gone = inside & ~leader
    edge = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
    spans = []
    for a, b in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
        doc, start, _, _ = rows[block[a]]
        offset = start - int(begins[block[a]])
        spans.append((doc, a + offset, b + offset + LENGTH - 1))
    first = np.flatnonzero(leader & np.array([r[3] for r in rows])[block])
    if not len(first):
        return spans, []
    digests = zip(*(string_hashes(text, LENGTH, factor)[first].view(np.int64).tolist() for factor in (_FACTOR, _SECOND_FACTOR)))
    return spans, [(d, rows[b][0], rows[b][1] + p - int(begins[b])) for d, b, p in zip(digests, block[first].tolist(), first.tolist())]


def _settle_shards(batches):
    """Gather whole anchors up to ``SHARD_BYTES`` and settle them together."""
    names = ["doc_id", "owner", "start", "stop", "digest", "digest2"]

    def results(waiting):
        return equal_windows(sorted(waiting, key=lambda r: r[:2])) if waiting else ([], [])

    def batch_of(spans, reports):
        rows = [(*document, start, stop, None, None) for document, start, stop in spans]
        rows += [(*document, start, start + LENGTH, *digests) for digests, document, start in reports]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], names=names)

    waiting, size, key, group, spans = [], 0, None, {}, []

    def close():
        # A single string has nothing left to find, unless other shards may have it too.
        nonlocal size
        if len(group) > 1 or key is not None and key[1] >= 0:
            waiting.extend((document, start, body, key[1] >= 0) for body, (document, start) in group.items())
            size += sum(map(len, group))

    for batch in batches:
        for anchor, shard, doc, owner, start, stop, body in zip(*(c.to_pylist() for c in batch.columns)):
            if body is None:
                spans.append(((doc, owner), start, stop))
                continue
            if (anchor, shard) != key:
                close()
                key, group = (anchor, shard), {}
                if size >= SHARD_BYTES:
                    found, reports = results(waiting)
                    yield batch_of(spans + found, reports)
                    waiting, size, spans = [], 0, []
            # Rows come in document order, so an equal block is a later one, or that of a repeated row.
            if group.setdefault(body, ((doc, owner), start)) != ((doc, owner), start):
                spans.append(((doc, owner), start, stop))
    close()
    found, reports = results(waiting)
    yield batch_of(spans + found, reports)


def _named(docs: DataFrame) -> DataFrame:
    """Texts with what tells documents apart: the id, and a hash of the text."""
    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("owner", F.xxhash64("text")))


def known_copies(docs: DataFrame) -> DataFrame:
    """(same, sha256, first) of the groups of equal texts with the most bytes,
    ``KNOWN_COPIES`` at most; ``first`` is the smallest id."""
    digest = F.sha2(F.col("text").cast("binary"), 256)
    bytes_ = F.octet_length("text").cast("long")
    return (docs.where(bytes_ >= LENGTH).groupBy(F.col("owner").alias("same"), digest.alias("sha256"))
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum(bytes_).alias("bytes"))
            .where("first < last").orderBy(F.desc("bytes"), "sha256").limit(KNOWN_COPIES).select("same", "sha256", "first"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The spans (doc_id, owner, start, stop) to remove from texts, which may overlap.

    ``docs`` has doc_id, text and owner, as ``_named`` makes them.
    """
    spark = docs.sparkSession
    copies = stored(known_copies(docs), "passage-copies")
    marked = (docs.join(F.broadcast(copies), (F.col("owner") == F.col("same")) & (F.col("doc_id") > F.col("first"))
                        & (F.sha2(F.col("text").cast("binary"), 256) == F.col("sha256")), "left")
              .select("doc_id", "owner", "text", F.col("first").isNotNull().alias("copy")))
    whole = marked.where("copy").select("doc_id", "owner", F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("stop"))
    texts = marked.where("not copy").select("doc_id", "owner", "text")

    repeated = anchors(texts).groupBy("anchor").agg(F.sum("times").alias("documents")).where("documents > 1")
    slot = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (repeated.withColumn("slot", slot).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"), F.max("documents").alias("documents")).toArrow())
    known = AnchorFilter(*(words.column(c).to_numpy() for c in ("word", "bits", "documents")), FILTER_BITS)
    if known.full():
        hits = anchors(texts).join(repeated, "anchor").groupBy("doc_id", "owner").agg(F.collect_list(F.struct("anchor", "documents")).alias("hits"))
        texts, find = texts.join(hits, ["doc_id", "owner"]), lambda: listed_anchors
    else:
        shared = shared_object(spark, known)
        find = lambda: shared().find
    found = (repeated_blocks(texts, find).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "doc_id", "owner", "start")
             .mapInArrow(_settle_shards, "doc_id long, owner long, start long, stop long, digest long, digest2 long"))
    found = stored(found, "passage-spans")
    reports, place = found.where("digest is not null"), F.struct("doc_id", "owner", "start")
    earliest = reports.groupBy("digest", "digest2").agg(F.min(place).alias("earliest"))
    later = reports.join(earliest, ["digest", "digest2"]).where(place > F.col("earliest"))
    columns = ["doc_id", "owner", "start", "stop"]
    return found.where("digest is null").select(columns).unionByName(later.select(columns)).unionByName(whole)


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of removed bytes; touching spans are one run."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > stops[:-1]]))
    return list(zip(starts[new].tolist(), stops[np.append(new[1:], len(starts)) - 1].tolist()))


def cut(raw: bytes, runs: list[tuple[int, int]], whole_characters: bool = False) -> bytes:
    """What is left of a text. With ``whole_characters``, a character that is
    only partly in a run stays."""
    kept, at = [], 0
    for start, stop in runs:
        if whole_characters:
            while start < len(raw) and raw[start] & 0xC0 == 0x80:
                start += 1
            while stop < len(raw) and stop > start and raw[stop] & 0xC0 == 0x80:
                stop -= 1
        kept.append(raw[at:start])
        at = max(start, stop)
    return b"".join([*kept, raw[at:]])


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs``, which have doc_id and text, with the ``spans`` of each row as the last column."""
    lists = spans.groupBy(F.col("doc_id").alias("span_id"), F.col("owner").alias("span_owner")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    same = (F.coalesce(docs["doc_id"], F.lit(NO_ID)) == lists["span_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == lists["span_owner"])
    return docs.join(lists, same, "left").select(*[docs[c] for c in docs.columns], lists["spans"])


def _runs(spans: pa.Scalar) -> list[tuple[int, int]]:
    if not spans.is_valid or not len(spans):
        return []
    values = spans.values
    return merged_spans(values.field(0).to_numpy(), values.field(1).to_numpy())


def removed_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row.

    Null texts are empty. Rows that repeat both an id and its text count as
    one document. Rows without an id come before all others, and texts with the
    same id in the order of a hash. Other columns are ignored.
    """

    def apply(batches):
        for batch in batches:
            made = []
            for text, found in zip(batch.column(1), batch.column(2)):
                raw, runs = text.as_buffer().to_pybytes() if text.is_valid else b"", _runs(found)
                made.append((len(raw), sum(b - a for a, b in runs), len(runs), hashlib.sha256(cut(raw, runs)).hexdigest()))
            size, removed, count, digest = zip(*made) if made else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (size, removed, count)), pa.array(digest, pa.string())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (_with_spans(docs, repeated_spans(_named(docs)))
            .mapInArrow(apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated bytes of every document and a digest of what is left."""
    return removed_bytes(read_documents(spark, data_dir))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_chars`` of the
    new text. Characters stay whole. A text that was only repeats is empty."""
    columns = docs.columns

    def apply(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [None if not text.is_valid else cut(text.as_buffer().to_pybytes(), _runs(found), whole_characters=True).decode()
                     for text, found in zip(batch.column(at), batch.column(batch.num_columns - 1))]
            made = [*batch.columns[:-1]]
            made[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(made, names=columns)

    new = _with_spans(docs, repeated_spans(_named(docs))).mapInArrow(apply, docs.schema)
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else new
