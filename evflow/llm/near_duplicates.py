"""Near-duplicate documents from bottom-k sketches.

A document's set holds its distinct five-word shingles. One hash function
gives every shingle a value, and the ``SKETCH`` smallest values are kept.
Documents with equal sets are one class from then on.

*Candidates.* Inverted lists hold the classes that kept a value. Two sets as
alike as wanted have at least ``least_common`` values in common, so each class
is listed only under its rarest values: those that remain when all but that
many are left out. Passages that many documents quote drop out this way, while
no alike pair does. In a short list all members are compared. In a long one,
which comes from a large group of near copies, every member is compared with
the centre of its size class and of two on each side: the member whose values
are the most common, so the text that the copies were made from. Members that
are still apart from a list's largest component after that are compared with all
members, in blocks of bounded size. That work grows with the number of members
apart times the number of members, but only links leave a block.

*Checks.* The sketch of the union estimates the likeness and drops hopeless
pairs; the full sets of both texts decide. A pair whose ends are already
connected needs no check, so links are sought in turns: the best partner of
each class, one pair between any two components, then all pairs that are left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.components import components
from evflow.llm.storage import stored
from evflow.llm.texts import (U64, map_chunks, mixed, read_documents, shingle_hashes, text_chunks,
                              word_hashes, words_of)

SHINGLE_WORDS = 5
LIKENESS = 75
SKETCH = 32
# Of the 32 smallest values of a union, alike sets share 24 on average and fewer than this once in a million.
LEAST_COMMON = 12
SHORT_LIST = 8
# Sets of one size class differ by less than this factor.
SIZE_CLASS = 1.16
# A block of a long list holds about so many shingles, and a small set counts as SMALL_SET.
BLOCK_SHINGLES = 1 << 17
SMALL_SET = 128
COLUMNS = 4096


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, _, row = words_of(data, offsets)
    words = word_hashes(data, starts)
    shingles = shingle_hashes(words, SHINGLE_WORDS)
    edges = np.searchsorted(row, np.arange(len(offsets)))
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(mixed(np.bitwise_xor.reduce(mixed(words[a:b] + np.arange(1, b - a + 1, dtype=U64)), keepdims=True)))
        else:
            sets.append(np.zeros(0, U64))
    return sets


def _signature(data, offsets):
    sets = shingle_sets(data, offsets)
    # Signed order is as good as any for choosing the smallest values.
    sketches = [np.sort(s.view(np.int64))[:SKETCH] for s in sets]
    with np.errstate(over="ignore"):
        sums = np.array([mixed(s).sum(dtype=U64) for s in sets], U64)
    ends = np.cumsum([0] + [len(s) for s in sketches]).astype(np.int32)
    return [np.array([len(s) for s in sets], np.int64), sums.view(np.int64),
            np.array([np.bitwise_xor.reduce(s) if len(s) else 0 for s in sets], U64).view(np.int64),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches)))]


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, set size, two digests of the whole set, and the sketch."""
    return map_chunks(docs.select("doc_id", "text"), "text", _signature,
                      "n_shingles long, sum_digest long, xor_digest long, sketch array<long>", ["doc_id"])


def _rare_values(classes: DataFrame) -> DataFrame:
    """Inverted lists (value, id, n, listed, central) under each class's rarest
    values; ``central`` adds up how common its values are."""
    values = classes.select("id", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
    # Where an alike set may be larger than a sketch, its sketch lacks some of the common values.
    least = F.when(F.col("k") <= SKETCH * LIKENESS // 100, F.ceil(F.col("k") * LIKENESS / 100)).otherwise(LEAST_COMMON)
    places = F.greatest(F.lit(0), F.col("k") - least + 1 - (F.col("k") - F.size("shared"))).cast("int")
    return (values.join(common, "value").groupBy("id", "n", "k")
            .agg(F.sort_array(F.collect_list(F.struct("listed", "value"))).alias("shared"))
            .select("id", "n", F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x["listed"]).alias("central"),
                    F.explode(F.slice("shared", 1, places)).alias("x"))
            .select("x.value", "id", "n", "x.listed", "central"))


def _similar_size(a: str, b: str) -> F.Column:
    return 100 * F.least(a, b) >= LIKENESS * F.greatest(a, b)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with a < b and the number of lists that show them."""
    return (pairs.where(_similar_size("n", "other_n") & (F.col("id") != F.col("other")))
            .groupBy(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).agg(F.count("*").alias("lists")))


def _with_centres(members: DataFrame) -> DataFrame:
    """Join each list's members to the most central ones of their own size
    class and of two on each side, as far as alike sets can be apart."""
    members = members.withColumn("size", F.floor(F.log("n") / math.log(SIZE_CLASS)))
    centres = (members.groupBy("value", "size").agg(F.max(F.struct("central", (-F.col("id")).alias("first"), "id", "n")).alias("x"))
               .select("value", F.explode(F.array(*[F.col("size") + k for k in range(-2, 3)])).alias("size"),
                       F.col("x.id").alias("other"), F.col("x.n").alias("other_n")))
    return members.join(centres, ["value", "size"])


def _first_pairs(lists: DataFrame) -> DataFrame:
    other = lists.select("value", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("listed").alias("other_listed"))
    short = (lists.where(F.col("listed") <= SHORT_LIST).join(other.where(F.col("other_listed") <= SHORT_LIST), "value")
             .where("id < other"))
    long = _with_centres(lists.where(F.col("listed") > SHORT_LIST))
    columns = ["id", "n", "other", "other_n"]
    return _ordered(short.select(columns).unionByName(long.select(columns)))


def common_counts(sets: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """Number of values that each of ``rows`` has in common with every set."""
    sizes = sets.value_lengths().to_numpy()
    _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(rows), len(sizes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        total += has[rows] @ has.T
    return total


def _links_of_block(block: pa.Table) -> pa.Table:
    """Links that join the members outside the block's largest component to
    each other and to that component, as far as they are alike."""
    block = block.combine_chunks()
    ids, component = block["id"].to_numpy(), block["component"].to_numpy()
    names, times = np.unique(component, return_counts=True)
    main = component == names[times.argmax()]
    outside, sets, links = np.flatnonzero(~main), block["shingles"].combine_chunks(), []
    if len(outside):
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        common = common_counts(sets, outside)
        alike = 100 * common.astype(np.int64) >= LIKENESS * (sizes[outside][:, None] + sizes - common.astype(np.int64))
        inside = alike[:, main]
        links += zip(ids[outside[inside.any(axis=1)]].tolist(), ids[main][inside.argmax(axis=1)[inside.any(axis=1)]].tolist())
        # One link to each member that can be reached is enough.
        alike, new = alike[:, outside], np.ones(len(outside), bool)
        for start in range(len(outside)):
            waiting = [start] if new[start] else []
            new[start] = False
            while waiting:
                at = waiting.pop()
                found = np.flatnonzero(alike[at] & new)
                new[found] = False
                waiting += found.tolist()
                links += [(int(ids[outside[at]]), int(ids[outside[other]])) for other in found]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _set_column(data, offsets):
    sets = shingle_sets(data, offsets)
    ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))]


def _links_outside(lists: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """All links of long lists that the centres left out.

    A list is dealt to blocks at random, and every two of them meet in a task.
    """
    rows = (lists.where(F.col("listed") > SHORT_LIST).join(found, "id", "left")
            .select("value", "id", "n", F.coalesce("component", "id").alias("component")))
    rows = stored(rows, "near-lists")
    parts = (rows.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                       F.ceil(F.sum(F.greatest("n", F.lit(SMALL_SET))) / BLOCK_SHINGLES).alias("blocks"))
             .where("x < y").select("value", "blocks"))
    lot = F.pmod(F.xxhash64("value", "id"), F.col("blocks"))
    rows = (rows.join(parts, "value").withColumn("lot", lot)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("lot <> other or blocks = 1")
            .select("value", F.least("lot", "other").alias("x"), F.greatest("lot", "other").alias("y"), "id", "component"))
    apart = texts.join(rows.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = map_chunks(apart, "text", _set_column, "shingles array<long>", ["doc_id"])
    return (rows.join(sets, F.col("id") == F.col("doc_id")).select("value", "x", "y", "id", "component", "shingles")
            .groupBy("value", "x", "y").applyInArrow(_links_of_block, "a long, b long").distinct())


def _is_alike(batches):
    """Keep the pairs of texts whose full sets are alike enough."""
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            part, sets = batch.slice(start, 128), []
            for name in ("text_a", "text_b"):
                column = part.column(part.schema.get_field_index(name))
                sets.append([s for _, _, data, offsets in text_chunks(column) for s in shingle_sets(data, offsets)])
            common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], np.int64)
            union = np.array([len(a) + len(b) for a, b in zip(*sets)], np.int64) - common
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= LIKENESS * union))


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that pass the sketch estimate and then the full sets."""
    sketch = lambda end: classes.select(F.col("id").alias(end), F.col("sketch").alias(f"sketch_{end}"))
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    hopeful = (pairs.select("a", "b").join(sketch("a"), "a").join(sketch("b"), "b")
               .where(common * SKETCH >= LEAST_COMMON * F.size(union)).select("a", "b"))
    hopeful = stored(hopeful, "near-pairs")
    text = lambda end: texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))
    return hopeful.join(text("a"), "a").join(text("b"), "b").mapInArrow(_is_alike, hopeful.schema)


def _between(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs whose ends are not connected yet, with their components."""
    end = lambda e: found.select(F.col("id").alias(e), F.col("component").alias(f"in_{e}"))
    return (pairs.join(end("a"), "a", "left").join(end("b"), "b", "left")
            .withColumn("in_a", F.coalesce("in_a", "a")).withColumn("in_b", F.coalesce("in_b", "b")).where("in_a <> in_b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Components join documents over links of at least 75% common shingles.
    Texts of fewer than five words have their whole sequence as one shingle;
    null and empty texts have none and stay alone. Of each component the
    smallest id is kept; rows without an id are kept too. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signatures(docs), "near-signatures")
    same = ["n_shingles", "sum_digest", "xor_digest"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    members = stored(signed.drop("sketch").join(classes, same, "left").withColumn("id", F.coalesce("id", "doc_id")), "near-members")
    first = members.where("doc_id = id").select(F.col("id").alias("first"), *[F.col(c).alias(f"first_{c}") for c in same])
    classes = stored(signed.join(first, [F.col("doc_id") == F.col("first"), *[F.col(c) == F.col(f"first_{c}") for c in same]])
                     .where("n_shingles > 0").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch"), "near-classes")
    lists = stored(_rare_values(classes), "near-lists")
    texts = stored(docs.join(lists.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "near-texts")

    pairs = stored(_first_pairs(lists), "near-pairs")
    both = pairs.select("a", "b", "lists", F.explode(F.array("a", "b")).alias("id"))
    best = both.groupBy("id").agg(F.max(F.struct("lists", (-F.col("a")).alias("by_a"), (-F.col("b")).alias("by_b"))).alias("x"))
    best = best.select((-F.col("x.by_a")).alias("a"), (-F.col("x.by_b")).alias("b")).distinct()
    links = stored(_confirmed(best, classes, texts), "near-links")
    found = components(links)

    pairs = stored(_between(pairs, found), "near-pairs")
    one = (pairs.groupBy(F.least("in_a", "in_b").alias("x"), F.greatest("in_a", "in_b").alias("y"))
           .agg(F.max(F.struct("lists", "a", "b")).alias("best")).select("best.a", "best.b"))
    links = links.unionByName(stored(_confirmed(one, classes, texts), "near-links"))
    found = components(links)

    rest = _between(pairs.select("a", "b"), found).select("a", "b")
    more = stored(_confirmed(rest, classes, texts).unionByName(_links_outside(lists, found, texts)), "near-links")
    if not more.isEmpty():
        found = components(links.unionByName(more))
    return (members.join(found, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, data_dir))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns. A row with
    a null id can't be compared and stays."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["copy_id"], "left_anti")
