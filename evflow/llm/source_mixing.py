"""Mix sources to target weights.

Each source gets a target in words. Its documents fall into blocks by a hash
of their id, which is a random permutation that any task can compute. A
source gives every block once or more and then, in block order, as many
blocks as its target still needs; the last block is filled document by
document. The exact number of blocks of each source is then dealt to output
shards by a splitting tree: a node halves its shards and draws the left
half's blocks from the multivariate hypergeometric distribution, as if all
blocks had been shuffled together. Inside a shard documents are ordered by
another hash.

The plan is one row per source, so texts never need a join on their id. Only
the plan reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from evflow.llm.storage import stored
from evflow.llm.texts import read_documents, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 16
MOST_BLOCKS = 1024
BLOCK_DOCUMENTS = 256


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, n_docs, target): words wanted from each source.

    Sources in code point order, null last, take the weights in turn. Shares
    above ``repeats`` times the source are cut, and the excess is shared out
    again by weight. With sources sorted by size per weight this settles at
    the highest water level that any of them would give.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = (fill.rowsBetween(Window.unboundedPreceding, -1),
                       fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onwards))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("cap", repeats * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "n_docs", "target"))


def split_blocks(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Deal blocks to shards: one row per shard, one column per source."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * left / shards), method="marginals")
    return np.concatenate([split_blocks(drawn, left, random), split_blocks(quotas - drawn, shards - left, random)])


def _fill_last_block(part: pd.DataFrame) -> pd.DataFrame:
    """Choose documents of one block whose sizes add up to what is missing.

    Documents are taken in hash order, except those that don't fit; then the one
    of these whose size is closest to the last gap, if it narrows it. The choice
    is told as all lots up to ``last_lot`` but ``skipped``, and ``picks``.
    """
    lots, index = np.unique(part["lot"].to_numpy(), return_inverse=True)  # equal lots are one decision
    sizes, gap = np.bincount(index, part["size"]), float(part["need"].iloc[0])
    taken = np.zeros(len(lots), bool)
    for i, size in enumerate(sizes.tolist()):
        if 0 < gap >= size:  # without a gap, not even empty texts are added
            taken[i] = True
            gap -= size
    rest = np.flatnonzero(~taken)
    if len(rest):
        best = rest[np.argmin(np.abs(sizes[rest] - gap))]
        taken[best] = abs(sizes[best] - gap) < gap
    # Where fewest lots need to be named.
    named = np.concatenate([[0], np.cumsum(~taken)]) + taken.sum() - np.concatenate([[0], np.cumsum(taken)])
    n = int(named.argmin())
    return pd.DataFrame({"source": [part["source"].iloc[0]], "last_lot": [int(lots[n - 1]) if n else None],
                         "picks": [lots[n:][taken[n:]].tolist()], "skipped": [lots[:n][~taken[:n]].tolist()]})


def _lots(docs: DataFrame) -> F.Column:
    return F.xxhash64(F.lit("lot"), F.col("doc_id"))


def _block(lot, blocks) -> F.Column:
    return F.pmod(F.xxhash64(F.lit("block"), lot), blocks)


def mixing_plan(sizes: DataFrame, shards: int = SHARDS, seed: int = 7, **shares) -> DataFrame:
    """One row per source: its target and how to find its documents' copies."""
    spark = sizes.sparkSession
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.floor(F.col("n_docs") / BLOCK_DOCUMENTS))).cast("long")
    targets = (source_targets(sizes, **shares).withColumn("blocks", blocks)
               .withColumn("whole", F.floor(rate + 1e-9))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    targets = stored(targets, "mix-targets")
    placed = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("block", _block(F.col("lot"), F.col("blocks"))))
    in_order = Window.partitionBy("source").orderBy("block")
    filled = (placed.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
              .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
              .select(F.col("source").alias("of"), F.col("block").alias("last_block"),
                      (F.col("rest") - F.col("before")).alias("need")))
    last = (placed.drop("of").join(filled, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("last_block")))
            .select("source", "size", "lot", "need", "last_block"))
    picked = (last.groupBy("source").applyInPandas(_fill_last_block, "source string, last_lot long, picks array<long>, skipped array<long>")
              .select(F.col("source").alias("by"), "last_lot", "picks", "skipped"))
    plan = (targets.join(filled, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .join(picked, F.col("source").eqNullSafe(F.col("by")), "left").drop("by")
            .withColumn("quota", F.col("whole") * F.col("blocks") + F.coalesce(F.col("last_block") + 1, F.lit(0))))
    rows = plan.orderBy(F.col("source").asc_nulls_last()).collect()
    edges = np.cumsum(split_blocks(np.array([r["quota"] for r in rows], np.int64), shards,
                                   np.random.default_rng(seed)), axis=0) if rows else np.zeros((shards, 0), np.int64)
    return spark.createDataFrame([(*r, [int(x) for x in edges[:, i]]) for i, r in enumerate(rows)],
                                 plan.schema.add("edges", ArrayType(LongType())))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Append ``mix``: the source's size and target, and the shard of each
    copy of the document that the mix takes. Expects a column ``lot``."""
    plan = plan.select(F.struct("*").alias("mix_plan"))
    p = lambda name: F.col(f"mix_plan.{name}")
    block = _block(F.col("lot"), p("blocks"))
    more = F.coalesce((block < p("last_block")) | ((block == p("last_block")) & (
        F.coalesce((F.col("lot") <= p("last_lot")) & ~F.array_contains(p("skipped"), F.col("lot")), F.lit(False)) | F.array_contains(p("picks"), F.col("lot")))), F.lit(False))
    copies = (p("whole") + more.cast("long")).cast("int")
    shard = lambda copy: F.size(F.filter(p("edges"), lambda edge: edge <= copy * p("blocks") + block))
    shards = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard)).otherwise(F.array().cast("array<int>"))
    return (docs.join(plan, F.col("source").eqNullSafe(p("source")))
            .withColumn("mix", F.struct(p("source_size").alias("source_size"), p("target").alias("target"), shards.alias("shards")))
            .drop("mix_plan"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words (0 for a null or empty text) and lot."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size"), _lots(docs).alias("lot")), "mix-sizes")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, and the shards they go to."""
    sizes = document_sizes(read_documents(spark, data_dir))
    return with_copies(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "mix.source_size", "mix.target",
        (F.col("size") * F.size("mix.shards")).alias("taken"), "mix.shards")


def mix_documents(docs: DataFrame, shards: int = SHARDS, **shares) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the
    columns of ``docs``. Rows of a shard lie together, in random order.

    Repeated rows are mixed each; documents that aren't drawn are missing.
    """
    plan = mixing_plan(document_sizes(docs), shards, **shares)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "source", _lots(docs).alias("lot"))
    copies = (with_copies(whole, plan).select("document", "lot", F.posexplode("mix.shards").alias("copy", "shard")))
    place = F.xxhash64("lot", "copy")
    # Each shard is spread over several tasks by the order of its rows.
    return (copies.withColumn("place", place)
            .repartition(F.col("shard"), F.pmod(F.shiftright("place", 32), F.lit(64)))
            .sortWithinPartitions("shard", "place").select("document.*"))
