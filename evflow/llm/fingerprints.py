"""Document fingerprints in built-in column functions only.

A text's shingles are its runs of five words (the whole text, if it has
fewer). Each is hashed to 48 bits, and the sketch keeps the ``SKETCH_SIZE``
smallest distinct values in order. Sketches of two parts merge into that of
their union, and two sketches estimate how alike the texts are, how much of
one is in the other and how many distinct shingles there are. Equal texts
have equal fingerprints; a text without words has an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evflow.llm.texts import read_documents

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Append the sketch of a text column; a null text counts as empty.

    The word hashes are a column of their own, so that they are computed once
    for all shingles of a text.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE_PATTERN), lambda w: w != "")
    hashes = f"{name}_words"
    h = F.col(hashes)
    shingles = F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda x, i: F.shiftrightunsigned(F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE_WORDS)]), 64 - HASH_BITS))
    whole = F.array(F.shiftrightunsigned(F.xxhash64(h), 64 - HASH_BITS))
    values = F.when(F.size(h) >= SHINGLE_WORDS, shingles).when(F.size(h) > 0, whole).otherwise(F.array().cast("array<bigint>"))
    return (df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(name, F.slice(F.array_distinct(F.sort_array(values)), 1, SKETCH_SIZE)).drop(hashes))


def as_text(sketch: Column) -> Column:
    """A sketch as one string of fixed-width hexadecimal values."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), HASH_BITS // 4, "0")), "")


def merged(a: Column, b: Column) -> Column:
    """Sketch of the union of two parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1; two empty texts are alike."""
    union = merged(a, b)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    return F.when(F.size(a) < SKETCH_SIZE, F.size(a).cast("double")).otherwise(
        (SKETCH_SIZE - 1) * float(2 ** HASH_BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def with_next(df: DataFrame, columns: list[str]) -> DataFrame:
    """Append ``next``: the given columns of the row with the next doc_id; the
    last row gets those of the first.

    Ids are cut into ranges of about equal size. The first row of a range is
    also put at the end of the range before it, so that each range finds its
    next rows alone. A null id comes first; rows of equal id follow each other
    in the order of their text's hash.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-2 ** 63))
    cuts = df.select(F.percentile_approx(key, [i / ranges for i in range(ranges + 1)], 100 * ranges).alias("c")).first()["c"]
    first = df.select(F.min(key)).first()[0]
    if first is None:
        first, cuts = 0, []
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted({*cuts, first} - {first})]) if cuts else F.array().cast("array<bigint>")
    own = F.size(F.filter(cuts, lambda c: c <= F.col("order_key")))
    ends = F.when(F.col("order_key") == first, F.array(F.struct(own.alias("part"), F.lit(0).alias("kind")), F.struct(F.size(cuts).alias("part"), F.lit(2).alias("kind"))))
    ends = ends.when(F.array_contains(cuts, F.col("order_key")), F.array(F.struct(own.alias("part"), F.lit(0).alias("kind")), F.struct((own - 1).alias("part"), F.lit(1).alias("kind"))))
    ends = ends.otherwise(F.array(F.struct(own.alias("part"), F.lit(0).alias("kind"))))
    following = Window.partitionBy("place.part").orderBy("place.kind", "order_key", "tie")
    return (df.withColumn("order_key", key).withColumn("tie", F.xxhash64("text"))
            .withColumn("place", F.explode(ends))
            .withColumn("next", F.lead(F.struct(*columns)).over(following))
            .where("place.kind = 0").drop("order_key", "tie", "place"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited form.

    The edited text ends with the beginning of the next document instead of
    its own last half. ``near_edited`` and ``near_next`` are the estimated
    likeness of a text to its edited form and to the next document.
    """
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring(F.col("next.text"), F.lit(1), half))
    docs = with_next(with_sketch(docs, "text", "sketch"), ["text", "sketch"])
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    docs = docs.select("doc_id", "n_chars", "edited", "sketch", F.col("next.sketch").alias("next_sketch"))
    return with_sketch(docs, "edited", "edited_sketch").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
