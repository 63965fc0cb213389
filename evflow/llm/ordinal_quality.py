"""Expected quality grade of a document by ordinal regression.

Grades are ordered, so one weight per hashed word feature moves a document
along a single scale, and ordered thresholds cut the scale into grades:
P(grade <= k) = sigmoid(threshold[k] - score). That gives an expected grade
and the probability of at least a wanted grade, by which documents are
selected.

A word gives two features, itself and its last two bytes, and a third if it
repeats the word before it. A document's counts enter as 1 + log(count), at
unit length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.texts import U64, map_chunks, read_documents, word_hashes, words_of

BUCKETS = 1 << 16
GRADES = 3


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 for low quality, 1 for good but toxic, 2 for good.

    A document with several labels takes the lowest grade; labels without a
    quality are left out, and a missing toxicity counts as not toxic.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min(grade).alias("grade"))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of every feature of a chunk, ordered by row."""
    starts, ends, row = words_of(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    words = word_hashes(data, starts)
    last = data[ends - 1].astype(np.int64) * 257 + np.where(ends - starts > 1, data[ends - 2], 0)
    doubled = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1])) + 1
    buckets = np.concatenate([(words & U64(BUCKETS - 1)).astype(np.int64), last * 40503 % BUCKETS,
                              np.full(len(doubled), 1, np.int64)])
    keys, counts = np.unique(np.concatenate([row, row, row[doubled]]) * BUCKETS + buckets, return_counts=True)
    of, values = keys // BUCKETS, 1 + np.log(counts)
    length = np.sqrt(np.bincount(of, values ** 2))
    return of, keys % BUCKETS, (values / length[of]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for every document and threshold."""
    return sigmoid(scores[:, None] - thresholds)


def equal_error_cut(chances: np.ndarray, good: np.ndarray) -> float:
    """The probability from which to select, so that as large a share of the good
    samples is lost as of the others is kept; 0.5 without samples of both."""
    yes, no = np.sort(chances[good]), np.sort(chances[~good])
    if not len(yes) or not len(no):
        return 0.5
    steps = np.unique(np.append(chances, 1.0))
    lost, kept = np.searchsorted(yes, steps) / len(yes), 1 - np.searchsorted(no, steps) / len(no)
    at = int(np.argmax(lost >= kept))
    return float(steps[max(at - 1, 0)] + steps[at]) / 2


def fit(samples: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 12, batch: int = 128,
        rate: float = 0.5, grades: int = GRADES, seed: int = 5) -> dict:
    """Fit weights and thresholds on (grade, buckets, values) rows by AdaGrad.

    The first threshold and the logarithms of the gaps to the next ones are
    learned, so thresholds stay in order and apart, also where a grade is rare.
    """
    random = np.random.default_rng(seed)
    weights, seen = np.zeros(BUCKETS, np.float64), np.full(BUCKETS, 1e-6)
    first, gaps = -(grades - 2) / 2, np.zeros(grades - 2)
    seen_cuts = np.full(grades - 1, 1e-6)
    for turn in range(passes):
        order = random.permutation(len(samples))
        for at in range(0, len(order), batch):
            part = [samples[i] for i in order[at:at + batch]]
            grade = np.array([g for g, _, _ in part])
            sizes = [len(b) for _, b, _ in part]
            of = np.repeat(np.arange(len(part)), sizes)
            buckets, values = np.concatenate([b for _, b, _ in part]), np.concatenate([v for _, _, v in part])
            scores = np.bincount(of, weights[buckets] * values, len(part))
            widths = np.exp(gaps)
            cuts = first + np.concatenate([[0], np.cumsum(widths)])
            over = np.column_stack([np.ones(len(part)), above(scores, cuts), np.zeros(len(part))])
            lower, upper = over[np.arange(len(part)), grade], over[np.arange(len(part)), grade + 1]
            slope = 1 - lower - upper  # of the log-likelihood by the score
            step = np.bincount(buckets, slope[of] * values, BUCKETS) / len(part)
            seen += step ** 2
            weights += rate * step / np.sqrt(seen)
            chance = np.maximum(lower - upper, 1e-12)
            change = np.zeros(grades + 1)
            np.add.at(change, grade, -lower * (1 - lower) / chance)
            np.add.at(change, grade + 1, upper * (1 - upper) / chance)
            later = np.cumsum(change[1:-1][::-1])[::-1]  # all thresholds behind a gap move with it
            step = np.concatenate([[-slope.sum()], later[1:] * widths]) / len(part)
            seen_cuts += step ** 2
            step *= rate / np.sqrt(seen_cuts)
            first, gaps = first + step[0], gaps + step[1:]
    cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
    scores = np.array([weights[b] @ v for _, b, v in samples])
    best = np.array([g for g, _, _ in samples], np.int64) == grades - 1
    cut = equal_error_cut(above(scores, cuts)[:, -1], best) if samples else 0.5
    return {"weights": weights.astype(np.float32), "thresholds": cuts, "cut": cut}


def training_samples(docs: DataFrame, grades: DataFrame, documents: int = 8000) -> list[tuple]:
    """Features of at most ``documents`` graded documents, chosen by a hash
    of their id with about as many of each grade."""
    sizes = grades.groupBy(F.col("grade").alias("of")).agg(F.count("*").alias("n"))
    lot = F.pmod(F.xxhash64(F.lit("grade"), "doc_id"), F.lit(1 << 30))
    chosen = (grades.join(sizes, F.col("grade") == F.col("of")).orderBy(lot * F.col("n"), "doc_id").limit(documents)
              .select(F.col("doc_id").alias("chosen"), "grade"))

    def features(data, offsets):
        of, buckets, values = text_features(data, offsets)
        ends = np.searchsorted(of, np.arange(len(offsets)))
        cut = lambda x: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), x)
        return [cut(pa.array(buckets, pa.int32())), cut(pa.array(values, pa.float32()))]

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("doc_id", "grade", "text")
    rows = map_chunks(picked, "text", features, "buckets array<int>, shares array<float>", ["doc_id", "grade"]).toArrow()
    rows = rows.sort_by("doc_id")
    return [(g, np.array(b, np.int64), np.array(v, np.float32))
            for g, b, v in zip(rows["grade"].to_pylist(), rows["buckets"].to_pylist(), rows["shares"].to_pylist()) if b]


def grade_documents(docs: DataFrame, model: dict, wanted: int = GRADES - 1, chance: float | None = None) -> DataFrame:
    """doc_id, expected grade, probability of at least the wanted grade, and
    whether that reaches ``chance``, by default the model's own cut for the best
    grade (see ``equal_error_cut``). A text without words has grade 0 and is
    not kept."""
    chance = model["cut"] if chance is None else chance
    model = docs.sparkSession.sparkContext.broadcast(model)

    def grade(data, offsets):
        of, buckets, values = text_features(data, offsets)
        n = len(offsets) - 1
        over = above(np.bincount(of, model.value["weights"][buckets] * values, n), model.value["thresholds"])
        over[np.bincount(of, minlength=n) == 0] = 0
        return [over.sum(axis=1), over[:, wanted - 1].copy()]

    return (map_chunks(docs.select("doc_id", "text"), "text", grade, "expected_grade double, tail_probability double", ["doc_id"])
            .withColumn("kept", F.col("tail_probability") >= chance))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, learned from the labelled ones."""
    docs = read_documents(spark, data_dir)
    grades = grades_from_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return grade_documents(docs, fit(training_samples(docs, grades)))
