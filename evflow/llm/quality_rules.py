"""Quality rules whose cutoffs are certified on labelled documents.

Every text gets counts of symbols, repeated lines, repeated phrases,
capitals, exclamation marks and doubled words. Its severity is the largest
of these shares, each divided by the share that is usual in clean prose.
Documents above a severity cutoff are rejected.

The cutoff of a language is chosen from a fixed grid, walked from the most
lenient value down. A value is certified while the exact binomial tail says
that, among good documents, more than ``max_false_rejections`` would be
rejected with a probability of at most ``confidence_error`` shared out over
all languages (Bonferroni). The walk ends at the first value that isn't
certified, which needs no further correction within a language. Among the
certified values the one that separates the labels best is used. A language
without enough labels has no cutoff and loses only what the base rules
reject.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.llm.storage import stored
from evflow.llm.texts import (U64, byte_table, is_space, map_chunks, mixed, read_documents,
                              run_hashes, shingle_hashes, sums_by_row, word_hashes, words_of)

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_exclamations long, n_doubled_words long")
REPEAT_WINDOW = 8

# Grid of severity cutoffs, from lenient to strict.
CUTOFFS = [round(8 * 0.93 ** i, 4) for i in range(29)]


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts named in ``MEASURES`` for each text of a chunk."""
    rows = len(offsets) - 1
    starts, _, row = words_of(data, offsets)
    count = lambda at: np.bincount(at, minlength=rows).astype(np.int64)
    of = lambda chars: np.isin(np.arange(256), list(chars))[data]
    in_word = ~is_space()[data]
    hashes = word_hashes(data, starts)

    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
    line_starts = line_starts[line_starts < len(data)].astype(np.int64)
    lines = run_hashes(data, line_starts, byte_table((10,)))
    if len(lines):
        line_row = np.searchsorted(offsets, line_starts, "right") - 1
        full = np.add.reduceat(in_word, line_starts, dtype=np.int64) > 0
        lines, line_row = lines[full], line_row[full]
        keys = mixed(lines + line_row.astype(U64))
        order = np.argsort(keys, kind="stable")
        copies = line_row[order[1:][keys[order][1:] == keys[order][:-1]]]
    else:
        line_row = copies = np.zeros(0, np.int64)

    phrases = shingle_hashes(hashes, REPEAT_WINDOW)
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(phrases):
        at = np.flatnonzero(row[:len(phrases)] == row[REPEAT_WINDOW - 1:])
        keys = mixed(phrases[at] + row[at].astype(U64))
        order = np.argsort(keys)
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
        twice = at[order[same[1:] | same[:-1]]]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + REPEAT_WINDOW, -1)
    repeated = row[np.cumsum(covered)[:-1] > 0]
    doubled = row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])]
    return [count(row), sums_by_row(in_word & ((data & 0xC0) != 0x80), offsets),
            sums_by_row(of(SYMBOLS), offsets), count(copies), count(repeated), count(line_row),
            sums_by_row((data >= 65) & (data <= 90), offsets), sums_by_row(data == 33, offsets),
            count(doubled)]


def severity() -> F.Column:
    """Largest share of unwanted content, in units of what clean prose has."""
    share = lambda part, whole, usual: F.col(part) / F.greatest(F.col(whole), F.lit(1)) / usual
    return F.greatest(
        share("n_symbols", "word_chars", 0.02), share("n_dup_lines", "n_lines", 0.3),
        share("n_repeat_words", "n_words", 0.3), share("n_capitals", "word_chars", 0.3),
        share("n_exclamations", "word_chars", 0.02), share("n_doubled_words", "n_words", 0.1))


def base_failed() -> F.Column:
    """Too short, or over 30% of the words in phrases that repeat."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_tail(rejected: int, total: int, rate: float) -> float:
    """Exact probability of at most ``rejected`` hits in ``total`` draws at ``rate``."""
    if total == 0 or rejected >= total:
        return 1.0
    i = np.arange(rejected)
    steps = np.log((total - i) / (i + 1)) + math.log(rate / (1 - rate))
    logs = total * math.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs - logs.max()).sum() * math.exp(logs.max())))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, error: float) -> float | None:
    """Choose a cutoff of one language.

    ``good`` and ``bad`` count labelled documents by how many grid values
    reject them (index 0: none of the grid).
    """
    best, chosen = 0.0, None
    for i, cutoff in enumerate(CUTOFFS):
        # The document is rejected at grid place i if at least len(CUTOFFS) - i values reject it.
        lost, caught = int(good[len(CUTOFFS) - i:].sum()), int(bad[len(CUTOFFS) - i:].sum())
        if binomial_tail(lost, int(good.sum()), rate) > error:
            break
        gain = caught / max(1, bad.sum()) - lost / max(1, good.sum())
        if gain > best + 1e-9:
            best, chosen = gain, cutoff
    return chosen


def fit_cutoffs(measures: DataFrame, labels: DataFrame, max_false_rejections: float = 0.02,
                confidence_error: float = 0.05, max_strata: int = 256) -> DataFrame:
    """One certified cutoff per language: (stratum, cutoff).

    Uses every labelled document that passes the base rules. The
    ``max_strata`` languages with most labels have a stratum of their own;
    all others, and documents without a language, share the stratum ''.
    Only counts reach the driver: at most ``max_strata`` + 1 languages times
    the grid.
    """
    spark = measures.sparkSession
    marks = (labels.where(F.col("quality").isNotNull())
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good")))
    strict = sum(((F.col("severity") > c).cast("int") for c in CUTOFFS), F.lit(0))
    counts = (measures.where(~F.col("base_failed"))
              .select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), strict.alias("level"))
              .join(marks, "doc_id").groupBy("stratum", "level", "good").count())
    counts = stored(counts, "rule-counts")
    largest = [r[0] for r in counts.where("stratum <> ''").groupBy("stratum").agg(F.sum("count").alias("n"))
               .orderBy(F.desc("n"), "stratum").limit(max_strata).collect()]
    named = F.when(F.col("stratum").isin(largest), F.col("stratum")).otherwise("")
    tally: dict[str, np.ndarray] = {s: np.zeros((2, len(CUTOFFS) + 1), np.int64) for s in ["", *largest]}
    for r in counts.groupBy(named.alias("s"), "level", "good").agg(F.sum("count").alias("n")).collect():
        tally[r["s"]][int(r["good"]), r["level"]] += r["n"]
    rows = [(s, certified_cutoff(t[1], t[0], max_false_rejections, confidence_error / len(tally)))
            for s, t in tally.items()]
    return spark.createDataFrame(rows, "stratum string, cutoff double")


def with_verdict(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Append ``cutoff`` and ``kept``. The cutoff table has a bounded number of rows."""
    own = cutoffs.where("stratum <> ''").select(F.col("stratum").alias("own_stratum"), F.col("cutoff").alias("own_cutoff"))
    rest = cutoffs.where("stratum = ''").select("cutoff").first()
    rest = F.lit(rest[0] if rest else None).cast("double")
    cutoff = F.when(F.col("own_stratum").isNotNull(), F.col("own_cutoff")).otherwise(rest)
    return (measures.join(F.broadcast(own), F.col("lang") == F.col("own_stratum"), "left")
            .withColumn("cutoff", cutoff)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("severity") <= F.col("cutoff"), F.lit(True)))
            .drop("own_stratum", "own_cutoff"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the counts, ``severity`` and ``base_failed`` per document.

    A null or empty text has no words and fails the base rules. Repeated
    rows are measured each; other columns are ignored.
    """
    return (map_chunks(docs.select("doc_id", "lang", "text"), "text", measure_texts, MEASURES, ["doc_id", "lang"])
            .withColumn("severity", severity()).withColumn("base_failed", base_failed()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and certified verdict of every document."""
    measures = stored(measure_documents(read_documents(spark, data_dir)), "rule-measures")
    cutoffs = fit_cutoffs(measures, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_verdict(measures, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "severity", "cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The texts are measured twice, once for the cutoffs and once beside their
    own row, so that they are never shuffled.
    """
    cutoffs = fit_cutoffs(stored(measure_documents(docs), "rule-measures"), labels)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "lang", "text")
    measured = (map_chunks(whole, "text", measure_texts, MEASURES, ["document", "lang"])
                .withColumn("severity", severity()).withColumn("base_failed", base_failed()))
    return with_verdict(measured, cutoffs).where("kept").select("document.*")
