"""Word counts and tokenisation over lines of text (``text_lines`` or
plain-text files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evflow.functions.strings import split_on_space
from evflow.operators.ordered import prefix_fold
from evflow.session import scratch_path
from evflow.sources.tables import text_lines
from evflow.sources.text import read_text, write_text_files


def tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per token of each line (split at U+0020 with the classic
    rules), with its 0-based ``pos``."""
    return lines.select("*", F.posexplode(split_on_space(value)).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of ``text_lines``."""
    return tokens(text_lines(spark, data_dir).select("line_id", "value")) \
        .select("line_id", "pos", "token")


def count_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of every exact word (partial counts before the shuffle)."""
    words = lines.select(F.explode(split_on_space(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over ``text_lines`` read as a bounded input."""
    return count_words(text_lines(spark, data_dir).select("value"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over plain-text files (one line per row)."""
    return count_words(read_text(spark, path))


def running_word_count(spark: SparkSession, data_dir: str,
                       line_bucket: int = 4096) -> DataFrame:
    """Running count of each word in (line_id, pos) order: one updated
    count per occurrence. Buckets of ``line_bucket`` lines split hot words
    over many tasks."""
    toks = tokenize(spark, data_dir).withColumnRenamed("token", "word")
    bucket = (F.col("line_id") / line_bucket).cast("bigint")
    out = prefix_fold(toks, ["word"], ["line_id", "pos"], bucket,
                      {"cnt": ("sum", F.lit(1).cast("bigint"))})
    return out.select("line_id", "pos", "word", "cnt")


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file of ``text_lines`` as a UTF-8 text file (lines in
    line_no order) and read the folder back, one row per line."""
    path = scratch_path(spark, "text-scan")
    write_text_files(text_lines(spark, data_dir), path)
    return read_text(spark, path)
