"""Plain-text and headerless CSV files, as batches or bounded streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line; only ``\\n`` ends a line, so carriage
    returns and tabs stay in the value. Sub-folders are read too."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path).select("value"))


def read_text_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream of new files (run it with ``availableNow`` for
    a bounded stream)."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select("value")


def write_text_files(lines: DataFrame, path: str, file_col: str = "file_name",
                     order_col: str = "line_no", value_col: str = "value") -> None:
    """Write one text file per distinct ``file_col`` (lines sorted by
    ``order_col``), each line followed by a newline."""
    (lines.repartition(file_col).sortWithinPartitions(file_col, order_col)
     .select(file_col, value_col).write.partitionBy(file_col)
     .option("lineSep", "\n").mode("errorifexists").text(path))


def csv_options(trim: bool = True) -> dict[str, str]:
    """Options for headerless CSV whose fields may carry padding. Only a line
    feed ends a line. A null is written as ``\\N`` and an empty text in quotes; an
    empty field without quotes is read as null."""
    return {"header": "false", "lineSep": "\n", "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": str(trim).lower(),
            "ignoreTrailingWhiteSpace": str(trim).lower(), "mode": "FAILFAST",
            "enforceSchema": "true"}


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str,
                   trim: bool = True) -> DataFrame:
    """A declared CSV table: fixed schema, no header, never inferred. A
    damaged line fails the job instead of vanishing."""
    return spark.read.schema(schema).options(**csv_options(trim)).csv(path)


def read_csv_stream(spark: SparkSession, path: str, schema: StructType | str,
                    trim: bool = True) -> DataFrame:
    return spark.readStream.schema(schema).options(**csv_options(trim)).csv(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Insert rows into a headerless CSV table folder (values written as
    they are; empty strings stay distinguishable from nulls). Texts may not
    contain line feeds."""
    (df.write.mode(mode).option("header", "false").option("lineSep", "\n").option("nullValue", "\\N").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
