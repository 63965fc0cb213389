"""Inserting job results into catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def insert_into_table(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert rows into a catalog table, creating it on first use."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.insertInto(table, overwrite=overwrite)
    else:
        df.write.saveAsTable(table)


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Write rows into a Parquet table with one folder for each value of
    ``part``. Values that ``df`` has are replaced, so that a job that runs again
    leaves the same rows; all others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
