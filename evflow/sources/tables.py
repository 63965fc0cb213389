"""Typed readers for the event tables.

Every table is stored as one Parquet dataset per name under a folder. The
readers declare the expected schema up front (never inferred), select only
the declared columns so that Parquet column pruning applies, and normalise
timestamp columns to Spark's ``timestamp`` type in the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

S, L, I, T = StringType(), LongType(), IntegerType(), TimestampType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "page_clicks": _schema(("click_id", L), ("user_name", S), ("url", S),
                           ("ts", L), ("ingest_ts", T)),
    "click_feed": _schema(("feed_id", L), ("topic", S), ("kafka_partition", I),
                          ("kafka_offset", L), ("ingest_ts", T), ("value", S)),
    "text_lines": _schema(("line_id", L), ("file_name", S), ("line_no", I),
                          ("value", S)),
    "login_attempts": _schema(("attempt_id", L), ("user_id", S), ("ip_address", S),
                              ("event_type", S), ("ts", L), ("ingest_ts", T)),
    "order_events": _schema(("event_id", L), ("user_id", S), ("order_id", S),
                            ("event_type", S), ("ts", L), ("ingest_ts", T)),
    "app_payments": _schema(("app_payment_id", L), ("order_id", S), ("source", S),
                            ("ts", L), ("ingest_ts", T)),
    "gateway_payments": _schema(("gateway_payment_id", L), ("order_id", S),
                                ("source", S), ("status", S), ("ts", L),
                                ("ingest_ts", T)),
    "user_actions": _schema(("action_id", L), ("user_id", S), ("action", S),
                            ("ts", L), ("ingest_ts", T)),
    "action_rules": _schema(("rule_id", L), ("action1", S), ("action2", S),
                            ("valid_from", T)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table with its declared column names and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_clicks")


def click_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_feed")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_attempts")


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def app_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_payments")


def gateway_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gateway_payments")


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_actions")


def action_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_rules")
