"""Readers for the raw input tables, with their fixed schemas.

Schemas are given explicitly so that a scan never infers types from data and so that
batch and streaming reads of the same folder agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickwise.session import table_path

CLICK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

TEXT_LINE_SCHEMA = LOG_LINE_SCHEMA

NUMBER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]
)

CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]


def read_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click events: one row per delivered click, redeliveries included."""
    return spark.read.schema(CLICK_SCHEMA).parquet(table_path(tables_dir, "click_events"))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw collector log lines: file name, line number and text."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(table_path(tables_dir, "click_log_lines"))


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of plain text files, for word counts."""
    return spark.read.schema(TEXT_LINE_SCHEMA).parquet(table_path(tables_dir, "text_lines"))


def read_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers from a parallel number feed, with their emission position."""
    return spark.read.schema(NUMBER_SCHEMA).parquet(table_path(tables_dir, "number_feed"))
