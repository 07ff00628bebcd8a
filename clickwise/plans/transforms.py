"""Row-transform jobs over the click table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import transforms as T
from clickwise.sources.tables import read_clicks

HOT_USER = "mika_r"
BUSY_USER = "juno_p"


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, user, URL and the constant 1, for every click."""
    return T.project_fields(read_clicks(spark, tables_dir))


def filter_by_user(spark: SparkSession, tables_dir: str, user_name: str = HOT_USER) -> DataFrame:
    """All clicks of one user, with every column unchanged."""
    return T.filter_by_user(read_clicks(spark, tables_dir), user_name)


def flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three text rows per click: user, URL and timestamp."""
    return T.flatten_fields(read_clicks(spark, tables_dir))


def conditional_flatten(
    spark: SparkSession, tables_dir: str, url_user: str = HOT_USER, all_fields_user: str = BUSY_USER
) -> DataFrame:
    """User-dependent rows per click: URL only, all fields, or nothing."""
    return T.conditional_flatten(read_clicks(spark, tables_dir), url_user, all_fields_user)


def process_expand(
    spark: SparkSession, tables_dir: str, narrated_user: str = HOT_USER, doubled_user: str = BUSY_USER
) -> DataFrame:
    """User-dependent extra rows per click, then the click rendered as text."""
    return T.process_expand(read_clicks(spark, tables_dir), narrated_user, doubled_user)


def side_output_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main (users) and side (tagged URLs) outputs, tagged in one frame."""
    return T.side_output_rows(read_clicks(spark, tables_dir))


def url_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL length in code points per click."""
    return T.url_length(read_clicks(spark, tables_dir))
