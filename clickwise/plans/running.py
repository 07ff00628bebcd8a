"""Running and per-user summary jobs over the click table, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import running as R
from clickwise.sources.tables import CLICK_COLUMNS, read_clicks


def running_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with its user's running click count."""
    return R.running_user_count(read_clicks(spark, tables_dir))


def running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running largest event time per user; URL of the user's first click."""
    return R.running_max(read_clicks(spark, tables_dir))


def running_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per click, the user's click with the latest event time so far."""
    return R.running_max_by(read_clicks(spark, tables_dir))


def most_active_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading user after every click."""
    return R.most_active_user(read_clicks(spark, tables_dir))


def count_window_user(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """One row per full group of five clicks of a user, in arrival order."""
    return R.count_windows(read_clicks(spark, tables_dir), n).select(
        "user_name", "group_no", "first_seq", "last_seq", "cnt"
    )


def user_activity_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: clicks, first and last event time, and the last arrived URL."""
    return R.user_activity_latest(read_clicks(spark, tables_dir))


def redelivered_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once, as first delivered."""
    return R.first_delivery(read_clicks(spark, tables_dir), CLICK_COLUMNS)
