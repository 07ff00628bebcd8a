"""User session jobs with a 2 s inactivity gap: summaries, page paths and visitors present at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import sessions as S
from clickwise.operators.presence import peak_visitors
from clickwise.sources.tables import read_clicks

GAP_MS = 2_000


def user_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user session: start, end (last time + gap), clicks and distinct URLs."""
    sessioned = S.with_session_start(read_clicks(spark, tables_dir).select("seq", "user_name", "url", "ts_ms"), GAP_MS)
    return S.session_summary(sessioned, GAP_MS).select(
        "user_name", "session_start_ms", "session_end_ms", "clicks", "distinct_urls"
    )


def session_url_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered URLs each user visited in each session."""
    sessioned = S.with_session_start(read_clicks(spark, tables_dir).select("seq", "user_name", "url", "ts_ms"), GAP_MS)
    return S.session_paths(sessioned).select("user_name", "session_start_ms", "urls")


def session_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user session (2 s gap), sessions closing as event time passes their
    end and clicks for closed spans dropped."""
    return S.watermark_sessions(read_clicks(spark, tables_dir), GAP_MS).select(
        "user_name", "cnt", "session_start_ms", "session_end_ms"
    )


def concurrent_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour the largest number of visitors on the site at the same moment, and when that was."""
    return peak_visitors(read_clicks(spark, tables_dir), GAP_MS)
