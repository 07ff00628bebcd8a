"""Approximate jobs with stated error bounds: heavy-hitter URLs and delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.sketches import delay_quantiles, heavy_hitters
from clickwise.plans.windows import daily_unique_visitors_approx, sliding_unique_visitors_approx
from clickwise.sources.tables import read_clicks

__all__ = [
    "arrival_delay_quantiles",
    "daily_unique_visitors_approx",
    "sliding_unique_visitors_approx",
    "url_heavy_hitters_approx",
]

HOUR = 3_600_000


def url_heavy_hitters_approx(
    spark: SparkSession, tables_dir: str, share: float = 0.01, counters: int = 2000
) -> DataFrame:
    """URLs with at least 1% of all views, with counts low by at most views / 2001."""
    views = read_clicks(spark, tables_dir).where(F.col("url").isNotNull())
    return heavy_hitters(views, "url", share, counters).select("url", F.col("est_cnt").cast("long"))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per UTC arrival hour."""
    arrived = F.unix_millis("arrived_at")
    timed = (
        read_clicks(spark, tables_dir)
        .where(F.col("ts_ms").isNotNull())
        .select(
            (F.floor(arrived / F.lit(HOUR)) * F.lit(HOUR)).cast("long").alias("hour_start_ms"),
            (arrived - F.col("ts_ms")).alias("delay_ms"),
        )
    )
    out = delay_quantiles(timed, "hour_start_ms", "delay_ms", [0.5, 0.9, 0.99])
    return out.select(
        "hour_start_ms",
        "rows",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )
