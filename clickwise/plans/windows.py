"""Event-time window jobs over the click table: view counts, rankings and visitors.

Every function takes the session and the folder holding the input tables and returns
the result DataFrame. Window sizes are those of a live dashboard: 10 s windows every
5 s (or 2 s), 1 h windows every 5 min, with delay 0 unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.ranking import collect_ranked, top_n
from clickwise.operators.windows import (
    counted_start_bounds,
    expand_windows,
    windowed_counts,
    windowed_distinct,
    with_high_mark,
)
from clickwise.sources.tables import read_clicks

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def url_view_counts(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int = 0) -> DataFrame:
    """Views per URL and window; a click counts only in windows still open on arrival."""
    marked = with_high_mark(clicks.select("seq", "url", "ts_ms")).where(F.col("url").isNotNull())
    return windowed_counts(marked, ["url"], size_ms, slide_ms, delay_ms)


def url_view_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per URL in 10 s windows every 5 s, dropping clicks whose window had closed."""
    counts = url_view_counts(read_clicks(spark, tables_dir), 10 * SECOND, 5 * SECOND)
    return counts.select("url", "cnt", "window_start_ms", "window_end_ms")


def rank_urls(counts: DataFrame, n: int) -> DataFrame:
    """The n most viewed URLs per window: count descending, then URL by code point."""
    ranked = top_n(counts, ["window_start_ms"], [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "url", "cnt")


def url_top_n_sliding(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The n (2) most viewed URLs in each sliding 10 s window every 5 s, one row per rank."""
    counts = url_view_counts(read_clicks(spark, tables_dir), 10 * SECOND, 5 * SECOND)
    return rank_urls(counts, n)


def url_leaderboard_report(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """One report row per sliding window: its bounds and the top URLs as an array in rank order."""
    ranked = url_top_n_sliding(spark, tables_dir, n)
    return collect_ranked(ranked, ["window_start_ms", "window_end_ms"], ["url", "cnt"]).select(
        "window_start_ms", "window_end_ms", "top"
    )


def user_counts(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int = 0) -> DataFrame:
    """Clicks per user and window; null users raise the high mark but are not counted."""
    marked = with_high_mark(clicks.select("seq", "user_name", "ts_ms")).where(F.col("user_name").isNotNull())
    return windowed_counts(marked, ["user_name"], size_ms, slide_ms, delay_ms)


def tumbling_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user in tumbling 10 s windows, dropping clicks whose window had closed."""
    counts = user_counts(read_clicks(spark, tables_dir), 10 * SECOND, 10 * SECOND)
    return counts.select("user_name", "cnt", "window_start_ms", "window_end_ms")


def sliding_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user in 1 h windows every 5 min; each click falls in 12 windows, so
    clicks are pre-aggregated per user and slide before the fan-out."""
    counts = user_counts(read_clicks(spark, tables_dir), HOUR, 5 * MINUTE)
    return counts.select("user_name", "cnt", "window_start_ms", "window_end_ms")


def top_users_per_window(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n (3) most active users per tumbling 10 s window: count descending, then name."""
    counts = user_counts(read_clicks(spark, tables_dir), 10 * SECOND, 10 * SECOND)
    ranked = top_n(counts, ["window_start_ms"], [F.col("cnt").desc(), F.col("user_name")], n)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "user_name", "cnt")


def window_visitors(clicks: DataFrame, size_ms: int, slide_ms: int, delay_ms: int = 0) -> DataFrame:
    """Counted (window, user) pairs with the number of counted views behind each."""
    marked = with_high_mark(clicks.select("seq", "user_name", "ts_ms")).where(F.col("user_name").isNotNull())
    return windowed_distinct(marked, [], "user_name", size_ms, slide_ms, delay_ms)


def sliding_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users in 10 s windows every 5 s (two-level: distinct pairs, then count)."""
    pairs = window_visitors(read_clicks(spark, tables_dir), 10 * SECOND, 5 * SECOND)
    return pairs.groupBy("window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("uv"))


def sliding_pv_per_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per distinct user in 10 s windows every 2 s."""
    pairs = window_visitors(read_clicks(spark, tables_dir), 10 * SECOND, 2 * SECOND)
    return (
        pairs.groupBy("window_start_ms", "window_end_ms")
        .agg(F.sum("_rows").alias("pv"), F.count(F.lit(1)).alias("uv"))
        .withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv").cast("double"))
    )


def sliding_unique_visitors_approx(spark: SparkSession, tables_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per 10 s window every 5 s, for very many users.

    Clicks sharing the same counted-window bounds are folded into one HyperLogLog sketch
    map-side; the sketches are fanned out to their windows and merged. Memory per window
    is fixed by ``lg_config_k`` whatever the number of users, and no per-user shuffle runs."""
    size, slide = 10 * SECOND, 5 * SECOND
    marked = with_high_mark(read_clicks(spark, tables_dir).select("seq", "user_name", "ts_ms")).where(
        F.col("user_name").isNotNull()
    )
    sketches = (
        counted_start_bounds(marked, size, slide)
        .groupBy("from_start", "last_start")
        .agg(F.hll_sketch_agg("user_name", lg_config_k).alias("_sketch"))
    )
    return (
        expand_windows(sketches, size, slide)
        .groupBy("window_start_ms", "window_end_ms")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("long").alias("uv_est"))
    )


def hourly_pv_uv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of event time: page views, distinct users and views per user; late rows count."""
    clicks = read_clicks(spark, tables_dir).where(F.col("ts_ms").isNotNull())
    hour = (F.floor(F.col("ts_ms") / F.lit(HOUR)) * F.lit(HOUR)).cast("long")
    per_user = clicks.groupBy(hour.alias("hour_start_ms"), "user_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_user.groupBy("hour_start_ms")
        .agg(F.sum("_n").alias("pv"), F.count("user_name").alias("uv"))
        .withColumn(
            "pv_per_uv",
            F.when(F.col("uv") > 0, F.col("pv").cast("double") / F.col("uv").cast("double")),
        )
        .select("hour_start_ms", F.col("pv").cast("long").alias("pv"), "uv", "pv_per_uv")
    )


def daily_unique_visitors_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct users per UTC day of event time, late rows included."""
    clicks = read_clicks(spark, tables_dir).where(F.col("ts_ms").isNotNull() & F.col("user_name").isNotNull())
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts_ms") / F.lit(24 * HOUR)).cast("int"))
    return clicks.groupBy(day.alias("day")).agg(F.approx_count_distinct("user_name", rsd).cast("long").alias("uv_est"))
