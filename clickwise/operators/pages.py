"""How visitors move between pages: steps inside a session, first and last pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.scan import (
    DEFAULT_MAX_GROUP_ROWS,
    DEFAULT_ROWS_PER_RANGE,
    RANGE_COL,
    fair_share,
    only_busy_keys,
    running_many,
    time_ranges,
)
from clickwise.operators.sessions import ORDER, with_session_ends


def page_views(clicks: DataFrame) -> DataFrame:
    """Clicks with user, page and time, each event once: its first delivery counts, also
    when that one lacks a value and is therefore left out."""
    first = F.min(F.struct("seq", "user_name", "url", "ts_ms")).alias("first")
    return clicks.groupBy("event_id").agg(first).select("first.*").dropna(subset=["user_name", "url", "ts_ms"])


def transitions(
    views: DataFrame,
    gap_ms: int,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Per pair of pages: how often the second directly followed the first within ``gap_ms``,
    and which share of all steps from the first page that is.

    The click before is the largest (ts_ms, seq) among the user's earlier ones, so a busy
    user's clicks spread over ranges like in any running value. ``sized_by`` can name the clicks that
    ``views`` come from: counting those for the ranges is cheaper than making the views once more."""
    tasks = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = time_ranges(views, "ts_ms", rows_per_range, tasks=tasks, sized_by=sized_by)
    ranged = only_busy_keys(ranged, ["user_name"], fair_share(ranged.rows, tasks, max_group_rows), sized_by)
    # Views are shuffled here, before the struct repeats their values.
    by_user = replace(ranged, df=ranged.df.repartition("user_name", RANGE_COL))
    stepped = running_many(
        by_user, [(F.struct("ts_ms", "seq", "url"), "max", "before")], order_cols=ORDER, keys=["user_name"], inclusive=False
    )
    pairs = (
        stepped.where(F.col("ts_ms") - F.col("before.ts_ms") <= gap_ms)
        .groupBy(F.col("before.url").alias("from_url"), F.col("url").alias("to_url"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    leaving = pairs.groupBy("from_url").agg(F.sum("cnt").alias("leaving"))
    return pairs.join(leaving, "from_url").select("from_url", "to_url", "cnt", (F.col("cnt") / F.col("leaving")).alias("share"))


def entries_and_exits(views: DataFrame, gap_ms: int) -> DataFrame:
    """Per page: views, sessions that began, ended, or began and ended there with one click,
    and the share of such bounces among the sessions that began there (null if none did)."""
    begins, ends = F.col("begins"), F.col("ends")
    totals = with_session_ends(views, gap_ms, order=[*ORDER, "url"]).groupBy("url").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(begins).alias("entries"), F.count_if(ends).alias("exits"),
        F.count_if(begins & ends).alias("bounces"),
    )
    return totals.withColumn("bounce_rate", F.when(F.col("entries") > 0, F.col("bounces") / F.col("entries")))
