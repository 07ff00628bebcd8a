"""Running per-key results along arrival order (``seq``): counts, maxima, leaders.

All of them use the distributed two-level scan of :mod:`clickwise.operators.scan`, so
neither the whole table nor a hot user's clicks land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.scan import DEFAULT_MAX_GROUP_ROWS, DEFAULT_ROWS_PER_RANGE, running, running_many, seq_ranges


def running_user_count(
    clicks: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Each click with its user's click count so far (null users left out)."""
    users = clicks.where(F.col("user_name").isNotNull()).select("seq", "user_name")
    counted = running(
        users, F.lit(1).cast("long"), "sum", "cnt", keys=["user_name"],
        rows_per_range=rows_per_range, max_group_rows=max_group_rows,
    )
    return counted.select("seq", "user_name", "cnt")


def running_max(
    clicks: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Per click, the user's largest event time so far; the URL stays that of the
    user's first click (smallest seq), even when null."""
    users = clicks.where(F.col("user_name").isNotNull()).select("seq", "user_name", "url", "ts_ms")
    out = running_many(
        seq_ranges(users, "seq", rows_per_range),
        [
            (F.col("ts_ms"), "max", "max_ts"),
            (F.struct("seq", "url"), "min", "first"),
        ],
        order_cols=["seq"],
        keys=["user_name"],
        max_group_rows=max_group_rows,
    )
    return out.select("seq", "user_name", F.col("first.url").alias("url"), F.col("max_ts").alias("ts_ms"))


def running_max_by(
    clicks: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Per click, the user's whole click with the largest event time so far; on equal
    times the earlier click (smaller seq) wins."""
    rows = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "seq", "user_name", "url", "ts_ms"
    )
    best = F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"), F.col("seq"), F.col("url"))
    out = running(rows, best, "max", "best", keys=["user_name"], rows_per_range=rows_per_range,
                  max_group_rows=max_group_rows)
    return out.select(
        "seq",
        F.col("best.seq").alias("max_seq"),
        "user_name",
        F.col("best.url").alias("url"),
        F.col("best.ts_ms").alias("ts_ms"),
    )


def most_active_user(
    clicks: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """After every click, the user with the most clicks so far; the newer one wins a tie.

    The leader after a click is the click with the largest (user count, seq) so far:
    a click takes the lead exactly when its count reaches the running maximum."""
    counts = running_user_count(clicks, rows_per_range, max_group_rows)
    lead = F.struct(F.col("cnt"), F.col("seq"), F.col("user_name"))
    out = running(counts, lead, "max", "lead", rows_per_range=rows_per_range)
    return out.select("seq", F.col("lead.user_name").alias("leader"), F.col("lead.cnt").alias("leader_cnt"))


def count_windows(
    clicks: DataFrame, n: int = 5, rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """One row per full group of ``n`` consecutive clicks of a user in arrival order."""
    counted = running_user_count(clicks, rows_per_range, max_group_rows)
    return (
        counted.withColumn("group_no", F.floor((F.col("cnt") - 1) / F.lit(n)).cast("long"))
        .groupBy("user_name", "group_no")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") == n)
    )


def user_activity_latest(clicks: DataFrame) -> DataFrame:
    """Per user: clicks, first and last event time, and the last arrived click's URL."""
    last = F.max(F.struct("seq", "url"))
    return (
        clicks.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
            last.alias("_last"),
        )
        .select(
            "user_name", "clicks", "first_ts_ms", "last_ts_ms",
            F.col("_last.url").alias("last_url"), F.col("_last.seq").alias("last_seq"),
        )
    )


def first_delivery(clicks: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event_id: its first delivery (smallest seq), all columns unchanged.

    A grouped ``min`` over a struct led by seq: the partial aggregate runs before the
    shuffle, so redelivered copies collapse map-side."""
    rest = [c for c in columns if c not in ("seq", "event_id")]
    first = F.min(F.struct("seq", *rest)).alias("_first")
    return clicks.groupBy("event_id").agg(first).select(
        F.col("_first.seq").alias("seq"), "event_id", *[F.col(f"_first.{c}").alias(c) for c in rest]
    ).select(*columns)
