"""Gap-based user sessions over event time.

Per user, rows sorted by (ts_ms, seq) start a new session when the gap to the
previous row's time exceeds the gap (a gap of exactly the gap stays in the session).
Clicks are shuffled once, by user. Only users with more clicks than a task's fair share are
cut into ranges of event time, sized by exact counts, so that their clicks spread over tasks.
The start of the current session is then a keyed running scan over those ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.scan import (
    DEFAULT_MAX_GROUP_ROWS,
    DEFAULT_ROWS_PER_RANGE,
    RANGE_COL,
    SLOT_MS,
    fair_share,
    only_busy_keys,
    prior_max,
    running_many,
    time_ranges,
)

ORDER = ["ts_ms", "seq"]

# Stands for "no earlier click", below every event time.
LOWEST_MARK = -(2**63)


def with_session_ends(
    clicks: DataFrame, gap_ms: int, slot_ms: int = SLOT_MS, order: Sequence[str] = ORDER, slot_col: str | None = None
) -> DataFrame:
    """Rows with user and time, with ``begins`` and ``ends``: whether each is the first or last of its session.

    Only rows within ``gap_ms`` decide that. So time is cut into slots that also see the rows up to a gap away
    on either side, and a busy user's slots are sorted in tasks of their own. ``slot_col`` can name a column
    with the start of each row's slot, null for users who are not cut; the result then lies by user and slot."""
    slot_ms = max(slot_ms, gap_ms + 1)
    rows = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    own = F.col(slot_col) if slot_col else F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(slot_ms))
    offset = F.col("ts_ms") - own
    before, after = F.when(offset < gap_ms, own - F.lit(slot_ms)), F.when(offset >= slot_ms - gap_ms, own + F.lit(slot_ms))
    slots = F.when(own.isNotNull(), F.array_compact(F.array(own, before, after)))
    seen = rows.withColumn("_slot", F.explode_outer(slots))
    by_time = Window.partitionBy("user_name", "_slot").orderBy(*order)
    since, until = F.col("ts_ms") - F.lag("ts_ms").over(by_time), F.lead("ts_ms").over(by_time) - F.col("ts_ms")
    flagged = seen.withColumn("begins", F.coalesce(since > gap_ms, F.lit(True))).withColumn("ends", F.coalesce(until > gap_ms, F.lit(True)))
    kept = flagged.where(F.col("_slot").eqNullSafe(own))
    return kept.drop(slot_col).withColumnRenamed("_slot", slot_col) if slot_col else kept.drop("_slot")


def with_session_start(
    clicks: DataFrame,
    gap_ms: int,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Rows with user and time, each with ``session_start_ms``: the time of the first
    row of its session.

    The result lies by user and range. The range column stays, null for users who are not cut."""
    rows = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    tasks = int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = time_ranges(rows, "ts_ms", rows_per_range, gap_ms + 1, tasks)
    ranged = only_busy_keys(ranged, ["user_name"], fair_share(ranged.rows, tasks, max_group_rows))
    out = running_many(
        replace(ranged, df=with_session_ends(ranged.df, gap_ms, ranged.width, slot_col=RANGE_COL)),
        [(F.when(F.col("begins"), F.col("ts_ms")), "max", "session_start_ms")],
        order_cols=ORDER, keys=["user_name"], keep_range=True,
    )
    return out.drop("begins", "ends")


def session_summary(sessioned: DataFrame, gap_ms: int) -> DataFrame:
    """One row per session: bounds, clicks and distinct non-null URLs.

    Sessions of users who are not cut lie in one task each. There, clicks are sorted by URL within the session:
    the last one's row number counts clicks and its dense rank URLs, without another shuffle or a table of
    URLs in memory. Only clicks of busy users are shuffled again."""
    uncut = F.col(RANGE_COL).isNull()
    by_url = Window.partitionBy("user_name", RANGE_COL, "session_start_ms").orderBy(F.col("url").asc_nulls_last())
    so_far = by_url.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = sessioned.where(uncut).select(
        "user_name", "session_start_ms",
        (F.max("ts_ms").over(so_far) + F.lit(gap_ms)).alias("session_end_ms"),
        F.row_number().over(by_url).cast("long").alias("clicks"),
        (F.dense_rank().over(by_url) - F.col("url").isNull().cast("int")).cast("long").alias("distinct_urls"),
        F.lead(F.lit(False), 1, True).over(by_url).alias("last"),
    )
    busy = sessioned.where(~uncut).groupBy("user_name", "session_start_ms").agg(
        (F.max("ts_ms") + F.lit(gap_ms)).alias("session_end_ms"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("distinct_urls"),
    )
    return counted.where("last").drop("last").unionByName(busy)


def session_paths(sessioned: DataFrame) -> DataFrame:
    """One row per session with its URLs in (ts_ms, seq) order; nulls stay as elements.

    Sessions of users who are not cut are put together where they lie, only others are shuffled."""
    uncut = F.col(RANGE_COL).isNull()
    steps = F.array_sort(F.collect_list(F.struct("ts_ms", "seq", "url")))
    urls = F.transform(steps, lambda s: s["url"]).alias("urls")
    whole = sessioned.where(uncut).groupBy("user_name", RANGE_COL, "session_start_ms").agg(urls).drop(RANGE_COL)
    return whole.unionByName(sessioned.where(~uncut).groupBy("user_name", "session_start_ms").agg(urls))


def watermark_sessions(
    clicks: DataFrame,
    gap_ms: int,
    delay_ms: int = 0,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    slot_ms: int = 3_600_000,
) -> DataFrame:
    """Clicks per user session, where a session closes once the high mark of all
    clicks passes its end and clicks arriving for a closed span are dropped.

    A click is dropped when ``ts + gap <= M - delay`` (``M`` the largest time among earlier
    clicks of every user). A kept click joins the sessions that it overlaps or touches and
    that are still open on its arrival. So a session reaches past time ``t`` exactly when
    some kept click within the next ``gap`` ms met a mark below ``t + gap + delay``."""
    timed = prior_max(
        clicks.where(F.col("ts_ms").isNotNull()).select("seq", "user_name", "ts_ms"), rows_per_range=rows_per_range
    )
    kept = timed.where(
        F.col("user_name").isNotNull()
        & (F.col("prior_max").isNull() | (F.col("ts_ms") + F.lit(gap_ms) > F.col("prior_max") - F.lit(delay_ms)))
    )
    # One row per user and millisecond; the first click of all met no mark, which counts as lowest.
    moments = kept.groupBy("user_name", "ts_ms").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("prior_max", F.lit(LOWEST_MARK))).alias("mark")
    )
    return _join_parts(_session_parts(moments, gap_ms, delay_ms, max(slot_ms, gap_ms)), gap_ms)


def _session_parts(moments: DataFrame, gap_ms: int, delay_ms: int, slot_ms: int) -> DataFrame:
    """Sessions cut at time slots: per user, slot and part its clicks, first and last time,
    and whether the session ends with it.

    A slot holds at most ``slot_ms`` moments of a user, however busy. Moments in the first
    ``gap`` ms of a slot are also shown to the slot before, whose last moments look ahead."""
    offset = F.pmod(F.col("ts_ms"), F.lit(slot_ms))
    own = F.col("ts_ms") - offset
    seen = moments.withColumn(
        "slot", F.explode(F.when(offset < gap_ms, F.array(own, own - F.lit(slot_ms))).otherwise(F.array(own)))
    )
    by_time = Window.partitionBy("user_name", "slot").orderBy("ts_ms")
    lowest_ahead = F.min("mark").over(by_time.rangeBetween(1, gap_ms))
    reach = F.col("ts_ms") + F.lit(gap_ms + delay_ms)
    ended = seen.withColumn("ends", F.coalesce(lowest_ahead >= reach, F.lit(True))).where(F.col("slot") == own)
    ends_before = F.sum(F.col("ends").cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ended.withColumn("part", F.coalesce(ends_before, F.lit(0)))
        .groupBy("user_name", "slot", "part")
        .agg(
            F.sum("n").alias("n"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
            F.bool_or("ends").alias("ends"),
        )
    )


def _join_parts(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Whole sessions from parts that may go on in the user's next slot.

    Only the first and the last part of a slot can be joined to others, so at most two per
    user and slot are put in order together; every other part is a session by itself."""
    alone = F.when(F.col("ends") & (F.col("part") > 0), F.col("first_ms"))
    before = Window.partitionBy("user_name", "alone").orderBy("first_ms").rowsBetween(Window.unboundedPreceding, -1)
    session = F.coalesce(F.sum(F.col("ends").cast("long")).over(before), F.lit(0))
    return (
        parts.withColumn("alone", alone)
        .withColumn("session", session)
        .groupBy("user_name", "alone", "session")
        .agg(
            F.sum("n").alias("cnt"),
            F.min("first_ms").alias("session_start_ms"),
            (F.max("last_ms") + F.lit(gap_ms)).alias("session_end_ms"),
        )
        .drop("alone", "session")
    )
