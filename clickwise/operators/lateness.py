"""Watermarks, lateness labels, late corrections and timers, in batch form.

The watermark a row meets on arrival is ``wm_before = M - delay - 1``, where ``M`` is
the largest ``ts_ms`` among rows of lower ``seq`` (all keys). For a row in the window
ending at ``end``:

* ``too_late`` if ``end - 1 + lateness <= wm_before``;
* ``late`` else if ``end - 1 <= wm_before``;
* ``on_time`` otherwise, also when ``wm_before`` is null.

The label depends on the row's window, not on its own time. The watermark only rises,
so all on-time rows of a window arrive before any late row of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.scan import BROADCAST_CARRY_ROWS, prior_max, running
from clickwise.operators.windows import last_window_start

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"
# Rows that one task takes in order: few enough that micro-batches, too, spread over the cores.
ROWS_PER_RANGE = 500_000


def with_watermark_after(clicks: DataFrame, delay_ms: int) -> DataFrame:
    """Each row with ``event_time`` (ts_ms as a UTC instant) and ``watermark_ms``, the
    watermark after the row: the largest ts_ms so far, minus delay, minus 1. Rows
    without ts_ms keep the watermark unchanged."""
    marked = prior_max(clicks, "ts_ms", "_mark", inclusive=True)
    return marked.select(
        "*",
        F.timestamp_millis(F.col("ts_ms")).alias("event_time"),
        (F.col("_mark") - F.lit(delay_ms + 1)).alias("watermark_ms"),
    ).drop("_mark")


def with_wm_before(clicks: DataFrame, delay_ms: int, mark: int | None = None) -> DataFrame:
    """Rows with ts_ms, each with ``wm_before``: the watermark it met on arrival. ``mark``
    is the largest ts_ms of clicks that came before all of these, if there were any."""
    marked = prior_max(clicks.where(F.col("ts_ms").isNotNull()), "ts_ms", "_prior", rows_per_range=ROWS_PER_RANGE)
    prior = F.greatest(F.col("_prior"), F.lit(mark).cast("long"))
    return marked.withColumn("wm_before", prior - F.lit(delay_ms + 1)).drop("_prior")


def _closing_seqs(timed: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """For each ``window_end_ms`` E of the rows, the seqs of the first row with a time of at least E + delay
    (``late_after``) and E + delay + lateness (``too_late_after``); null if there is none.

    Rows are folded by the windows that they close, into a table bounded by the time span, not by the row count."""
    closes = [last_window_start(F.col("ts_ms") - F.lit(d), size_ms) for d in (delay_ms, delay_ms + lateness_ms)]
    folded = timed.groupBy("window_end_ms", closes[0].alias("_late"), closes[1].alias("_too_late")).agg(F.min("seq").alias("_seq"))
    points = folded.selectExpr(
        "inline(array(named_struct('at', window_end_ms, 'late', cast(null AS bigint), 'too_late', cast(null AS bigint), 'is_end', true),"
        " named_struct('at', _late, 'late', _seq, 'too_late', null, 'is_end', false),"
        " named_struct('at', _too_late, 'late', null, 'too_late', _seq, 'is_end', false)))"
    ).groupBy("at").agg(F.min("late").alias("late"), F.min("too_late").alias("too_late"), F.max("is_end").alias("is_end"))
    after = Window.orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = [F.min(c).over(after).alias(f"{c}_after") for c in ("late", "too_late")]
    return points.select(F.col("at").alias("window_end_ms"), "is_end", *first).where("is_end").drop("is_end")


def _statuses(timed: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, mark: int | None) -> DataFrame:
    """Add ``status`` to rows with their windows, without putting them in order: a row is late
    if a row that closes its window has a lower seq, or if ``mark`` had closed it before."""
    windows = timed.agg(F.count_distinct("window_end_ms")).first()[0]
    closing = _closing_seqs(timed, size_ms, delay_ms, lateness_ms)
    joined = timed.join(F.broadcast(closing) if windows <= BROADCAST_CARRY_ROWS else closing, "window_end_ms")
    closed = F.lit(mark).cast("long") - F.lit(delay_ms) >= F.col("window_end_ms")
    gone = F.lit(mark).cast("long") - F.lit(delay_ms + lateness_ms) >= F.col("window_end_ms")
    status = (
        F.when(gone | (F.col("too_late_after") < F.col("seq")), F.lit(TOO_LATE))
        .when(closed | (F.col("late_after") < F.col("seq")), F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )
    return joined.withColumn("status", status).drop("late_after", "too_late_after")


def lateness_labels(
    clicks: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, mark: int | None = None, watermark: bool = True
) -> DataFrame:
    """Rows with ts_ms, with ``window_start_ms``, ``window_end_ms``, ``wm_before`` and
    ``status`` for tumbling windows of ``size_ms``; ``mark`` as in :func:`with_wm_before`.

    Without ``watermark``, ``wm_before`` is left out, and rows needn't be sorted for the same statuses."""
    start = last_window_start(F.col("ts_ms"), size_ms)
    rows = with_wm_before(clicks, delay_ms, mark) if watermark else clicks.where(F.col("ts_ms").isNotNull())
    rows = rows.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(size_ms))
    if not watermark:
        return _statuses(rows, size_ms, delay_ms, lateness_ms, mark)
    end_1 = F.col("window_end_ms") - F.lit(1)
    wm = F.col("wm_before")
    return rows.withColumn(
        "status",
        F.when(wm.isNull(), F.lit(ON_TIME))
        .when(end_1 + F.lit(lateness_ms) <= wm, F.lit(TOO_LATE))
        .when(end_1 <= wm, F.lit(LATE))
        .otherwise(F.lit(ON_TIME)),
    )


def late_counts(labelled: DataFrame, key: str) -> DataFrame:
    """Per key and window, a ``fire`` row with the on-time count (if any), then one
    ``update`` row per late row, in arrival order, with the count so far.

    On-time rows precede late rows of the same window, so each late row's count is
    the running count of counted rows of its key and window."""
    counted = labelled.where(F.col(key).isNotNull() & (F.col("status") != TOO_LATE))
    fires = (
        counted.where(F.col("status") == ON_TIME)
        .groupBy(key, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("kind", F.lit("fire"))
    )
    updates = (
        running(
            counted.select("seq", key, "window_start_ms", "window_end_ms", "status"),
            F.lit(1).cast("long"), "sum", "cnt",
            keys=[key, "window_start_ms"],
        )
        .where(F.col("status") == LATE)
        .select(key, "window_start_ms", "window_end_ms", "cnt", F.lit("update").alias("kind"))
    )
    return fires.unionByName(updates)


def close_marks(marks: DataFrame, window_ends: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """For each window end E, the watermark that closed it: the smallest ``M - delay - 1``
    that reaches ``E - 1`` over rows with inclusive high mark ``M``; null if none does.

    The smallest high mark at or above ``E + delay`` equals the smallest high mark over
    rows whose own time is at or above ``E + delay``. Rows are folded into one minimum
    per window-sized slot of ``ts_ms - delay``, and a suffix minimum over the slots (one
    row per occupied slot, a table bounded by the time span, not by the row count)
    answers every window end."""
    slot = (F.floor((F.col("ts_ms") - F.lit(delay_ms)) / F.lit(size_ms)) * F.lit(size_ms)).cast("long")
    slots = marks.groupBy(slot.alias("k")).agg(F.min("_mark").alias("m")).withColumn("is_end", F.lit(False))
    ends = window_ends.select(F.col("window_end_ms").alias("k")).distinct().select(
        "k", F.lit(None).cast("long").alias("m"), F.lit(True).alias("is_end")
    )
    # Suffix minimum as a running minimum in descending order (a running frame is linear;
    # an unbounded-following frame would be recomputed per row). A slot sorts before an
    # end of the same value, so the end sees it.
    after = Window.orderBy(F.col("k").desc(), F.col("is_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = slots.unionByName(ends).withColumn("closing", F.min("m").over(after))
    return both.where("is_end").select(
        F.col("k").alias("window_end_ms"), (F.col("closing") - F.lit(delay_ms + 1)).alias("close_wm_ms")
    )


def window_close_audit(clicks: DataFrame, size_ms: int, delay_ms: int) -> DataFrame:
    """Counted clicks per user and tumbling window under ``delay_ms``, with the
    watermark that closed each window (null when only the end of input closes it).

    A row counts while its window end is above ``M(previous rows) - delay``. The
    inclusive mark ``M(row)`` gives the same answer: it differs from the previous
    mark only when the row sets a new high, and then ``end > ts = M(row)`` holds
    anyway. So one scan serves both the counting rule and the closing watermarks."""
    timed = clicks.where(F.col("ts_ms").isNotNull()).select("seq", "user_name", "ts_ms")
    marks = prior_max(timed, "ts_ms", "_mark", inclusive=True)
    start = last_window_start(F.col("ts_ms"), size_ms)
    counted = (
        marks.where(F.col("user_name").isNotNull())
        .withColumn("window_start_ms", start)
        .withColumn("window_end_ms", start + F.lit(size_ms))
        .where(F.col("window_end_ms") > F.col("_mark") - F.lit(delay_ms))
        .groupBy("user_name", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    closes = close_marks(marks, counted, size_ms, delay_ms)
    return counted.join(closes, "window_end_ms", "left").select(
        "user_name", "window_start_ms", "window_end_ms", "cnt", "close_wm_ms"
    )


def event_timers(clicks: DataFrame, delay_ms: int) -> DataFrame:
    """An ``arrival`` row per click and one ``timer`` row per distinct (user, ts + delay),
    carrying the seq of the earliest click that registered it. Every timer fires by
    the end of bounded input, late clicks included."""
    rows = clicks.where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    arrivals = rows.select(F.lit("arrival").alias("kind"), "seq", "user_name", F.col("ts_ms").alias("time_ms"))
    timers = (
        rows.groupBy("user_name", (F.col("ts_ms") + F.lit(delay_ms)).alias("time_ms"))
        .agg(F.min("seq").alias("seq"))
        .select(F.lit("timer").alias("kind"), "seq", "user_name", "time_ms")
    )
    return arrivals.unionByName(timers)
