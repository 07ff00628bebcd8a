"""Event-time windows over clicks, with the watermark rule for closed windows.

Windows are aligned to the epoch and half-open, ``[start, start + size)``, in
milliseconds of ``ts_ms``; a new one starts every ``slide`` ms (tumbling when
``slide == size``). A row arriving when the event-time high mark ``M`` (the largest
``ts_ms`` among earlier rows) has passed a window's end counts no more in that
window: it counts only if ``end > M - delay``. A row's counted windows are therefore
its latest ones, a contiguous run of starts ``[from_start, last_start]``.

Each row first becomes that pair of bounds; rows sharing key and bounds are summed
map-side before the fan-out to ``size / slide`` windows, so the expansion runs over
pre-aggregated groups instead of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.scan import prior_max


def _floor_div(x: Column, d: int) -> Column:
    return F.floor(x / F.lit(d)).cast("long")


def first_window_start(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Start of the earliest window holding ``ts``: the least multiple of slide above ts - size."""
    return (_floor_div(ts - F.lit(size_ms), slide_ms) + 1) * F.lit(slide_ms)


def last_window_start(ts: Column, slide_ms: int) -> Column:
    """Start of the latest window holding ``ts``."""
    return _floor_div(ts, slide_ms) * F.lit(slide_ms)


def counted_start_bounds(
    df: DataFrame,
    size_ms: int,
    slide_ms: int,
    delay_ms: int = 0,
    ts_col: str = "ts_ms",
    mark_col: str = "prior_max",
) -> DataFrame:
    """Add ``from_start`` and ``last_start``: the starts of the first and last window in
    which the row counts. A row counts in no window when ``from_start > last_start``."""
    ts = F.col(ts_col)
    mark = F.col(mark_col)
    # A window counts when start + size > M - delay, i.e. start > M - delay - size.
    open_from = first_window_start(mark - F.lit(delay_ms), size_ms, slide_ms)
    return df.withColumn(
        "from_start", F.greatest(first_window_start(ts, size_ms, slide_ms), open_from)
    ).withColumn("last_start", last_window_start(ts, slide_ms))


def expand_windows(df: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per counted window of each input row (or pre-aggregated group)."""
    starts = F.sequence(F.col("from_start"), F.col("last_start"), F.lit(slide_ms).cast("long"))
    return (
        df.where(F.col("from_start") <= F.col("last_start"))
        .withColumn("window_start_ms", F.explode(starts))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
        .drop("from_start", "last_start")
    )


def with_high_mark(clicks: DataFrame, delay_ms: int = 0, **scan_opts) -> DataFrame:
    """Rows with an event time, each with ``prior_max``: the high mark it met on arrival.

    Rows without ``ts_ms`` neither count nor move the mark, so they are dropped before
    the scan."""
    return prior_max(clicks.where(F.col("ts_ms").isNotNull()), "ts_ms", "prior_max", **scan_opts)


def windowed_counts(
    marked: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    delay_ms: int = 0,
    count_col: str = "cnt",
) -> DataFrame:
    """Counted rows per key and window, under the closed-window rule.

    ``marked`` holds ``ts_ms`` and ``prior_max`` (see :func:`with_high_mark`) and only the
    rows that may count; rows are pre-aggregated by key and window bounds first."""
    keys = list(keys)
    bounded = counted_start_bounds(marked, size_ms, slide_ms, delay_ms)
    grouped = bounded.groupBy(*keys, "from_start", "last_start").agg(F.count(F.lit(1)).alias("_n"))
    return (
        expand_windows(grouped, size_ms, slide_ms)
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(F.sum("_n").alias(count_col))
    )


def windowed_distinct(
    marked: DataFrame,
    group_keys: Sequence[str],
    distinct_col: str,
    size_ms: int,
    slide_ms: int,
    delay_ms: int = 0,
) -> DataFrame:
    """Distinct (group keys, window, value) triples among counted rows, with the number
    of counted rows behind each. Counting these per window gives exact distinct counts
    without collecting any window's values into one place."""
    keys = list(group_keys) + [distinct_col]
    return windowed_counts(marked, keys, size_ms, slide_ms, delay_ms, count_col="_rows")
