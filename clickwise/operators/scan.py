"""Running (prefix) aggregates along an arrival order, distributed over the cluster.

A running value such as "the largest event time among all earlier rows" is order
dependent. ``Window.orderBy(seq)`` without a partition would pull every row into one
task, and ``Window.partitionBy(user)`` would pull a hot user's rows into one task.
Both are avoided with a two-level scan:

1. rows are cut into ranges of the order (``seq`` ranges of bounded size, ranges of
   event time sized by exact counts, or one range per file);
2. one aggregate per range is computed, with a map-side partial aggregate;
3. the exclusive prefix over those per-range values (a small table whose size is
   bounded by rows / range size) is computed and joined back;
4. inside each range an ordinary window finishes the prefix row by row.

For keyed scans only keys with more rows than ``max_group_rows`` are split into
ranges; all other keys run as one window group, whose size is then bounded too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per order range. A range is sorted inside one task, so it must fit a
# task comfortably; the number of ranges (rows / this) bounds the carry table.
DEFAULT_ROWS_PER_RANGE = 4_000_000
# Keys with more rows than this are split into order ranges.
DEFAULT_MAX_GROUP_ROWS = 4_000_000
# Carry tables up to this many rows are broadcast; beyond it they are shuffle-joined.
BROADCAST_CARRY_ROWS = 1_000_000
# A key or range with fewer rows than this is not worth splitting.
FEW_ROWS = 100_000
# Stretch of time whose row counts size the ranges of a time column.
SLOT_MS = 600_000
# Width of a single range that holds every time.
ALL_TIME = 2**62

RANGE_COL = "_rng"

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


@dataclass(frozen=True)
class Ranged:
    """A frame with a ``_rng`` column that cuts the order into ranges.

    ``ranges`` bounds the number of distinct ranges and ``rows`` is the row count, both
    known when the plan is built; they size the carry table. ``width`` is that of ranges of
    time. ``whole_rows`` is set once keys with at most so many rows have a null range."""

    df: DataFrame
    ranges: int
    rows: int
    width: int | None = None
    whole_rows: int | None = None


def seq_ranges(df: DataFrame, order_col: str = "seq", rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> Ranged:
    """Cut a unique integer order column into equal-width ranges.

    One small aggregate (min, max and count) sizes the ranges so that there are about
    rows / rows_per_range of them. Values are unique, so no range holds more rows than
    its width."""
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if not n:
        return Ranged(df.withColumn(RANGE_COL, F.lit(0).cast("long")), 1, 0)
    ranges = max(1, math.ceil(n / rows_per_range))
    width = max(1, (hi - lo) // ranges + 1)
    rng = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long")
    return Ranged(df.withColumn(RANGE_COL, rng), ranges, n)


def fair_share(rows: int, tasks: int, most: int) -> int:
    """The rows of one of ``tasks`` equal tasks, at most ``most``. A key or range with more of them
    makes its task larger than the others."""
    return min(most, max(FEW_ROWS, rows // tasks))


def time_ranges(
    df: DataFrame,
    order_col: str = "ts_ms",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    least_width: int = 1,
    tasks: int = 1,
    sized_by: DataFrame | None = None,
) -> Ranged:
    """Cut an integer time column into ranges of equal width, named by their start.

    Exact row counts per ten minutes size the width, so that the densest stretch is cut
    into ranges of about ``rows_per_range`` rows; a few broken clocks far away only add
    their own ranges. Equal values always share a range, and none is narrower than
    ``least_width``. Ranges also stay within the fair share of one of ``tasks``.
    ``sized_by`` can name a frame that is cheaper to count and holds no fewer rows at any time."""
    value = F.col(order_col)
    counted = df if sized_by is None else sized_by
    per_slot = counted.where(value.isNotNull()).groupBy((value - F.pmod(value, F.lit(SLOT_MS))).alias("_slot")).count()
    rows, slots, densest = per_slot.agg(F.sum("count"), F.count(F.lit(1)), F.max("count")).first()
    rows_per_range = fair_share(rows or 0, tasks, rows_per_range)
    if not rows or rows <= rows_per_range:
        return Ranged(df.withColumn(RANGE_COL, F.lit(0).cast("long")), 1, rows or 0, ALL_TIME)
    width = max(least_width, SLOT_MS * rows_per_range // densest)
    ranges = slots * (SLOT_MS // width + 2)
    return Ranged(df.withColumn(RANGE_COL, value - F.pmod(value, F.lit(width))), ranges, rows, width)


def value_ranges(df: DataFrame, range_expr: Column, ranges_bound: int, rows: int) -> Ranged:
    """Use an existing order-consistent column (such as a file name) as the range."""
    return Ranged(df.withColumn(RANGE_COL, range_expr), ranges_bound, rows)


def only_busy_keys(
    ranged: Ranged,
    keys: Sequence[str],
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    sized_by: DataFrame | None = None,
) -> Ranged:
    """Keep ranges only for keys with more than ``max_group_rows`` rows. The rows of any other key
    fit one task; they get a null range and so stay together. ``sized_by`` can name a frame that is
    cheaper to count and holds no fewer rows of any key.

    At most rows / max_group_rows keys can be busy, so the broadcast list of them has a proven
    size bound."""
    counted = ranged.df if sized_by is None else sized_by
    busy = (
        counted.groupBy(*keys)
        .count()
        .where(F.col("count") > max_group_rows)
        .select(*[F.col(k).alias(f"_hk{i}") for i, k in enumerate(keys)], F.lit(True).alias("_hot"))
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_hk{i}")) for i, k in enumerate(keys)]
    df = (
        ranged.df.join(F.broadcast(busy), cond, "left")
        .withColumn(RANGE_COL, F.when(F.col("_hot"), F.col(RANGE_COL)))
        .drop("_hot", *[f"_hk{i}" for i in range(len(keys))])
    )
    return replace(ranged, df=df, whole_rows=max_group_rows)


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "max":
        return F.greatest(carry, local)
    if fn == "min":
        return F.least(carry, local)
    return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)


def running_many(
    ranged: Ranged,
    specs: Sequence[tuple[Column, str, str]],
    *,
    order_cols: Sequence[str],
    keys: Sequence[str] = (),
    inclusive: bool = True,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    keep_range: bool = False,
) -> DataFrame:
    """Add one column per ``(value, fn, out)`` spec: ``fn`` (max, min or sum) of ``value``
    over the rows of the same ``keys`` that come before this row in ``order_cols`` order
    (and this row itself when ``inclusive``). Nulls are skipped; with no such row the
    result is null. ``order_cols`` must order rows totally, and the ``_rng`` column of
    ``ranged`` must not decrease along that order. Values may be structs ("max by").
    With ``keep_range`` the range column stays, so that a second scan can reuse it.
    A ``ranged`` from :func:`only_busy_keys` is taken as it is."""
    keys = list(keys)
    if keys and ranged.whole_rows is None:
        ranged = only_busy_keys(ranged, keys, max_group_rows)
    vals = [f"_v{i}" for i in range(len(specs))]
    work = ranged.df.select("*", *[v.alias(name) for (v, _, _), name in zip(specs, vals)])

    per_range = work.where(F.col(RANGE_COL).isNotNull()) if keys else work

    # Exclusive prefix over ranges: one row per (key, range).
    before = Window.partitionBy(*keys).orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        per_range.groupBy(*keys, RANGE_COL)
        .agg(*[_AGGS[fn](v).alias(v) for (_, fn, _), v in zip(specs, vals)])
        .select(
            *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
            F.col(RANGE_COL).alias("_crng"),
            *[_AGGS[fn](v).over(before).alias(f"_c{v}") for (_, fn, _), v in zip(specs, vals)],
        )
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_ck{i}")) for i, k in enumerate(keys)]
    cond.append(F.col(RANGE_COL) == F.col("_crng"))
    # The carry table has at most (number of hot keys) x ranges rows, and there are at
    # most rows / whole_rows hot keys; broadcast it only under that proven bound.
    carry_rows_bound = ranged.ranges * (math.ceil(ranged.rows / ranged.whole_rows) if keys else 1)
    right = F.broadcast(carry) if carry_rows_bound <= BROADCAST_CARRY_ROWS else carry
    joined = work.join(right, cond, "left").drop("_crng", *[f"_ck{i}" for i in range(len(keys))])

    frame_end = Window.currentRow if inclusive else -1
    inside = (
        Window.partitionBy(*keys, RANGE_COL)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    out = joined
    for (_, fn, name), v in zip(specs, vals):
        out = out.withColumn(name, _combine(fn, F.col(f"_c{v}"), _AGGS[fn](v).over(inside)))
    out = out.drop(*vals, *[f"_c{v}" for v in vals])
    return out if keep_range else out.drop(RANGE_COL)


def running(
    df: DataFrame,
    value: Column,
    fn: str,
    out: str,
    *,
    order_col: str = "seq",
    keys: Sequence[str] = (),
    inclusive: bool = True,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """:func:`running_many` with one spec, ordered by a unique integer column."""
    return running_many(
        seq_ranges(df, order_col, rows_per_range),
        [(value, fn, out)],
        order_cols=[order_col],
        keys=keys,
        inclusive=inclusive,
        max_group_rows=max_group_rows,
    )


def prior_max(
    df: DataFrame,
    value_col: str = "ts_ms",
    out: str = "prior_max",
    *,
    order_col: str = "seq",
    inclusive: bool = False,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add the largest non-null ``value_col`` among rows of lower ``order_col``, over
    the whole table (every key). This is the event-time high mark a row meets on
    arrival; with ``inclusive`` the row's own value is included."""
    return running(
        df, F.col(value_col), "max", out, order_col=order_col, inclusive=inclusive, rows_per_range=rows_per_range
    )
