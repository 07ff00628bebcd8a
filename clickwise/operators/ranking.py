"""Top-N per group.

``row_number() <= n`` over a partitioned window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so at most n rows per group and task cross
the network whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1 in ``rank_col``.

    ``order`` must break every tie, so that ranks do not depend on the data layout."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def collect_ranked(
    ranked: DataFrame,
    group_cols: Sequence[str],
    entry_cols: Sequence[str],
    rank_col: str = "rank",
    out: str = "top",
) -> DataFrame:
    """One row per group with an array of its ranked entries in rank order.

    Input must already be limited to the top n rows per group, so every array has a
    fixed upper size."""
    entry = F.struct(F.col(rank_col).alias(rank_col), *[F.col(c) for c in entry_cols])
    return ranked.groupBy(*group_cols).agg(F.array_sort(F.collect_list(entry)).alias(out))
