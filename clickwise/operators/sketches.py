"""Bounded-memory summaries: heavy hitters (Misra-Gries) and delay quantiles.

Misra-Gries with k counters keeps every value whose count exceeds N / (k + 1) and
under-counts any value by at most N / (k + 1). Summaries of different partitions
merge by adding counters and then subtracting the (k + 1)-th largest counter, and the
merged error bound stays N / (k + 1). Each task holds at most k counters plus one
Arrow batch, whatever the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summary_schema(col: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(col, T.StringType()),
            T.StructField("cnt", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )


def misra_gries_partials(values: DataFrame, col: str, counters: int) -> DataFrame:
    """Per task, a Misra-Gries summary of the non-null ``col`` values plus one row with
    the number of values seen (``is_total``)."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            s = pdf[col].dropna()
            total += len(s)
            cur = cur.add(s.value_counts(), fill_value=0)
            if len(cur) > counters:
                cut = cur.nlargest(counters + 1).iloc[-1]
                cur = cur[cur > cut] - cut
        yield pd.DataFrame(
            {
                col: list(cur.index) + [None],
                "cnt": list(cur.astype("int64").values) + [total],
                "is_total": [False] * len(cur) + [True],
            }
        )

    return values.select(col).mapInPandas(summarize, _summary_schema(col))


def heavy_hitters(values: DataFrame, col: str, share: float, counters: int) -> DataFrame:
    """Values holding at least ``share`` of all non-null values, with estimated counts.

    Every value at or above ``share`` is reported and none below
    ``share - 1 / (counters + 1)``; estimates are low by at most N / (counters + 1)."""
    partials = misra_gries_partials(values, col, counters)
    # At most ``counters`` rows per input task; kept, so that the values are read only once.
    summed = partials.groupBy(col, "is_total").agg(F.sum("cnt").alias("cnt")).persist()
    total = summed.where("is_total").agg(F.sum("cnt")).first()[0] or 0
    candidates = summed.where(~F.col("is_total")).select(col, "cnt")
    # The (k + 1)-th largest merged counter; orderBy().limit() keeps k + 1 rows per task.
    top = candidates.orderBy(F.col("cnt").desc()).limit(counters + 1).agg(F.min("cnt"), F.count(F.lit(1))).first()
    cut = top[0] if top[1] == counters + 1 else 0
    slack = total / (counters + 1)
    return candidates.select(col, (F.col("cnt") - F.lit(cut)).alias("est_cnt")).where(
        (F.col("est_cnt") > 0) & (F.col("est_cnt") >= F.lit(share * total - slack))
    )


def delay_quantiles(timed: DataFrame, group_col: str, value_col: str, probs: list[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles (rank error at most rows / accuracy)
    of ``value_col`` per group; each quantile is a value that occurs in the group."""
    q = F.percentile_approx(value_col, probs, accuracy)
    return timed.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
