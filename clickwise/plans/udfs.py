"""Jobs that run caller-supplied Python logic, with the example functions they ship with."""

from __future__ import annotations

from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.operators import udfs as U
from clickwise.operators.windows import last_window_start
from clickwise.sources.tables import read_clicks

SEARCH_PREFIX = "./search?q="


def url_path(url: str | None) -> str | None:
    """Example row function: the part of a URL before the first '?' (all of it if none)."""
    return None if url is None else url.split("?", 1)[0]


def udf_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a per-row Python function (the URL path) to every click."""
    path = U.row_function(url_path, T.StringType())
    return read_clicks(spark, tables_dir).select("seq", path(F.col("url")).alias("value"))


def search_terms(row: dict[str, Any]) -> list[tuple]:
    """Example flat-map function: the '+'-separated terms of a search URL, as
    (seq, pos, term); empty pieces kept, no decoding. Other URLs give nothing."""
    url = row["url"]
    if url is None or not url.startswith(SEARCH_PREFIX):
        return []
    return [(row["seq"], i, term) for i, term in enumerate(url[len(SEARCH_PREFIX):].split("+"))]


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a function giving zero or more rows per click (search terms)."""
    schema = T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("term", T.StringType())]
    )
    return U.flat_map(read_clicks(spark, tables_dir).select("seq", "url"), search_terms, schema)


class UrlLengthTask:
    """Example per-task function: URL length in code points and the task index."""

    def setup(self, task_index: int) -> None:
        self.task_index = task_index

    def apply(self, batch: pd.DataFrame, task_index: int) -> pd.DataFrame:
        lengths = batch["url"].map(lambda u: None if u is None else len(u), na_action="ignore")
        return pd.DataFrame(
            {"seq": batch["seq"], "url_len": lengths.astype("Int32"), "task": pd.Series([task_index] * len(batch), dtype="int32")}
        )

    def teardown(self) -> None:
        self.task_index = None


def udf_partition_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map clicks with per-task setup and teardown, reporting the task index."""
    return U.map_partitions(
        read_clicks(spark, tables_dir).select("seq", "url"), UrlLengthTask, "seq long, url_len int, task int"
    )


def latest_by_time(acc: dict[str, Any], nxt: dict[str, Any]) -> dict[str, Any]:
    """Example reduce function: keep the later click by event time (the newer on ties)."""
    return nxt if nxt["ts_ms"] >= acc["ts_ms"] else acc


def udaf_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each user's clicks in arrival order (example: latest click by event time)."""
    clicks = read_clicks(spark, tables_dir).where(F.col("user_name").isNotNull() & F.col("ts_ms").isNotNull())
    schema = T.StructType(
        [
            T.StructField("user_name", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("seq", T.LongType()),
        ]
    )
    return U.fold_by_key(clicks, "user_name", "seq", latest_by_time, schema, associative=True)


class ClicksPerUrl:
    """Example accumulator: clicks and the set of distinct non-null URLs."""

    def create(self) -> tuple[int, set]:
        return (0, set())

    def add(self, acc: tuple[int, set], row: dict[str, Any]) -> tuple[int, set]:
        n, urls = acc
        if row["url"] is not None:
            urls.add(row["url"])
        return (n + 1, urls)

    def merge(self, a: tuple[int, set], b: tuple[int, set]) -> tuple[int, set]:
        return (a[0] + b[0], a[1] | b[1])

    def result(self, acc: tuple[int, set]) -> dict[str, Any]:
        n, urls = acc
        return {"clicks": n, "distinct_urls": len(urls), "ratio": (n / len(urls)) if urls else None}


def udaf_accumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each user's clicks with a caller's accumulator (clicks per distinct URL)."""
    clicks = read_clicks(spark, tables_dir).where(F.col("user_name").isNotNull()).select("user_name", "url")
    schema = T.StructType(
        [
            T.StructField("user_name", T.StringType()),
            T.StructField("clicks", T.LongType()),
            T.StructField("distinct_urls", T.LongType()),
            T.StructField("ratio", T.DoubleType()),
        ]
    )
    return U.aggregate_by_key(clicks, "user_name", ClicksPerUrl(), schema)


def distinct_users(key: tuple, start: int, end: int, rows: list[dict[str, Any]]) -> dict[str, Any]:
    """Example window function: the window's distinct users, sorted by code point."""
    users = sorted({r["user_name"] for r in rows})
    return {"url": key[0], "window_start_ms": start, "window_end_ms": end, "users": users}


def udf_window_apply(spark: SparkSession, tables_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Give a function each URL's 10 s window with all its rows (distinct users)."""
    clicks = read_clicks(spark, tables_dir).where(
        F.col("ts_ms").isNotNull() & F.col("url").isNotNull() & F.col("user_name").isNotNull()
    )
    start = last_window_start(F.col("ts_ms"), size_ms)
    windowed = clicks.select(
        "url", "user_name", start.alias("window_start_ms"), (start + F.lit(size_ms)).alias("window_end_ms")
    )
    schema = T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("window_start_ms", T.LongType()),
            T.StructField("window_end_ms", T.LongType()),
            T.StructField("users", T.ArrayType(T.StringType())),
        ]
    )
    return U.apply_per_window(windowed, ["url"], distinct_users, schema)
