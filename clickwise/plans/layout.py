"""Shard layout jobs: random, round-robin and key-routed placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import layout as L
from clickwise.session import table_path
from clickwise.sources.numbers import read_sharded_numbers
from clickwise.sources.tables import read_clicks, read_numbers


def random_shards(spark: SparkSession, tables_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Each click's shard in 0..n-1, chosen at random but repeatably."""
    laid = L.random_shards(read_clicks(spark, tables_dir).select("seq"), n, seed)
    return laid.select("seq", "shard")


def rebalance(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Each click's shard in 0..n-1, handed out in turn for even shard sizes."""
    return L.rebalance(read_clicks(spark, tables_dir).select("seq"), n).select("seq", "shard")


def route_by_key(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each number's shard: value modulo 2 as a non-negative remainder, null to shard 0."""
    numbers = read_numbers(spark, tables_dir)
    key = F.coalesce(F.pmod(F.col("value"), F.lit(2)), F.lit(0))
    laid = L.route_by_key(numbers, key, n)
    return laid.select("seq", "value", "shard")


def sharded_number_source(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """The number feed read by a parallel source of two tasks, each emitting its shard."""
    return read_sharded_numbers(spark, table_path(tables_dir, "number_feed"), shards)
