"""Laying out rows over n shards before a write.

Each function adds a ``shard`` column and repartitions so that every Spark partition holds rows of one
shard only. A shard is written by several tasks at once, as many as it takes to keep the cluster busy, so few
shards do not mean few tasks. Writing the result gives one file per shard and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(df: DataFrame, n: int, parts: int | None) -> int:
    return parts or -(-df.sparkSession.sparkContext.defaultParallelism // n)


def by_shard(df: DataFrame, shard: Column, n: int, parts: int | None = None) -> DataFrame:
    """Give each row the shard (0 to n-1) that the expression names, in one of the shard's ``parts`` partitions.

    The part is a hash of the row, so a retried task places every row the same way."""
    parts = _parts(df, n, parts)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")
    placed = df.withColumn("shard", shard.cast("int"))
    return placed.repartitionById(n * parts, F.col("shard") * parts + part)


def random_shards(df: DataFrame, n: int, seed: int = 42, key: str = "seq", parts: int | None = None) -> DataFrame:
    """Spread rows at random over n shards, repeatably: the shard is a seeded hash of
    a unique key, so a retried task or a rerun places every row the same way, and a
    hot user's rows spread like any others."""
    return by_shard(df, F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(n)), n, parts)


def rebalance(df: DataFrame, n: int, parts: int | None = None) -> DataFrame:
    """Even out skewed input over n shards handed out in turn (round robin), whatever
    the key skew or input file sizes; shard sizes differ by at most one per input task.
    Spark sorts rows before a round-robin exchange, so a retried task repeats its
    assignment."""
    # neighbouring partitions belong to different shards, so a round cut short touches each shard once at most
    return df.repartition(n * _parts(df, n, parts)).withColumn("shard", F.spark_partition_id() % n)


def route_by_key(df: DataFrame, key: Column, n: int, parts: int | None = None) -> DataFrame:
    """Send each row to the shard its key computes, used as the shard number as is
    (no hashing), so shards the key never names stay empty. Works on streams, too."""
    return by_shard(df, key, n, parts)
