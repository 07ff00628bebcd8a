"""Exact nearest vectors by integer inner product, selected by refining score histograms.

Queries and candidates are packed into blocks, and each pair of blocks is scored by one matrix
product. No score leaves its task at first: a pair of blocks reports per query how many
scores fall in each bin of a coarse histogram. Summed over all blocks, these locate the bin
of the query's kth best score; the next passes look into that bin with finer bins, down to
single values. Only then are the scores at or above the kth one returned and ties broken.
A block reports its best k per query at most, since no other can be among the best k of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.grouping import key_runs, stored
from clickwise.session import table_path

#: Vectors in a block of queries and in a block of candidates, and queries that are scored at a time.
QUERY_BLOCK = 16384
CANDIDATE_BLOCK = 8192
QUERY_TILE = 1024
#: Scores are told apart within this distance from 0; beyond it they count as this.
LIMIT = (1 << 62) - 1
#: Each pass tells apart this many powers of two.
BITS_PER_PASS = 9

_PAIR = ["part", "batch", "dim"]


def integer_vectors(table: DataFrame) -> DataFrame:
    """vec_id, dim and components floor(256 * x) of ``table`` (vec_id, embedding).

    Vectors that are null or hold a null or non-finite component are left out, as are rows
    without vec_id. Of rows that repeat a vec_id, one stays.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.floor(256 * x.cast("double")), F.lit(1 - (1 << 63))))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .select("vec_id", F.size("embedding").alias("dim"), whole.alias("vector"))
    )


def _matrix(block: pa.RecordBatch) -> np.ndarray:
    """Rows of equal length as a matrix of whole numbers that a double holds exactly."""
    flat = block.column("vector").flatten().to_numpy()
    return flat.astype(np.float64).reshape(block.num_rows, -1)


def _scores(queries: pa.RecordBatch, candidates: pa.RecordBatch) -> np.ndarray:
    a, b = _matrix(queries), _matrix(candidates)
    scores = a @ b.T
    if not a.shape[1] or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return scores.astype(np.int64)
    # sums of 64-bit products are right if they fit into 64 bits in the end; the rounded scores say whether they do
    a, b = (x.column("vector").flatten().to_numpy().reshape(x.num_rows, -1) for x in (queries, candidates))
    return np.where(np.abs(scores) < LIMIT, a @ b.T, np.where(scores < 0, -LIMIT, LIMIT))


def _paired(queries: DataFrame, vectors: DataFrame, batches: int, parts: int) -> DataFrame:
    """Rows of both sides dealt so that each query meets each candidate in one (part, batch)."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = queries.select(own(batches).alias("batch"), every(parts).alias("part"), "dim", F.lit(0).alias("side"), "vec_id", "vector", "bin", "above")
    nothing = [F.lit(None).cast("long").alias(c) for c in ("bin", "above")]
    met = vectors.select(every(batches).alias("batch"), own(parts).alias("part"), "dim", F.lit(1).alias("side"), "vec_id", "vector", *nothing)
    return asked.unionByName(met).repartition(*_PAIR).sortWithinPartitions(*_PAIR, "side")


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors of each query.

    ``vectors`` comes from :func:`integer_vectors`. Ties go to the smaller vec_id; where fewer
    than k others have the query's dimension, all are returned. An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    vectors = stored(spark, vectors, "vectors")
    largest = F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")
    size = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("asked"), largest, F.max("dim").alias("dim")).first()
    bits = min(LIMIT.bit_length() + 1, (2 * (size.largest or 0) ** 2 * (size.dim or 0) + 1).bit_length())
    batches, parts = -(-size.asked // QUERY_BLOCK) or 1, -(-size.n // CANDIDATE_BLOCK) or 1
    queries = vectors.where(is_query).withColumns({"bin": F.lit(0).cast("long"), "above": F.lit(0).cast("long")})
    offset = 1 << (bits - 1)  # makes all scores positive; the whole range is bin 0

    def scored(batches_: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
        for group in key_runs(batches_, _PAIR):
            cut = int(np.searchsorted(group.column("side").to_numpy(), 1))
            met = group.slice(cut)
            for at in range(0, cut if met.num_rows else 0, QUERY_TILE):
                asked = group.slice(at, min(QUERY_TILE, cut - at))
                scores = _scores(asked, met) + offset
                scores[asked.column("vec_id").to_numpy()[:, None] == met.column("vec_id").to_numpy()[None]] = -1
                yield asked, met, scores

    shift = bits
    while shift:
        before, shift = shift, max(0, shift - BITS_PER_PASS)

        def histogram(rows: Iterator[pa.RecordBatch], before=before, shift=shift) -> Iterator[pa.RecordBatch]:
            for asked, _, scores in scored(rows):
                found = []
                bins, above = asked.column("bin").to_numpy(), asked.column("above").to_numpy()
                for query, row, bin_, need in zip(asked.column("vec_id").to_numpy(), scores, bins, k - above):
                    row = row[(row >= 0) & (row >> before == bin_)] >> shift
                    if len(row) > need:
                        row = np.partition(row, len(row) - need)[-need:]
                    values, n = np.unique(row, return_counts=True)
                    found.append((np.full(len(values), query), values, n))
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["vec_id", "bin", "n"])

        counted = _paired(queries, vectors, batches, parts).mapInArrow(histogram, "vec_id long, bin long, n long")
        counted = counted.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("vec_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
        counted = counted.withColumn("higher", F.coalesce(F.sum("n").over(from_top), F.lit(0)))
        # with fewer than k others, the lowest bin of all holds the last one
        kth = counted.join(queries.select("vec_id", "dim", "vector", "above"), "vec_id").where(F.col("above") + F.col("higher") < k)
        last = F.row_number().over(Window.partitionBy("vec_id").orderBy("bin"))
        kth = kth.withColumn("last", last).where("last = 1")
        queries = stored(spark, kth.select("vec_id", "dim", "vector", "bin", (F.col("above") + F.col("higher")).alias("above")), "queries")

    def best(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, met, scores in scored(rows):
            ids = met.column("vec_id").to_numpy()
            found = []
            for query, row, kth in zip(asked.column("vec_id").to_numpy(), scores, asked.column("bin").to_numpy()):
                at = np.flatnonzero(row >= kth)
                at = at[np.lexsort((ids[at], -row[at]))[:k]]
                found.append((np.full(len(at), query), ids[at], row[at] - offset))
            yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    final = _paired(queries, vectors, batches, parts).mapInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return final.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one, among all vectors."""
    vectors = integer_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return nearest(vectors, F.col("vec_id") % 50 == 0, 5)
