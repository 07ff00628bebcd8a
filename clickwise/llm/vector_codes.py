"""Vectors compressed to one byte per part, by codebooks fitted to all of them.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry in
the codebook of its position. The codebooks are fitted in rounds: every part goes to its nearest
entry, then every entry becomes the mean of its parts.

Equal parts are counted once by Spark and lie sorted in their partitions, where they form a trie
over their components. The trie is walked depth first, a block of sibling nodes at a time. A node
holds its distances to all entries over the components so far, and hands them to its children, so
parts that begin alike share that work. At the leaves stand whole distances; there the nearest entry
is chosen, and the part is added to the entry's sums as often as it occurs.

All components are whole numbers and all results are exact, at any size of the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.grouping import key_runs, stored
from clickwise.session import table_path

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Sibling nodes of the trie that are expanded at a time.
NODES = 512
#: Below this, whole numbers and the sums of their squares are exact as doubles.
EXACT = 2.0**52
#: Components are summed in limbs of this size, so that no sum leaves 64 bits.
LIMB = 2.0**26

_HEX = np.array([f"{i:02x}" for i in range(256)], object)
_LONG = 1 << 63


def whole_vectors(table: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """``table`` with ``embedding`` replaced by ``vector``, its components floor(scale * x) as doubles.

    Rows whose vector is null or holds null or non-finite components are left out. Vectors that are shorter
    than the longest one, or than a multiple of ``parts``, count as if zeros followed.
    """
    scaled = table.withColumn("vector", F.transform("embedding", lambda x: x.cast("double") * scale)).drop("embedding")
    scaled = scaled.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = scaled.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-max(longest, 1) // parts) * parts
    # a double of 2**52 or more is whole already
    floors = F.transform("vector", lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))
    return scaled.withColumn("vector", F.concat(floors, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact_nearest(part: np.ndarray, entries: np.ndarray) -> tuple[int, int]:
    numbers = [int(x) for x in part]
    errors = [sum((x - y) ** 2 for x, y in zip(numbers, entry)) for entry in entries.tolist()]
    return min(zip(errors, range(len(errors))))[::-1]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for each row of ``parts``, and the squared distance.

    ``parts`` holds distinct rows in lexicographic order, ``entries`` Python integers. Ties go to the lower index.
    """
    rows, width = parts.shape
    near = entries.astype(np.float64)
    opens = np.ones((rows, width), bool)  # where a row's prefix differs from the one before, a node begins
    opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    firsts = [np.flatnonzero(opens[:, d]) for d in range(width)]
    codes, errors = np.zeros(rows, np.int64), np.zeros(rows)
    # nodes a to b of a level are still to be expanded; ``above`` holds the distances of their parents from number ``parent`` on
    waiting = [(0, 0, len(firsts[0]), np.zeros((1, len(near))), 0)]
    while waiting:
        depth, a, b, above, parent = waiting.pop()
        if b - a > NODES:
            waiting.append((depth, a + NODES, b, above, parent))
            b = a + NODES
        at = firsts[depth][a:b]
        sums = np.square(parts[at, depth][:, None] - near[:, depth])
        sums += above[np.searchsorted(firsts[depth - 1], at, "right") - 1 - parent] if depth else above
        if depth + 1 < width:
            end = firsts[depth][b] if b < len(firsts[depth]) else rows
            children = np.searchsorted(firsts[depth + 1], [at[0], end])
            waiting.append((depth + 1, *children.tolist(), sums, a))
        else:
            codes[at] = sums.argmin(1)
            errors[at] = sums[np.arange(len(at)), codes[at]]
    inexact = np.flatnonzero((errors >= EXACT) | (np.abs(parts) >= EXACT).any(1))
    errors = errors.astype(object if len(inexact) else np.int64)
    for i in inexact:
        codes[i], errors[i] = _exact_nearest(parts[i], entries)
    return codes, errors


def _entry_sums(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows (position, entry, component, limb, total) of one task; component -1 counts the parts."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for run in key_runs([batch], ["position"]):
            position, parts, n = run.column("position")[0].as_py(), _matrix(run.column("part")), run.column("n").to_numpy()
            codes, _ = nearest_entries(parts, codebooks[position])
            order = np.argsort(codes, kind="stable")
            used, begin = np.unique(codes[order], return_index=True)
            rest, limb = np.column_stack([np.ones(len(parts)), parts])[order], 0
            while rest.any():
                low = np.fmod(rest, LIMB)
                shape = (len(codebooks[position]), rest.shape[1])
                sums = totals.setdefault((position, limb), np.zeros(shape, np.int64))
                sums[used] += np.add.reduceat(low.astype(np.int64) * n[order][:, None], begin)
                rest, limb = (rest - low) / LIMB, limb + 1
    for (position, limb), sums in totals.items():
        entry, component = np.nonzero(sums)
        same = lambda x: np.full(len(entry), x)
        columns = [same(position), entry, component - 1, same(limb), sums[entry, component]]
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["position", "entry", "component", "limb", "total"])


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part position: rows of Python integers.

    ``vectors`` (vec_id, vector) comes from :func:`whole_vectors`. The codebooks start as the parts of the
    vectors with the smallest vec_ids, of equal ones the smallest vector; there are as many entries as vec_ids if these are
    fewer than ``entries``. An entry without parts stays as it is. An empty table gives codebooks without entries.
    The driver sees the codebooks and their sums only, whose size depends on ``entries`` and the vectors' length.
    """
    spark = vectors.sparkSession
    start = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries)
    first = [[int(x) for x in r.vector] for r in start.collect()]
    if not first:
        return [np.zeros((0, 0), object)] * parts
    width = len(first[0]) // parts
    codebooks = [np.array([v[p * width : (p + 1) * width] for v in first], object) for p in range(parts)]
    cut = F.array(*(F.slice("vector", p * width + 1, width) for p in range(parts)))
    counted = vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("n"))
    counted = stored(spark, counted.sortWithinPartitions("position", "part"), "parts")
    for _ in range(rounds):
        sums = counted.mapInArrow(lambda batches, books=codebooks: _entry_sums(batches, books), "position long, entry long, component long, limb long, total long")
        totals = [np.zeros((len(first), width + 1), object) for _ in range(parts)]
        for r in sums.groupBy("position", "entry", "component", "limb").agg(F.sum("total").alias("total")).toArrow().to_pylist():
            totals[r["position"]][r["entry"], r["component"] + 1] += r["total"] * int(LIMB) ** r["limb"]
        codebooks = [book.copy() for book in codebooks]
        for book, total in zip(codebooks, totals):
            used = total[:, 0] > 0
            book[used] = total[used, 1:] // total[used, :1]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``vector`` replaced by ``code`` (two hex digits per part) and ``error``.

    The error is the squared distance to what the code stands for, or null where that is beyond 64 bits.
    """
    kept = vectors.drop("vector")
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            for entries, rows in zip(codebooks, np.split(_matrix(batch.column("vector")), len(codebooks), axis=1)):
                order = np.lexsort(rows.T[::-1])
                new = np.concatenate([[True], (rows[order[1:]] != rows[order[:-1]]).any(1)])
                found, errors = nearest_entries(rows[order[new]], entries)
                each = np.empty(len(rows), np.int64)
                each[order] = np.cumsum(new) - 1
                code = code + _HEX[found[each]]
                error = error + errors[each]
            if error.dtype == object:
                error = [e if e < _LONG else None for e in error]
            columns = [batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(code, pa.string()), pa.array(error, pa.int64())], [*names, "code", "error"])

    coded = kept.withColumns({"code": F.lit(""), "error": F.lit(None).cast("long")})
    return vectors.select(*names, "vector").mapInArrow(encode, coded.schema)


def decode_vectors(codes: np.ndarray, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vectors that an array of codes stands for, one row each."""
    indexes = np.array([list(bytes.fromhex(code)) for code in codes]).reshape(len(codes), len(codebooks))
    return np.concatenate([book[indexes[:, p]] for p, book in enumerate(codebooks)], axis=1)


def codebooks_sha256(codebooks: list[np.ndarray]) -> str:
    """Digest of all entries' components in decimal, by part, entry and position, with commas between."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, with the error of all vectors that share its label."""
    vectors = whole_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "label", "embedding"))
    codebooks = fit_codebooks(vectors)
    coded = stored(spark, encode_vectors(vectors, codebooks), "codes")
    # an error that is unknown leaves the label's sum unknown
    total = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    labels = coded.groupBy(F.col("label").alias("same")).agg(total.alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256")
    )
