"""Documents linked by the Jaccard similarity of their word shingles, joined size-aware.

Two texts link when their sets of 5-word shingles overlap by at least 80 % of their union.
All linked pairs are found, without comparing all pairs:

* Every set is put into one order, shingles of many documents last. Two linked sets must
  share an element among the first fifth of each (a prefix), or two among one more.
* Light (small) sets enumerate all two-element subsets of that prefix. Two of them meet
  only where a whole subset is equal, which hardly ever happens by chance.
* Heavy (large) sets have too many subsets. They are entered in inverted lists, one for each
  prefix element, together with the light sets near the boundary, which they can link to.
* The boundary is the size at which subsets begin to cost more than lists of mean length.

The order and the boundary rest on a partial count: of each set, only the three tenths or so with
the smallest hashes are counted, and only the most frequent shingles are kept. Common shingles
outside count as rare. That makes lists longer, but all links are found under any order.

The sets of a list are first compared by outlines of 256 bytes, which bound their overlap from
above. Only sets that may still link to another are fetched whole and compared exactly, in
blocks of bounded size, by scanning inverted lists of all their elements. Each block reports
a spanning forest of its links, so a group of m near copies gives m rows, not m * m.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.grouping import connected_components, key_runs, stored
from clickwise.llm.text_arrays import mix, shingle_sets
from clickwise.session import table_path

WORDS = 5
PERCENT = 80

#: Shingles in at least so many documents are put last in the order ...
COMMON_FROM = 8
#: ... the most frequent ones up to this number (16 MB). The order decides only how long lists
#: get: links are complete under any order.
MOST_COMMON = 1 << 20
#: Cost of comparing one element of two sets, against entering a set in one list.
COMPARE_COST = 0.01
#: Sets and elements compared in one block; longer lists are compared block against block.
BLOCK_SETS = 1000
BLOCK_ELEMENTS = 1 << 20
BLOCK = ["pivot", "i", "j"]


def prefix_length(n: int, shared: int = 1) -> int:
    """Elements of a set of n among which it shares ``shared`` with every set it links to."""
    return min(n, n - -(-PERCENT * n // 100) + shared)


def light_boundary(list_length: float) -> int:
    """Largest set size for which subsets cost less than lists with so many entries on average."""
    n = 1
    while n < 10_000:
        pairs, entries = prefix_length(n + 1, 2), prefix_length(n + 1)
        if pairs * (pairs - 1) / 2 > entries * (1 + (list_length - 1) * (n + 1) * COMPARE_COST) + 3:
            break
        n += 1
    return n


def _common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Frequent shingles (sorted) with their document counts, and the mean length of the other lists."""

    def first_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s[: prefix_length(len(s)) * 3 // 2] for s in shingle_sets(batch.column(0), WORDS)]
            yield pa.record_batch([pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))], ["shingle"])

    seen = Observation()
    rare = F.when(F.col("n") < COMMON_FROM, F.col("n"))
    counts = (
        docs.select("text").mapInArrow(first_elements, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
        .observe(seen, F.sum(rare).alias("entries"), F.sum(rare * rare).alias("met"))
    )
    top = counts.where(F.col("n") >= COMMON_FROM).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    shingles, n = top["shingle"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(shingles)
    entries = seen.get["entries"] or 1
    return shingles[order], n[order], (seen.get["met"] or 1) / entries


def _set_key(elements: np.ndarray) -> int:
    """One number for a set's whole content; equal only for equal sets."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) ^ np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def outline(elements: np.ndarray) -> np.ndarray:
    """How many elements fall in each of 256 bins by their hash, 255 at most."""
    return np.minimum(np.bincount((elements & np.uint64(255)).astype(np.int64), minlength=256), 255).astype(np.uint8)


def may_link(sizes: np.ndarray, outlines: np.ndarray) -> np.ndarray:
    """Which of these sets may link to another one of them, by an upper bound of the overlap."""
    beyond = sizes - outlines.sum(1, dtype=np.int64)
    found = np.zeros(len(sizes), bool)
    for k in range(len(sizes) - 1):
        rest = slice(k + 1, None)
        most = np.minimum(outlines[k], outlines[rest]).sum(1, dtype=np.int64) + np.minimum(beyond[k], beyond[rest])
        near = 100 * most >= PERCENT * (sizes[k] + sizes[rest] - most)
        found[rest] |= near
        found[k] |= near.any()
    return found


def _signatures(docs: DataFrame, common: np.ndarray, counts: np.ndarray, boundary: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key, outline and the lists its set is entered in.

    Of equal sets in one task, only the first is entered.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast((common, counts))

    def entries(elements: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
        n = len(elements)
        frequency = np.zeros(n, np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
            frequency = np.where(common[at] == elements, counts[at], 0)
        ordered = elements[np.argsort(frequency, kind="stable")]
        keys = []
        if n <= boundary:
            first = ordered[: prefix_length(n, 2)]
            a, b = np.triu_indices(len(first), 1)
            low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
            keys.append(mix(low * np.uint64(0x9E3779B97F4A7C15) + high))
        if 100 * n >= PERCENT * boundary:
            keys.append(ordered[: prefix_length(n)])
        return np.concatenate(keys)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = broadcast.value
        entered = {None}
        for batch in batches:
            sizes, keys, outlines, lists = [], [], [], []
            for elements in shingle_sets(batch.column(1), WORDS):
                sizes.append(len(elements))
                keys.append(_set_key(elements) if len(elements) else None)
                outlines.append(outline(elements).tobytes())
                lists.append(elements[:0] if keys[-1] in entered else entries(elements, common, counts))
                entered.add(keys[-1])
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            flat = np.concatenate(lists or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.record_batch(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(outlines, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "set_key", "outline", "lists"],
            )

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id long, n_shingles long, set_key long, outline binary, lists array<long>")


def _list_members(signatures: DataFrame) -> DataFrame:
    """Distinct (set_key, pivot): the sets to compare with each other have a pivot in common.

    A list's pivot is its smallest set. The many lists that near copies share mostly have
    the same pivot, so they fall together here.
    """
    entered = signatures.select("set_key", F.explode("lists").alias("list"))
    first = F.first("set_key").over(Window.partitionBy("list").orderBy("set_key"))
    met = entered.withColumn("pivot", first).where("set_key != pivot")
    return met.select(F.explode(F.array("set_key", "pivot")).alias("set_key"), "pivot").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """Members dealt into blocks: every two members of a pivot meet in one (pivot, i, j)."""
    sizes = members.groupBy("pivot").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("set_key", "pivot"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = members.join(sizes, "pivot").select(*members.columns, part.alias("part"), others)
    return dealt.select(*members.columns, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))


def linked_sets(keys: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the links among these sets, as (key, key) pairs.

    Inverted lists hold, for each element, the sets not yet reached. Scanning those of one
    set's elements counts its overlap with all of them at once.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    owners = np.repeat(np.arange(len(sets)), sizes)
    waiting = np.ones(len(sets), bool)
    links: list[tuple[int, int]] = []

    def index() -> tuple[np.ndarray, np.ndarray]:
        kept = np.flatnonzero(waiting[owners])
        order = kept[np.argsort(codes[kept], kind="stable")]
        return owners[order], np.searchsorted(codes[order], np.arange(codes.max() + 2))

    lists, starts = index()
    indexed = len(sets)
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            one = reached.pop()
            own = codes[firsts[one] : firsts[one + 1]]
            a, n = starts[own], starts[own + 1] - starts[own]
            at = np.repeat(a - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            shared = np.bincount(lists[at], minlength=len(sets))
            found = np.flatnonzero(waiting & (shared > 0) & (100 * shared >= PERCENT * (sizes + sizes[one] - shared)))
            links += [(int(keys[x]), int(keys[one])) for x in found]
            waiting[found] = False
            reached += found.tolist()
            if found.size and 2 * waiting.sum() < indexed > 16:
                lists, starts = index()
                indexed = int(waiting.sum())
    return links


def _links(spark: SparkSession, docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """(a, b) pairs of set keys that link, enough of them to connect all that are linked."""
    sets = signatures.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("outline")
    )
    dealt = _blocks(_list_members(signatures).join(sets.drop("doc_id"), "set_key"))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, BLOCK):
            outlines = np.frombuffer(b"".join(block.column("outline").to_pylist()), np.uint8).reshape(-1, 256)
            found = may_link(block.column("n_shingles").to_numpy(), outlines)
            if found.any():
                yield block.select([*BLOCK, "set_key"]).filter(pa.array(found))

    dealt = dealt.repartition(*BLOCK).sortWithinPartitions(*BLOCK).select(*BLOCK, "set_key", "n_shingles", "outline")
    dealt = stored(spark, dealt.mapInArrow(promising, "pivot long, i int, j int, set_key long"), "blocks")
    chosen = sets.select("set_key", "doc_id").join(dealt.select("set_key").distinct(), "set_key")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("set_key", "text")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), WORDS))
            found = [(k, s.tobytes()) for k, s in sets if len(s) and _set_key(s) == k]  # a repeated doc_id brings other texts
            keys, elements = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(elements, pa.binary())], ["set_key", "elements"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, BLOCK):
            keys, firsts = np.unique(block.column("set_key").to_numpy(), return_index=True)
            column = block.column("elements")
            links = linked_sets(keys, [np.frombuffer(column[int(k)].as_buffer(), np.uint64) for k in firsts])
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    sets = texts.mapInArrow(elements, "set_key long, elements binary")
    blocks = dealt.join(sets, "set_key").repartition(*BLOCK).sortWithinPartitions(*BLOCK)
    return blocks.select(*BLOCK, "set_key", "elements").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable by links, the row's own included. A text
    without words (or null) has no shingles and stands alone. Rows without a doc_id take no
    part and are left out. Rows that repeat a doc_id are linked as texts of their own and
    returned each; other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    common, counts, list_length = _common_shingles(docs)
    signatures = stored(spark, _signatures(docs, common, counts, light_boundary(list_length)), "signatures")
    components = connected_components(spark, _links(spark, docs, signatures))
    grouped = signatures.join(components, signatures.set_key == components.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component")
    )
    least = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of linked texts.

    The one with the smallest doc_id stays; of rows that repeat its doc_id, any one. Rows
    without a doc_id are kept. The columns stay as they are.
    """
    kept = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(spark.read.parquet(table_path(tables_dir, "documents")))
