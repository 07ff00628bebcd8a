"""Removal of every 100-byte passage that also begins earlier in the corpus.

A passage repeats where its longest previous factor, the longest match that begins earlier,
has 100 bytes or more. In suffix order, the best earlier match of a position is the nearest
one with a smaller position before or after it. One suffix array over a corpus fits no
machine, so the corpus is first dealt into parts that cannot share a passage:

* Each 100-byte string has an anchor, the 32 bytes in it with the smallest hash. Equal
  strings have equal anchors, so they need to be looked for only among strings of the same one.
* Neighbouring strings mostly share their anchor. Such a stretch is one row, with a hash of
  all its bytes. Stretches that are repeated whole, most of all text in copies, are settled by it.
* For anchors with different stretches, one of each kind is fetched as text, and the suffixes of many anchors are
  sorted by their first 100 bytes. Of those that agree in them, all but the earliest repeat, so the
  lengths of longer matches need not be known. Anchors with very many stretches are dealt out string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.grouping import stored
from clickwise.llm.text_arrays import mix, powers, running_sums, span_hashes, text_blocks
from clickwise.session import table_path

LENGTH = 100
ANCHOR = 32
#: From so many stretches on, an anchor's strings are dealt out one by one.
CROWDED = 5000
#: Stretches put in suffix order at a time.
STRETCHES_AT_ONCE = 20_000

_PLACE = np.uint64((1 << 24) - 1)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, anchor hash and context hash of each stretch."""
    n = len(data) - LENGTH + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return empty, empty, empty, empty, empty
    sums = running_sums(data)
    down = powers(len(sums))[1]
    anchors = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(sums) - ANCHOR])
    # the smallest hash of each window, with its place in the low bits: the first one wins a tie
    least = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    width, window = 1, LENGTH - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[window - width : window - width + n])
    place = (least & _PLACE).astype(np.int64)
    lengths = np.diff(offsets)
    rows = np.flatnonzero(lengths >= LENGTH)
    begins, stops = offsets[rows], offsets[rows] + lengths[rows] - LENGTH + 1
    valid = np.zeros(n + 1, np.int8)
    np.add.at(valid, begins, 1)
    np.add.at(valid, stops, -1)
    valid = np.cumsum(valid[:n]) > 0
    first = valid.copy()
    first[1:] &= ~valid[:-1] | (place[1:] != place[:-1])
    first[begins] = True
    at = np.flatnonzero(first)
    row = np.searchsorted(offsets, at, "right") - 1
    end = np.minimum(np.append(at[1:], n), offsets[row + 1] - LENGTH + 1)
    context = span_hashes(sums, at, end + LENGTH - 1) ^ mix((place[at] - at).astype(np.uint64))
    return row, at - offsets[row], end - at, anchors[place[at]].view(np.int64), context.view(np.int64)


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of these positions (ascending) begin a string of LENGTH bytes that an earlier one begins too.

    Sorts the suffixes at ``starts`` by their first LENGTH bytes, eight at a time, and goes on
    only with those that are still equal to another. Equal ones stay in order of position, so
    the one before in suffix order is the nearest smaller position.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    alive, rank = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        word = np.ascontiguousarray(eight[starts[alive] + at]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, rank))
        alive, rank, word = alive[order], rank[order], word[order]
        new = np.ones(len(alive), bool)
        new[1:] = (rank[1:] != rank[:-1]) | (word[1:] != word[:-1])
        rank = np.cumsum(new)
        kept = ~(new & np.append(new[1:], True))
        alive, rank = alive[kept], rank[kept]
    repeated = np.zeros(len(starts), bool)
    repeated[alive[1:][rank[1:] == rank[:-1]]] = True
    return repeated


def _find_stretches(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                # a text longer than the places allow is cut into parts that overlap
                for a in range(0, max(1, len(data) - LENGTH + 1), 1 << 23):
                    part = data[a : a + (1 << 23) + LENGTH - 1]
                    cuts = offsets if len(part) == len(data) else np.array([0, len(part)])
                    row, at, n, anchor, context = _stretches(part, cuts)
                    ids = batch.column(0).take(pa.array(row + first))
                    yield pa.record_batch([ids, pa.array(at + a), pa.array(n), pa.array(anchor), pa.array(context)], ["doc_id", "at", "n", "anchor", "context"])

    return docs.mapInArrow(find, "doc_id long, at long, n long, anchor long, context long")


def _compare(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """doc_id, at and n of repeated starts among the chosen stretches, found in suffix order."""
    wanted = chosen.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n", "anchor", "crowded")).alias("wanted"))
    texts = docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for first, data, offsets in text_blocks(batch.column(1)):
                part = lists.slice(first, len(offsets) - 1)
                rows = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                at, n, key, crowded = (part.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
                n = n.astype(np.int64)
                times = np.where(crowded, n, 1)  # crowded stretches go string by string
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                rows, at, n, key, crowded = (np.repeat(x, times) for x in (rows, at, n, key, crowded))
                at, n = at + step, np.where(crowded, 1, n)
                begin = offsets[rows] + at
                end = begin + n + LENGTH - 1
                if crowded.any():
                    key = np.where(crowded, span_hashes(running_sums(data), begin, end).view(np.int64), key)
                texts = [data[a:b].tobytes() for a, b in zip(begin, end)]
                ids = batch.column(0).take(pa.array(rows + first))
                yield pa.record_batch([pa.array(key), ids, pa.array(at), pa.array(texts, pa.binary())], ["key", "doc_id", "at", "bytes"])

    def previous_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            ids, at = table.column("doc_id").to_numpy(), table.column("at").to_numpy()
            order = np.lexsort((at, ids))
            ids, at, texts = ids[order], at[order], table.column("bytes").take(pa.array(order)).combine_chunks()
            texts = texts.cast(pa.large_binary())
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            n = np.diff(offsets) - LENGTH + 1
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            found = repeated_starts(np.frombuffer(texts.buffers()[2], np.uint8), np.repeat(offsets[:-1], n) + step)
            owner, where = np.repeat(np.arange(len(n)), n)[found], step[found]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (where[1:] != where[:-1] + 1)
            firsts = np.flatnonzero(new)
            runs = np.diff(np.append(firsts, len(owner)))
            yield pa.record_batch([pa.array(ids[owner[firsts]]), pa.array(at[owner[firsts]] + where[firsts]), pa.array(runs)], ["doc_id", "at", "n"])

    pieces = texts.mapInArrow(cut, "key long, doc_id long, at long, bytes binary")
    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(previous_factors, "doc_id long, at long, n long")


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about STRETCHES_AT_ONCE rows that never part rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= STRETCHES_AT_ONCE:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every row of ``docs`` (doc_id, text).

    Each byte goes that lies in a string of LENGTH bytes which begins earlier too: in a document
    with a smaller doc_id, or before in the same one. Strings are judged on the texts as given.
    Null and empty texts have no bytes. Rows that repeat a doc_id with equal text count as
    one document and are returned each. Rows without a doc_id are returned whole. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    rows = _find_stretches(docs.where("doc_id IS NOT NULL"))
    same = Window.partitionBy("anchor", "context").orderBy("doc_id", "at")
    alike = Window.partitionBy("anchor")
    first = F.first(F.struct("doc_id", "at")).over(same)
    rows = rows.withColumn("first", first).withColumns(
        {"low": F.min("context").over(alike), "high": F.max("context").over(alike), "met": F.count("*").over(alike)}
    )
    repeated = F.col("first") != F.struct("doc_id", "at")
    rows = rows.withColumn("repeated", repeated).where("repeated OR low != high")
    rows = stored(spark, rows.select("doc_id", "at", "n", "anchor", (F.col("met") > CROWDED).alias("crowded"), "repeated"), "stretches")
    compared = _compare(docs, rows.where("NOT repeated"))
    spans = rows.where("repeated").select("doc_id", "at", "n").unionByName(compared)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    at, n = (spans.values.field(k).to_numpy() for k in range(2))
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + n + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
            columns = list(zip(*out)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from every document, with a hash of what is left."""
    left = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
