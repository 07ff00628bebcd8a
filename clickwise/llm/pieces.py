"""Sampled SentencePiece segmentations, and lossless decoding.

A text has many segmentations into pieces of one vocabulary. Training on sampled ones makes
a model robust against odd spellings. Here a segmentation is drawn exactly from its
probability, the product of its pieces': a forward pass over the lattice of all pieces sums
the probability of everything before each position, and a backward pass from the end then
draws one piece after another in proportion. The random numbers are hashes of the row's
key, so a rerun, or another partitioning, gives the same pieces.

Pieces do not cross spaces, so the forward pass runs once for each distinct word of a batch
and the backward pass for all its words at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from clickwise.llm.text_arrays import mix, running_sums, span_hashes, text_blocks
from clickwise.session import table_path

MODEL_FILE = "piece_bpe_32k.model"

#: Text encoded at a time.
BLOCK_BYTES = 1 << 20
_SPACE_MARK = "▁"


class Vocabulary(NamedTuple):
    """Pieces by the hash of their bytes, in tables that each hold what collides in those before."""

    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # by slot: hash, piece id, whether others collided
    lengths: list[int]
    weights: np.ndarray  # log probability by piece id
    first_byte: int  # id of the piece for byte 0
    pieces: list[bytes]


_SLOTS = 1 << 20


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model; read once per process.

    A piece's probability follows from its rank (Zipf's law), since a BPE model stores ranks only.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.piece_size())
    first_byte = next(i for i in ids if model.is_byte(i))
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = {i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in plain}
    pieces = {i: p for i, p in pieces.items() if b" " not in p[1:]}  # a word has its only space in front
    weights = np.full(len(ids), -np.log(len(ids)) * 2)
    ranks = np.arange(1, len(pieces) + 1)
    weights[list(pieces)] = -np.log(ranks + 1) - np.log(np.log(len(ids)))
    keys, lengths = np.array(list(pieces)), np.array([len(p) for p in pieces.values()])
    ends = np.cumsum(lengths)
    hashes = span_hashes(running_sums(np.frombuffer(b"".join(pieces.values()), np.uint8)), ends - lengths, ends)
    tables = []
    while len(keys):
        slots = _slots(hashes, len(tables))
        _, chosen = np.unique(slots, return_index=True)
        held, found = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1, np.int32)
        held[slots[chosen]], found[slots[chosen]] = hashes[chosen], keys[chosen]
        collided = np.zeros(_SLOTS, bool)
        collided[np.delete(slots, chosen)] = True
        tables.append((held, found, collided))
        keys, hashes = np.delete(keys, chosen), np.delete(hashes, chosen)
    texts = [pieces.get(i, bytes([i - first_byte]) if model.is_byte(i) else b"") for i in ids]
    return Vocabulary(tables, sorted(set(lengths.tolist())), weights, first_byte, texts)


def _slots(hashes: np.ndarray, table: int) -> np.ndarray:
    return (hashes >> np.uint64(20 * (table % 3)) & np.uint64(_SLOTS - 1)).astype(np.int64)


def _pieces_at(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """Piece id for each hash, -1 where there is none."""
    found = np.full(len(hashes), -1, np.int32)
    left = np.arange(len(hashes))
    for k, (held, ids, collided) in enumerate(vocabulary.tables):
        slots = _slots(hashes[left], k)
        hit = held[slots] == hashes[left]
        found[left[hit]] = ids[slots[hit]]
        left = left[collided[slots] & ~hit]
    return found


class Lattice(NamedTuple):
    """Ways back from every reachable position, by position, with cumulated probability.

    ``cumulated`` counts in units of 2**-30 and adds 2**32 times the position's rank, so it
    rises over the whole table.
    """

    ends: np.ndarray  # last position of each word
    rank: np.ndarray
    cumulated: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    begins: np.ndarray  # first position of each word


def build_lattice(vocabulary: Vocabulary, words: pa.Array) -> Lattice:
    """The lattice over ``words``, each with a space put in front."""
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(empty, words.cast(pa.large_string()), space)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    lengths = np.diff(offsets)
    # position p of word w is state offsets[w] + w + p; there is one more state than bytes
    word = np.repeat(np.arange(len(lengths)), lengths)
    stop = np.repeat(offsets[1:], lengths)
    lead = (data & 0xC0) != 0x80
    char_starts = np.flatnonzero(lead)
    char_length = np.diff(np.append(char_starts, len(data)))
    sums = running_sums(data)
    starts, ends, pieces = [], [], []
    known = np.zeros(len(data), bool)
    open_ = char_starts
    for length in vocabulary.lengths:
        at = open_ = open_[open_ + length <= stop[open_]]
        after = at + length
        at = at[(after == stop[at]) | lead[np.minimum(after, len(data) - 1)]]
        if not len(at):
            continue
        found = _pieces_at(vocabulary, span_hashes(sums, at, at + length))
        at, found = at[found >= 0], found[found >= 0]
        starts.append(at)
        ends.append(at + length)
        pieces.append(found)
        if length <= 4:
            known[at] |= char_length[np.searchsorted(char_starts, at)] == length
    alone = np.flatnonzero(~np.repeat(known[char_starts], char_length))  # bytes of characters without a piece
    starts.append(alone)
    ends.append(alone + 1)
    pieces.append(data[alone].astype(np.int32) + vocabulary.first_byte)
    start, end, piece = map(np.concatenate, (starts, ends, pieces))
    order = np.argsort(end, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    depth = end - offsets[word[start]]
    start, end = start + word[start], end + word[start]
    groups = np.flatnonzero(np.diff(end, prepend=-1))
    sizes = np.diff(np.append(groups, len(end)))

    depth = depth.astype(np.min_scalar_type(int(depth.max())))  # small integers sort in linear time
    by_depth = np.argsort(depth, kind="stable")
    sums = np.zeros(len(data) + len(lengths))
    share = np.empty(len(start))
    cuts = np.concatenate([[0], np.cumsum(np.bincount(depth))])
    for a, b in zip(cuts[:-1], cuts[1:]):  # all words' positions at one depth
        if a == b:
            continue
        edges = by_depth[a:b]
        weight, to = sums[start[edges]] + vocabulary.weights[piece[edges]], end[edges]
        firsts = np.flatnonzero(np.diff(to, prepend=-1))
        ways = np.diff(np.append(firsts, b - a))
        most = np.maximum.reduceat(weight, firsts)
        odds = np.exp(weight - np.repeat(most, ways))
        total = np.add.reduceat(odds, firsts)
        share[edges] = odds / np.repeat(total, ways)
        sums[to[firsts]] = most + np.log(total)
    share = np.rint(share * 2.0**30).astype(np.int64)  # whole numbers: the same draws in any batch
    running = np.cumsum(share)
    inside = running - np.repeat(running[groups] - share[groups], sizes)
    inside[groups + sizes - 1] = 1 << 32
    rank = np.zeros(len(sums), np.int64)
    rank[end[groups]] = np.arange(len(groups))
    begins = offsets[:-1] + np.arange(len(lengths))
    return Lattice(begins + lengths, rank, (np.repeat(np.arange(len(groups)), sizes) << 32) + inside, start, piece, begins)


def _draw(lattice: Lattice, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled pieces of each word in a row, and the number of pieces of each word."""
    active, at, begin = np.arange(len(words)), lattice.ends[words], lattice.begins[words]
    drawn, counts = [], np.zeros(len(words), np.int64)
    while len(active):
        seeds = mix(seeds + np.uint64(0x9E3779B97F4A7C15))
        edge = np.searchsorted(lattice.cumulated, (lattice.rank[at] << 32) + (seeds >> np.uint64(34)).astype(np.int64), "right")
        drawn.append((active, lattice.piece[edge]))
        counts[active] += 1
        at = lattice.start[edge]
        on = at > begin
        active, at, begin, seeds = active[on], at[on], begin[on], seeds[on]
    stops = np.cumsum(counts)
    out = np.empty(stops[-1] if len(stops) else 0, np.int32)
    for step, (rows, ids) in enumerate(drawn):
        out[stops[rows] - 1 - step] = ids
    return out, counts


def sample_pieces(vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, seed: int = 0) -> pa.Array:
    """One sampled segmentation for each text, as piece ids; null and empty texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    split = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    filled = pc.binary_length(texts).to_numpy()[owner] > 0
    owner, place, words = owner[filled], place[filled].astype(np.uint64), coded.indices.to_numpy()[filled]
    if not len(words):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    base = mix(mix(keys.astype(np.int64).view(np.uint64)) + np.uint64(seed))
    ids, drawn = _draw(build_lattice(vocabulary, coded.dictionary), words, mix(base[owner] ^ mix(place)))
    stops = np.concatenate([[0], np.cumsum(np.bincount(owner, drawn, len(texts)))])
    return pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(ids))


def decode(vocabulary: Vocabulary, pieces: np.ndarray) -> str:
    """The text that the pieces were drawn from."""
    return b"".join([vocabulary.pieces[i] for i in pieces])[1:].decode()


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """doc_id, pieces and lossless for every row of ``docs`` (doc_id, text).

    ``lossless`` says that the pieces were decoded and gave the text again. Null and empty
    texts have no pieces. Rows that repeat a doc_id and text get equal pieces, rows without
    a doc_id count as doc_id 0. An empty table gives an empty result. ``model_file`` must
    be readable on all executors.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                yield batch.slice(row, len(offsets) - 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_file)
        table = pa.array(vocabulary.pieces, pa.large_binary())
        for batch in blocks(batches):
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            pieces = sample_pieces(vocabulary, texts, batch.column(0).fill_null(0).to_numpy(), seed)
            lossless = []
            for row in range(len(texts)):
                joined = table.take(pieces[row].values)
                data = joined.buffers()[2]
                lossless.append((data.to_pybytes()[1:] if data else b"") == texts[row].as_buffer().to_pybytes())
            yield pa.record_batch([batch.column(0), pieces, pa.array(lossless)], ["doc_id", "pieces", "lossless"])

    fields = [StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())]
    given = docs.select(F.col("doc_id").cast("long"), "text")
    return given.mapInArrow(encode, StructType([given.schema["doc_id"], *fields]))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled pieces of all documents, with the model in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
