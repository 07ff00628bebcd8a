"""Byte-level BPE: texts to token ids and back, with the vocabulary of a rank file.

A text is split into pre-tokens, and each is encoded on its own, in one of two tiers. A pre-token
that is in the vocabulary as a whole is one token; a minimal perfect hash over the vocabulary finds its id.
Any other one starts as single bytes, linked to their neighbours. A heap holds the
pairs of neighbours that make a token; the pair of lowest rank is merged first, of equal ones the leftmost.
Decoding joins the tokens' bytes, so it gives every text back exactly.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.perfect_hash import perfect_hash, slots_of
from clickwise.llm.text_arrays import running_sums, span_hashes, text_blocks
from clickwise.session import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers and other signs, each with a space before it at most, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text encoded at a time.
BLOCK_BYTES = 4 << 20
#: Pre-tokens whose ids a task remembers.
REMEMBERED = 1 << 18


class Vocabulary(NamedTuple):
    tokens: list[bytes]
    ranks: dict[bytes, int]
    displacements: np.ndarray
    #: The id in each slot of the perfect hash.
    ids: np.ndarray
    #: Pre-tokens seen so far and their ids.
    known: dict[str, list[int]]


def _hashes(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))
    return span_hashes(running_sums(np.frombuffer(b"".join(strings), np.uint8)), np.concatenate([[0], ends[:-1]]), ends)


@lru_cache(maxsize=2)
def load_vocabulary(rank_file: str) -> Vocabulary:
    """Ranks are ids; the file lists them from 0 without a gap, all single bytes among them."""
    with open(rank_file, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    tokens = sorted(ranks, key=ranks.__getitem__)
    hashes = _hashes(tokens)
    if [*map(ranks.__getitem__, tokens)] != [*range(len(tokens))] or len(np.unique(hashes)) < len(tokens):
        raise ValueError(f"{rank_file}: ranks with gaps, or tokens that share a hash")
    displacements = perfect_hash(hashes)
    ids = np.empty(len(tokens), np.int64)
    ids[slots_of(hashes, displacements, len(tokens))] = np.arange(len(tokens))
    return Vocabulary(tokens, ranks, displacements, ids, {})


@lru_cache(maxsize=1)
def _stand_ins() -> tuple[np.ndarray, dict[int, str]]:
    """Characters that tiktoken puts into another class than ``regex`` does, each with one of the right class.

    The array says for every code point whether it is one of them. The libraries follow different versions of Unicode, so some know letters and digits that others don't.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    others, members = {}, {}
    for kind, member in ((r"\p{L}", "é"), (r"\p{N}", "²")):
        found = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        theirs, ours = set(bytes(found).decode()), set(regex.findall(kind, every))
        others |= {ord(c): "" for c in ours - theirs}
        members |= {ord(c): member for c in theirs - ours}
    table = others | members
    differs = np.zeros(0x110000, bool)
    differs[[*table]] = True
    return differs, table


def split_text(pattern: regex.Pattern, text: str) -> list[str]:
    """The pre-tokens of a text, as the tiktoken library splits it."""
    if text.isascii():
        return pattern.findall(text)
    differs, table = _stand_ins()
    if not differs[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].any():
        return pattern.findall(text)
    return [text[m.start() : m.end()] for m in pattern.finditer(text.translate(table))]


def merge_bytes(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    """Token ids of a pre-token that is not a token itself."""
    n = len(piece)
    # a part runs from i to after[i]; parts that were merged into the one before have no end
    after, before = [*range(1, n + 1), -1], [*range(-1, n)]
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, i, end = heappop(pairs)
        middle = after[i]
        if middle < 0 or after[middle] != end:
            continue  # one of the two has been merged meanwhile
        after[i], after[middle], before[end] = end, -1, i
        if end < n and (rank := ranks.get(piece[i : after[end]])) is not None:
            heappush(pairs, (rank, i, after[end]))
        if i and (rank := ranks.get(piece[before[i] : end])) is not None:
            heappush(pairs, (rank, before[i], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


def _learn(vocabulary: Vocabulary, pieces: list[str]) -> None:
    """Encode pre-tokens that were not seen before."""
    encoded = [piece.encode(errors="surrogateescape") for piece in pieces]
    likely = vocabulary.ids[slots_of(_hashes(encoded), vocabulary.displacements, len(vocabulary.ids))].tolist()
    for text, piece, i in zip(pieces, encoded, likely):
        vocabulary.known[text] = [i] if vocabulary.tokens[i] == piece else merge_bytes(vocabulary.ranks, piece)


def encode_texts(vocabulary: Vocabulary, texts: list[str], pattern: str = PATTERN) -> pa.ListArray:
    """The token ids of each text."""
    compiled, known = regex.compile(pattern), vocabulary.known
    split = [split_text(compiled, text) for text in texts]
    if len(known) > REMEMBERED:
        known.clear()
    if new := list(set(chain.from_iterable(split)) - known.keys()):
        _learn(vocabulary, new)
    ids: list[int] = []
    stops = [0]
    for pieces in split:
        ids.extend(chain.from_iterable(map(known.__getitem__, pieces)))
        stops.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.array(ids, np.int32)))


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The bytes that each row of ids stands for."""
    flat = ids.flatten()
    joined = pa.array(vocabulary.tokens, pa.large_binary()).take(flat)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(flat) + 1]
    stops = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[stops].copy()), joined.buffers()[2]])


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """doc_id and ``ids`` for every row of ``docs`` (doc_id, text).

    Null and empty texts have no ids. Rows without a doc_id and rows that repeat one are encoded like any
    other. An empty table gives an empty result. ``rank_file`` must be readable on all executors.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                texts = [data[a:b].tobytes().decode(errors="surrogateescape") for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), encode_texts(vocabulary, texts, pattern)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the UTF-8 bytes of each text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        for batch in batches:
            if batch.num_rows:
                decoded = decode_ids(vocabulary, batch.column(1)).cast(pa.binary())
                yield pa.record_batch([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of all documents and of what they decode to, with the ranks in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return decode_documents(encode_documents(docs, rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
