"""Token ids in binary shards, with a minimal perfect hash index for keyed access.

A store is a folder of pairs of files and a manifest:

``shard-*.ids``    raw token ids of the shard's documents, little-endian, 2 or 4 bytes each
``shard-*.index``  header, displacements and slots of a minimal perfect hash over its doc_ids
``manifest``       a Parquet table: per shard its files, first and last doc_id, ids before it

Documents lie in ascending order of doc_id. Each doc_id hashes to a bucket whose displacement
sends it to a slot of its own; the slot holds a fingerprint, to tell keys that are not there,
and where the document begins and how long it is. There are as many slots as doc_ids, and
a lookup reads one displacement and one slot, however large the shard.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwise.llm.grouping import key_runs
from clickwise.llm.perfect_hash import perfect_hash, slots_of
from clickwise.llm.text_arrays import mix, text_blocks
from clickwise.session import scratch_path, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: A special token of the tokenizer, and how many words it joins at a time.
SEPARATOR = "<|startoftext|>"
WORDS_AT_ONCE = 2000

#: Text encoded at a time.
BLOCK_BYTES = 8 << 20
#: Text bytes per shard that the number of shards aims at.
SHARD_BYTES = 128 << 20

_HEADER = np.dtype([("magic", "S4"), ("id_bytes", "<u4"), ("keys", "<u8"), ("buckets", "<u8")])
_SLOT = np.dtype([("fingerprint", "<u4"), ("count", "<u4"), ("offset", "<u8"), ("length", "<u8")])
_MANIFEST = "shard int, ids_file string, index_file string, first_id long, last_id long, ids long"


class Index(NamedTuple):
    """A shard's index. Documents that repeat a doc_id have slots of their own; the first has their ``count``."""

    id_bytes: int
    displacements: np.ndarray
    slots: np.ndarray


def _hashes(keys: np.ndarray, copies: np.ndarray | int = 0) -> np.ndarray:
    """One hash for each doc_id and number of its copy, 0 for the first."""
    return mix(mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) + np.asarray(copies).astype(np.uint64))


def build_index(keys: np.ndarray, lengths: np.ndarray, id_bytes: int) -> Index:
    """Index over documents in file order; equal keys lie side by side."""
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    counts = np.diff(np.append(firsts, len(keys)))
    copies = np.arange(len(keys)) - np.repeat(firsts, counts)
    hashes = _hashes(keys, copies)
    displacements = perfect_hash(hashes)
    slots = np.zeros(len(keys), _SLOT)
    if len(keys):
        at = slots_of(hashes, displacements, len(keys))
        slots["fingerprint"][at] = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        slots["count"][at] = np.repeat(counts, counts)
        slots["offset"][at] = np.cumsum(lengths) - lengths
        slots["length"][at] = lengths
    return Index(id_bytes, displacements, slots)


def look_up(index: Index, keys: np.ndarray, copies: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each key, and whether its fingerprint is the key's."""
    if not len(index.slots):
        return np.zeros(len(keys), _SLOT), np.zeros(len(keys), bool)
    hashes = _hashes(keys, copies)
    found = index.slots[slots_of(hashes, index.displacements, len(index.slots))]
    return found, found["fingerprint"] == (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _index_bytes(index: Index) -> bytes:
    header = np.array([(b"MPH1", index.id_bytes, len(index.slots), len(index.displacements))], _HEADER)
    return header.tobytes() + index.displacements.astype("<u4").tobytes() + index.slots.tobytes()


def _read_index(data: bytes) -> Index:
    header = np.frombuffer(data, _HEADER, 1)[0]
    at = _HEADER.itemsize
    displacements = np.frombuffer(data, "<u4", int(header["buckets"]), at)
    return Index(int(header["id_bytes"]), displacements, np.frombuffer(data, _SLOT, int(header["keys"]), at + displacements.nbytes))


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Works for a plain path and for file, hdfs, s3 and gs addresses."""
    return fs.FileSystem.from_uri(path)


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """The ids of each word.

    The tokenizer normalises and splits before its model sees a word. A word of letters a-z, with
    one full stop or comma after it at most, comes out of that in lower case but otherwise as it
    is, so it goes to the model at once. Others are encoded many at a time with a special token between them, which
    shows in the ids where a word ends; words that hold such a token themselves go alone.
    """
    model, mark = tokenizer.model, tokenizer.token_to_id(SEPARATOR)
    stop = {c: [t.id for t in model.tokenize(c)] for c in ".,"}
    known: dict[str, list[int]] = {}
    out: list[list[int]] = [[]] * len(words)
    others, alone = [], []
    for k, word in enumerate(words):
        stem = word[:-1] if word[-1:] in stop else word
        if stem.isascii() and stem.isalpha():
            small = stem.lower()
            if (ids := known.get(small)) is None:
                ids = known[small] = [t.id for t in model.tokenize(small)]
            out[k] = ids if stem is word else ids + stop[word[-1]]
        elif word:
            (alone if SEPARATOR[:2] in word else others).append(k)
    joined = [SEPARATOR.join([*(words[k] for k in others[a : a + WORDS_AT_ONCE]), ""]) for a in range(0, len(others), WORDS_AT_ONCE)]
    ends = iter(others)
    for part in joined:
        ids: list[int] = []
        for i in tokenizer.encode_batch_fast([part], add_special_tokens=False)[0].ids:
            if i == mark:
                out[next(ends)] = ids
                ids = []
            else:
                ids.append(i)
    for k, found in zip(alone, tokenizer.encode_batch_fast([words[k] for k in alone], add_special_tokens=False)):
        out[k] = found.ids
    return out


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each with END_ID after it, and their numbers.

    This tokenizer never joins text across white space, so each distinct word is encoded once.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    split = pc.ascii_split_whitespace(texts)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    encoded = [*_encode_words(tokenizer, coded.dictionary.to_pylist()), [END_ID]]  # the last word stands for the end of a text
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    vocabulary = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
    words = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(counts), len(sizes) - 1)
    length, begin = sizes[words], (np.cumsum(sizes) - sizes)[words]
    at = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return vocabulary[at], np.add.reduceat(length, np.cumsum(counts + 1) - counts - 1) if len(counts) else length[:0]


def write_store(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) into a new store in ``path``; returns its manifest.

    Null and empty texts have the end id only. Rows without a doc_id are left out. Rows that
    repeat a doc_id lie side by side, in order of their texts. An empty table gives a manifest without
    shards. A task that is repeated writes files of its own, and the manifest names those of
    the attempt that counted.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_BYTES))
    files, folder = _file_system(path)
    files.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        wide = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
        files, folder = _file_system(path)
        shard = TaskContext.get().partitionId()
        name = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        keys, lengths = [], []
        with files.open_output_stream(f"{name}.ids", compression=None) as out:
            for batch in batches:
                keys.append(batch.column(0).to_numpy())
                for row, _, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                    ids, sizes = encode_texts(tokenizer, batch.column(1).slice(row, len(offsets) - 1))
                    lengths.append(sizes)
                    out.write(ids.astype(f"<u{wide}").tobytes())
        keys = np.concatenate([np.zeros(0, np.int64), *keys])
        if not len(keys):
            files.delete_file(f"{name}.ids")
            return
        lengths = np.concatenate(lengths)
        with files.open_output_stream(f"{name}.index", compression=None) as out:
            out.write(_index_bytes(build_index(keys, lengths, wide)))
        base = os.path.basename(name)
        row = [shard, f"{base}.ids", f"{base}.index", int(keys[0]), int(keys[-1]), int(lengths.sum())]
        yield pa.RecordBatch.from_pylist([dict(zip(("shard", "ids_file", "index_file", "first_id", "last_id", "ids"), row))], schema=_manifest_schema())

    dealt = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    dealt.mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")


def _manifest_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _MANIFEST.split(", "))])


def read_documents(keys: DataFrame, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian, 4 bytes each) of the documents asked for.

    ``keys`` has the doc_ids; one that is not in the store gives no row, one that several
    documents share gives a row for each. ``start`` counts the ids of all documents before.
    The keys go to the shard that can hold them, and each is looked up in its index.
    """
    spark = keys.sparkSession
    shards = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest").orderBy("shard").toArrow().to_pylist()
    before = np.concatenate([[0], np.cumsum([s["ids"] for s in shards])]).astype(np.int64)
    lasts = np.array([s["last_id"] for s in shards], np.int64)

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # the first shard whose last doc_id is not smaller
            yield pa.record_batch([batch.column(0), pa.array(np.searchsorted(lasts, batch.column(0).to_numpy()))], ["doc_id", "shard"])

    keys = keys.select("doc_id").where("doc_id IS NOT NULL").distinct()
    dealt = keys.mapInArrow(owners, "doc_id long, shard long").where(F.col("shard") < len(shards))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _file_system(path)
        for group in key_runs(batches, ["shard"]):
            number = group.column("shard")[0].as_py()
            with files.open_input_stream(f"{folder}/{shards[number]['index_file']}", compression=None) as source:
                index = _read_index(source.read())
            keys = group.column("doc_id").to_numpy()
            first, there = look_up(index, keys)
            keys, copies = keys[there], first["count"][there].astype(np.int64)
            copy = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            keys = np.repeat(keys, copies)
            slots, _ = look_up(index, keys, copy)
            with files.open_input_file(f"{folder}/{shards[number]['ids_file']}") as source:
                for a in range(0, len(keys), 256):
                    yield _documents(source, index.id_bytes, keys[a : a + 256], slots[a : a + 256], before[number])

    return dealt.repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "doc_id").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents(source: pa.NativeFile, id_bytes: int, keys: np.ndarray, slots: np.ndarray, before: int) -> pa.RecordBatch:
    rows = []
    for key, slot in zip(keys.tolist(), slots):
        data = source.read_at(int(slot["length"]) * id_bytes, int(slot["offset"]) * id_bytes)
        ids = np.frombuffer(data, f"<u{id_bytes}").astype("<u4")
        rows.append((key, int(before + slot["offset"]), len(ids), ids.tobytes()))
    columns = zip(*rows) if rows else ((),) * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "n_tokens", "ids"])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a store in the shared checkpoint folder, and digest them as read back."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = scratch_path(spark, "tokens")
    write_store(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_documents(docs, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
