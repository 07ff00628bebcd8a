"""Byte-level BPE against the tiktoken library. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from clickwise.llm import byte_pairs

TEXTS = [
    "Hello, World. it's", None, "", " \n ", "  two  spaces\r\n\n\tx", "don't I'LL 've", "日本語 テスト。", "İI K ſ 😀👩‍👩‍👧", "<|endoftext|>",
    "a" * 3000, "ab" * 2000 + "!" * 999, " " * 5000 + "x", "x\x1c\x85　y", "unbelievableness " * 300, "same", "same",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = byte_pairs.load_vocabulary(rank_file).ranks
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_equal_library(rank_file, library):
    pick = random.Random(6)
    parts = ["a", "The", "ing", "un", "'s", "'", " ", "  ", "\n", "é", "́", "7", "%%", "ß", "zq", "語", "​", "½", "٣", "\U0001f600"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(4000)]
    vocabulary = byte_pairs.load_vocabulary(rank_file)
    encoded = byte_pairs.encode_texts(vocabulary, texts)
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert byte_pairs.decode_ids(vocabulary, encoded).to_pylist() == [text.encode() for text in texts]


def test_every_character_splits_as_in_library(rank_file, library):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}" for c in every[a : a + 4096]) for a in range(0, len(every), 4096)]
    encoded = byte_pairs.encode_texts(byte_pairs.load_vocabulary(rank_file), texts)
    assert all(row.as_py() == library.encode_ordinary(text) for row, text in zip(encoded, texts))


def test_documents_with_odd_rows(spark, rank_file, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 64)
    rows = [(i if i % 5 else None, text, 1) for i, text in enumerate(TEXTS)] + [(1, TEXTS[0], 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, rank_file), rank_file).collect()
    expected = [(i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows]
    assert sorted((r.doc_id or 0, r.ids, bytes(r.decoded)) for r in got) == sorted((i or 0, *rest) for i, *rest in expected)


def test_digests_and_empty_table(spark, library, tmp_path):
    schema = "doc_id long, text string"
    spark.createDataFrame([(7, "it's 42 unbelievablenesses"), (8, None)], schema).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = library.encode_ordinary("it's 42 unbelievablenesses")
    row = (7, len(ids), digest(" ".join(map(str, ids)).encode()), digest(b"it's 42 unbelievablenesses"))
    got = byte_pairs.document_byte_pairs(spark, str(tmp_path / "some")).collect()
    assert sorted(map(tuple, got)) == [row, (8, 0, digest(b""), digest(b""))]
    assert byte_pairs.document_byte_pairs(spark, str(tmp_path / "none")).collect() == []
