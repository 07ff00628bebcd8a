"""Token shards read back through their index. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from clickwise.llm import token_store
from clickwise.session import scratch_path

SCHEMA = "doc_id long, text string, ids string"
TEXTS = [
    "Hello, World. it's", None, "", " \n ", "a\x0bb\x0c c\x1cd\x85e f g", "<|endoftext|> x<|startoftext|>y <|STARTOFTEXT|>", "e ́ x́.",
    "İI K ſ", "日本語 テスト。", "12345 don't I'LL x,, y.. ..", '"quoted" "text"', "long " * 20_000, "same", "same",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)


def _library(file, text):
    return token_store._tokenizer(file).encode(text or "", add_special_tokens=False).ids + [1]


def test_words_encode_as_whole_texts(tokenizer_file):
    pick = random.Random(4)
    parts = ["a", "The", ".", ",", "'s", "'", " ", "\n", "é", "́", "7", "%%", "<|", "<|endoftext|>", "ß", "x" * 9, " "]
    texts = TEXTS + ["".join(pick.choices(parts, k=12)) for _ in range(2000)]
    ids, lengths = token_store.encode_texts(token_store._tokenizer(tokenizer_file), pa.array(["sliced é off", *texts]).slice(1))
    for text, end, n in zip(texts, np.cumsum(lengths), lengths):
        assert ids[end - n : end].tolist() == _library(tokenizer_file, text), text


def test_store_gives_back_every_document(spark, tokenizer_file):
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(TEXTS)] + [(1, '"a" repeated id', None), (1, "third", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    path = scratch_path(spark, "test-store")
    token_store.write_store(docs, path, tokenizer_file)
    asked = docs.unionByName(spark.createDataFrame([(5_000_000, None, None), (-99, None, None), (2, None, None)], SCHEMA))
    got = sorted(token_store.read_documents(asked, path).collect(), key=lambda r: r.start)
    decoded = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(decoded) == sorted((d, _library(tokenizer_file, t)) for d, t, _ in rows if d is not None)
    assert [d for d, _ in decoded] == sorted(d for d, _ in decoded)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], SCHEMA)
    path = scratch_path(spark, "test-store")
    assert token_store.write_store(docs, path, tokenizer_file).collect() == []
    assert token_store.read_documents(docs, path).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 100, 5000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.arange(n) * 3 - 50
    index = token_store.build_index(keys, np.ones(n, np.int64), 2)
    slots, there = token_store.look_up(index, keys)
    assert len(index.slots) == n and there.all() and slots["offset"].tolist() == list(range(n))
    assert not n or token_store.look_up(index, keys + 1)[1].mean() < 0.01
