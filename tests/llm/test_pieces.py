"""Sampled segmentations: lossless, reproducible, and drawn with the right probability."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from clickwise.llm import pieces

TEXTS = ["Hello wörld\n\tfoo ▁x </s>  two  ", "", None, " ", "internationalization", "日本 😀x", "a" * 30_000, "same text", "same text", "\r\n", "x" + " " * 50]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_round_trip_here_and_in_the_library(spark, model_file):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = pieces.encode_documents(docs, model_file).collect()
    again = pieces.encode_documents(docs.repartition(5), model_file).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    vocabulary = pieces.load_vocabulary(model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert len(got) == len(TEXTS) and all(r.lossless for r in got)
    for r, text in zip(got, TEXTS):
        assert pieces.decode(vocabulary, np.array(r.pieces, int)) == (text or "")
        if not text or "▁" not in text:
            assert library.decode(r.pieces) == (text or "")


def test_frequencies_follow_the_probabilities(model_file):
    vocabulary = pieces.load_vocabulary(model_file)
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p and i >= vocabulary.first_byte + 256}
    word = b" tables"

    def ways(rest: bytes):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                for tail, weight in ways(rest[n:]):
                    yield (ids[rest[:n]], *tail), weight + vocabulary.weights[ids[rest[:n]]]

    odds = {way: math.exp(weight) for way, weight in ways(word)}
    n = 200_000
    seen = Counter(tuple(p) for p in pieces.sample_pieces(vocabulary, pa.array(["tables"] * n), np.arange(n)).to_pylist())
    assert set(seen) <= set(odds)
    for way, odd in odds.items():
        share = odd / sum(odds.values())
        assert abs(seen[way] - n * share) <= 5 * math.sqrt(n * share) + 1


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_documents(docs, model_file).collect() == []
