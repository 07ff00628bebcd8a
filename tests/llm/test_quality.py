"""The quality network on texts made up for the test: prose against symbol noise."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from clickwise.llm import quality

SCHEMA = "doc_id long, text string, quality_score string"


def _text(pick: random.Random, good: bool) -> str:
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(pick.randrange(20, 200))]
    return " ".join(words) if good else "%% ".join(words).upper()


@pytest.fixture(scope="module")
def fitted(spark):
    pick = random.Random(2)
    rows = [(i, _text(pick, i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None), (9999, 0)], "doc_id long, quality int")
    return docs, labels, {i: q for i, _, q in rows}


def test_held_out_accuracy(spark, fitted):
    docs, labels, truth = fitted
    net = quality.fit_labelled(docs, labels)
    held = quality.score_documents(docs.where(quality.is_held_out(docs["doc_id"])), net).collect()
    assert len(held) > 50
    assert np.mean([(r.quality_score >= quality.GOOD_FROM) == truth[r.doc_id] for r in held]) > 0.97


def test_good_rows_stay_as_they_are(spark, fitted):
    docs, labels, truth = fitted
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sum(truth[r.doc_id] for r in kept.collect()) >= 0.97 * sum(truth.values())


def test_odd_texts_and_parts_of_long_ones(monkeypatch):
    net = quality.fit([b"good text", b"%% ##"], np.array([1.0, 0.0]))
    texts = [None, "", "a", "é" * 3000, "one two three " * 500, "abcdefgh", "abcdefghi"]
    whole = quality.score_texts(net, pa.array(texts, pa.string()))
    assert len(whole) == len(texts) and ((whole >= 0) & (whole <= 1)).all()
    monkeypatch.setattr(quality, "BLOCK_BYTES", 1000)
    assert np.allclose(quality.score_texts(net, pa.array(texts, pa.string())), whole, atol=1e-5)


def test_scores_equal_a_plain_loop():
    """Every filter over every chunk of eight bytes, four apart, one number at a time."""
    net = quality.fit([b"good text", b"%% ##"], np.array([1.0, 0.0]))
    for text in ["", "a", "abcdefgh", "abcdefghijklm", "\u00e9t\u00e9 " * 9]:
        data, best = text.encode(), [-math.inf] * quality.FILTERS
        for start in range(0, max(1, len(data) - quality.CHUNK + quality.STRIDE), quality.STRIDE):
            chunk = data[start : start + quality.CHUNK].ljust(quality.CHUNK, b"\0")
            inputs = [float(x) for byte in chunk for x in net.bytes[byte]]
            for f in range(quality.FILTERS):
                best[f] = max(best[f], net.bias[f] + sum(x * w for x, w in zip(inputs, net.filters[:, f])))
        logit = net.constant[0] + sum(math.tanh(b) * w for b, w in zip(best, net.output))
        assert quality.score_texts(net, pa.array([text]))[0] == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-5)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, labels).collect() == []
