"""Nearest vectors against sorting all scores."""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from clickwise.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def _expected(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i is not None and v is not None and None not in v and all(map(math.isfinite, v))}
    out = []
    for q in (i for i in whole if i % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [4, 8192])
def test_equals_sorting_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 2 * block)
    monkeypatch.setattr(top_k, "QUERY_TILE", 3 if block == 4 else 1024)
    pick = random.Random(5)
    vector = lambda: [pick.randrange(-64, 64) / 64 for _ in range(4)]
    rows = [(i, vector(), "x") for i in range(60)] + [(i, [0.5, 0.5, 0.5, 0.5], "x") for i in range(100, 120)]
    rows += [(201, None, None), (204, [1.0, None, 0.0, 0.0], None), (207, [math.nan, 0.0, 0.0, 0.0], None), (210, [math.inf, 0.0, 0.0, 0.0], None)]
    rows += [(300, [1.0, 2.0], None), (301, [1.0, -2.0], None), (None, vector(), None), rows[3], (333, [], None)]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows, SCHEMA))
    got = top_k.nearest(vectors, F.col("vec_id") % 3 == 0, 5).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 5)


def test_large_components(spark):
    pick = random.Random(8)
    rows = [(i, [pick.randrange(-64, 64) / 64 for _ in range(2)], "x") for i in range(60)]
    rows += [(61, [3e7, 3e7], "x"), (62, [-1e12, 2.0], "x"), (64, [1e30, 0.0], "x")]
    got = top_k.nearest(top_k.integer_vectors(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 3 == 0, 5).collect()
    cut = lambda n: max(-top_k.LIMIT, min(top_k.LIMIT, n))
    whole = lambda v: [min(2**63 - 1, math.floor(256 * x)) for x in struct.unpack("2f", struct.pack("2f", *v))]
    vectors = {i: whole(v) for i, v, _ in rows}
    for q in range(0, 60, 3):
        scores = sorted((-cut(sum(a * b for a, b in zip(vectors[q], v))), i) for i, v in vectors.items() if i != q)[:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [(i, -s) for s, i in scores]


def test_empty_table(spark):
    vectors = top_k.integer_vectors(spark.createDataFrame([], SCHEMA))
    assert top_k.nearest(vectors, F.col("vec_id") % 3 == 0, 5).collect() == []
