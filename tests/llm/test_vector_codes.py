"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from clickwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows, parts, entries, rounds):
    """Codebooks and (vec_id, code, error) of vectors of equal length, one loop per step."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v is not None and None not in v and all(map(math.isfinite, v))]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    ids = {}
    for i, v in kept:
        if i is not None:
            ids[i] = min(v, ids.get(i, v))
    books = [[cut(ids[i], p) for i in sorted(ids)[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in kept:
                groups.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
    out = []
    for i, v in kept:
        found = [near(cut(v, p), books[p]) for p in range(parts)]
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(e for e, _ in found)))
    return books, out


def _order(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("nodes", [2, 512])
@pytest.mark.parametrize("large", [0.0, 3e7, 2.0**100])
def test_equals_plain_version(spark, monkeypatch, nodes, large):
    monkeypatch.setattr(vector_codes, "NODES", nodes)
    pick = random.Random(3)
    # few different values, so that parts share prefixes and distances tie
    rows = [(i, [pick.randrange(-3, 4) / 512 for _ in range(8)], i % 3, "x") for i in range(90)]
    rows += [(200 + i, [0.25] * 8, None, "x") for i in range(40)] + [rows[5], (None, [0.1] * 8, 1, None)]
    rows += [(300, None, 1, None), (301, [None] * 8, 1, None), (302, [math.nan] * 8, 1, None), (303, [-math.inf] * 8, 1, None)]
    if large:
        rows += [(-1, [large] * 8, 1, "x"), (400, [large, -large] * 4, 1, "x")]
    vectors = vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA).drop("code"))
    books = vector_codes.fit_codebooks(vectors, entries=6)
    expected_books, expected = _plain(rows, 4, 6, 4)
    assert [b.tolist() for b in books] == expected_books
    got = vector_codes.encode_vectors(vectors, books).select("vec_id", "code", "error").collect()
    expected = [(i, c, e if e < 2**63 else None) for i, c, e in expected]
    assert sorted(map(tuple, got), key=_order) == sorted(expected, key=_order)


def test_error_is_distance_to_decoded(spark):
    pick = np.random.default_rng(1)
    rows = [(i, pick.normal(size=12).tolist(), 0, "") for i in range(50)]
    vectors = vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA)).drop("code")
    books = vector_codes.fit_codebooks(vectors, entries=7)
    got = vectors.join(vector_codes.encode_vectors(vectors, books), "vec_id").collect()
    decoded = vector_codes.decode_vectors([r.code for r in got], books)
    assert [sum((int(a) - b) ** 2 for a, b in zip(r.vector, d)) for r, d in zip(got, decoded)] == [r.error for r in got]


def test_uneven_lengths_count_as_followed_by_zeros(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 0, ""), (2, [], 0, ""), (3, [1.0], None, "")]
    vectors = vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA).drop("code"))
    assert {r.vec_id: r.vector for r in vectors.collect()}[3] == [1024.0] + [0.0] * 7
    assert [r.error for r in vector_codes.encode_vectors(vectors, vector_codes.fit_codebooks(vectors)).collect()] == [0, 0, 0]


def test_query_on_odd_and_empty_tables(spark, tmp_path):
    rows = [(1, [0.5] * 4, None, "a"), (2, [0.25] * 4, None, "b"), (2, [0.25] * 4, 3, "b"), (4, None, 3, None)]
    for name, given in (("some", rows), ("none", []), ("null", rows[-1:])):
        spark.createDataFrame(given, SCHEMA).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        got = vector_codes.compressed_vectors(spark, str(tmp_path / name)).collect()
        assert sorted((r.vec_id, r.error, r.label_error) for r in got) == ([(1, 0, 0), (2, 0, 0), (2, 0, 0)] if name == "some" else [])
