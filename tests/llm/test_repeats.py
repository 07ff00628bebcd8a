"""Repeated passages against a search of all earlier strings. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from clickwise.llm import repeats

SCHEMA = "doc_id long, text string, spans string"


def _expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted({(d, t) for d, t, *_ in rows if d is not None}, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("crowded", [3, 5000])
def test_equals_search_of_all_strings(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "STRETCHES_AT_ONCE", 50)
    pick = random.Random(crowded)
    words = ["".join(pick.choices("abcdeé", k=5)) for _ in range(300)]
    noise = lambda n: " ".join(pick.choices(words, k=n))
    passages = [noise(n) for n in (14, 17, 20, 40, 200)]
    rows = [(3 * i, "".join(pick.choice([noise(12), pick.choice(passages), "z" * pick.randrange(150)]) for _ in range(pick.randrange(6)))) for i in range(80)]
    rows += [(500, rows[7][1]), (501, None), (502, ""), (503, "ab" * 400), (504, "x" * 100), (505, "x" * 99), (506, "x" * 101), (500, rows[7][1]), (None, "x" * 300)]
    got = repeats.remove_repeats(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    want = _expected(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
