"""Spelling variants against comparing all words. All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickwise.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        out[word] = (n, len(near), forms.get(word), counts[best] if word in forms else None)
    for word, row in out.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (*row, root)
    return out


def _words():
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.randrange(5, 10))) for _ in range(500)}
    words |= {"aaaaaaaa", "aaaaaaa", "aaaaaab", "x" * 300, "x" * 301, "x" * 299 + "y", "語彙語彙語彙語", "語彙語彙語彙", "q", "r", ""}
    return {w: pick.choice([2, 3, 20, 21, 200, 2000, 20000]) for w in words}


@pytest.mark.parametrize(("tile", "heading"), [(4, 10), (128, 4096)])
def test_equals_comparing_all_words(spark, monkeypatch, tile, heading):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "HEADING", heading)
    counts = _words()
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = spelling.spelling_variants(words).collect()
    assert len(got) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == _expected(counts)


def test_words_of_texts(spark):
    texts = ["Élan ÉTOFFÉES éToffées étoffées", "straßen-straßen2straßen", None, "", "ähnlich×e ähnlich×e", "SHORTER shorter Shorter longest", "a" * 9000 + " " + "A" * 9000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    plain = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = {w: n for w, n in plain.items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == expected


def test_empty_table(spark):
    assert spelling.document_spellings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
