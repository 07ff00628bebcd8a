"""Similarity groups against a comparison of all pairs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from clickwise.llm import ngram_join

SCHEMA = "doc_id long, text string, set_key string"


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = [(d, _shingles(t)) for d, t, *_ in rows if d is not None]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min(sets[k][0] for k in range(len(sets)) if group[k] == g) for g in group}
    return sorted((d, len(s), least[g] if s else d) for (d, s), g in zip(sets, group))


def _rows(seed: int):
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß", "日本"]
    passage = pick.choices(vocabulary, k=40)
    texts = []
    for _ in range(40):
        base = pick.choices(vocabulary, k=pick.choice([1, 3, 5, 8, 9, 12, 30, 80, 200]))
        if pick.random() < 0.4:
            base += passage
        for _ in range(pick.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, len(base) // 40])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(pick.choice([" ", "\n", " \t "]).join(copy).title() if pick.random() < 0.3 else " ".join(copy))
    texts += [None, "", "  \n", "one", "One", "a b c d e", "a b c d", "A B c d", "x " * 3000]
    pick.shuffle(texts)
    rows = [(i * 3, t, "other") for i, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[0], None), (9, "a different text under a repeated id today", None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 3 if seed == 2 else 1000)
    rows = _rows(seed)
    got = ngram_join.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert ngram_join.similar_groups(docs).collect() == []
    assert ngram_join.one_of_each_group(docs).collect() == []


def test_one_of_each_group_stays(spark):
    same = "one two three four five six seven"
    rows = [(4, same, "a"), (2, same.upper(), "b"), (2, same.upper(), "b"), (7, "quite another text", "c"), (8, None, "d"), (None, same, "e")]
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "set_key"]
    assert sorted(r.set_key for r in kept.collect()) == ["b", "c", "d", "e"]


@pytest.mark.parametrize("length", [1, 1.01, 2, 50])
def test_longer_lists_raise_the_boundary(length):
    assert ngram_join.light_boundary(length) <= ngram_join.light_boundary(length * 2)
