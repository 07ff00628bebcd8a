"""Shards of documents: balance, slots and movement. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import zlib

from clickwise.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def test_every_row_once_with_gapless_slots(spark):
    rows = [(i, "é" * (i % 90), "x") for i in range(3000)] + [(5, None, None), (5, "é" * 5, "x"), (None, "a", "x"), (None, None, None)]
    got = sharding.place_documents(spark.createDataFrame(rows, SCHEMA), 8).collect()
    sized = lambda d, t: (d or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(sized(d, t) for d, t, _ in rows)
    loads = [sum(r.size for r in got if r.shard == s) for s in range(8)]
    assert max(loads) - min(loads) <= 2 * max(r.size for r in got)
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_one_document_larger_than_a_shard(spark):
    rows = [(i, "a" * (100_000 if i == 3 else 10), None) for i in range(50)]
    got = sharding.place_documents(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert len(got) == 50 and [r.size for r in got if r.doc_id == 3] == [100_001]


def test_empty_table(spark):
    assert sharding.place_documents(spark.createDataFrame([], SCHEMA), 8).collect() == []


def test_most_cells_stay_when_a_shard_is_added():
    sizes = {c: 100 for c in range(0, sharding.CELLS, 16)}
    before, after = sharding.assign_cells(sizes, 8), sharding.assign_cells(sizes, 9)
    assert sum(before[c] != after[c] for c in sizes) < 0.4 * len(sizes)


def test_cells_go_to_the_first_shard_clockwise_with_room():
    """A plain walk around the ring, cell by cell, with a few cells of very different size."""
    sizes = {(c * 977) % sharding.CELLS: 1 + c * c % 301 for c in range(2000)}
    shards, nodes = 5, {}
    for shard in range(shards):
        for k in range(sharding.VIRTUAL_NODES):
            cell = int(hashlib.sha256(f"{shard}/{k}".encode()).hexdigest()[:16], 16) % sharding.CELLS
            nodes.setdefault(cell, []).append(shard)  # nodes may share a cell; the smaller shard comes first
    bound, loads, expected = sum(sizes.values()) * (1 + sharding.SLACK) / shards, [0] * shards, {}
    for cell in sorted(sizes, key=lambda c: (-sizes[c], c)):
        at = cell
        while not (free := [s for s in nodes.get(at, []) if loads[s] + sizes[cell] <= bound]):
            at = (at + 1) % sharding.CELLS
            assert at != cell, "no room anywhere"
        loads[free[0]] += sizes[cell]
        expected[cell] = free[0]
    assert sharding.assign_cells(sizes, shards) == expected
