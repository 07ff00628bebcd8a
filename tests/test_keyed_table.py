"""The keyed table: what a batch touches, replays, and what is removed."""

from __future__ import annotations

import glob

from clickwise.sinks import keyed_table as K
from clickwise.streaming import jobs

SCHEMA = "word string, cnt long"


def _rows(spark, path):
    return sorted(map(tuple, K.read_keyed_table(spark, path, SCHEMA).collect()))


def _files(path):
    return set(glob.glob(f"{path}/rows/*/*/*.parquet"))


def test_small_batch_rewrites_only_its_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    assert _rows(spark, path) == []
    K.add_counts_batch(spark.range(200).selectExpr("concat('w', id % 100) AS word", "1 AS cnt"), path, 0, "word")
    before = _files(path)
    one = spark.createDataFrame([("w7", 5), ("w7", 1)], SCHEMA)
    K.add_counts_batch(one, path, 1, "word")
    assert before < _files(path) and len(_files(path) - before) == 1
    K.add_counts_batch(one, path, 1, "word")  # replayed
    expected = {f"w{i}": 2 for i in range(100)} | {"w7": 8}
    assert _rows(spark, path) == sorted(expected.items())
    K.upsert_batch(spark.createDataFrame([("w7", 1), ("new", 3)], SCHEMA), path, 2, ["word"], SCHEMA)
    assert _rows(spark, path) == sorted((expected | {"w7": 1, "new": 3}).items())


def test_outdated_rows_of_this_run_are_removed(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch in range(6):
        if batch == 3:
            K._own_folders.clear()  # as after a restart
        K.add_counts_batch(spark.createDataFrame([("a", 1)], SCHEMA), path, batch, "word")
    assert _rows(spark, path) == [("a", 6)]
    held = sorted(int(f.split("batch=")[1].split("/")[0]) for f in _files(path))
    assert held == [1, 2, 4, 5]


def test_batch_without_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    K.add_counts_batch(spark.createDataFrame([], SCHEMA), path, 0, "word")
    assert _rows(spark, path) == []


def test_stateful_stream_writes_one_file_per_bucket(spark, tmp_path):
    landing, path = str(tmp_path / "in"), str(tmp_path / "table")
    spark.range(2000).selectExpr("concat('w', id) AS value").write.text(landing)
    counts = jobs.word_counts_stream(spark.readStream.text(landing))
    jobs.running_counts_to_table(counts, "word", path, str(tmp_path / "ck")).awaitTermination()
    assert len(_rows(spark, path)) == 2000
    assert len(_files(path)) == K.BUCKETS
