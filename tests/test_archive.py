"""The click archive: folders by hour, files of limited size, and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickwise.functions.render import render_click
from clickwise.sources.tables import read_clicks
from clickwise.streaming import archive, jobs

LIMIT = 4_000


def test_files_keep_their_limit_across_a_restart(spark, data_root, tmp_path):
    clicks = read_clicks(spark, os.path.join(data_root, "sf0.001")).where("length(url) < 200")
    landing, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "ck"))
    half = clicks.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]

    def run():
        stream = jobs.read_click_stream(spark, landing, files_per_batch=1)
        archive.archive_clicks(stream, out, checkpoint, max_bytes=LIMIT).awaitTermination()

    clicks.where(F.col("seq") < half).coalesce(1).write.parquet(landing)
    run()
    clicks.where(F.col("seq") >= half).coalesce(1).write.mode("append").parquet(landing)
    run()
    line = render_click(F.col("user_name"), F.col("url"), F.col("ts_ms"))
    expected = clicks.select(F.date_format("arrived_at", "yyyy-MM-dd--HH"), line).collect()
    got, sizes = [], []
    for hour in (h for h in os.listdir(out) if not h.startswith("_")):
        for name in (f for f in os.listdir(f"{out}/{hour}") if f.endswith(".txt")):
            content = (tmp_path / "out" / hour / name).read_bytes()
            sizes.append(len(content))
            got += [(hour, text) for text in content.decode().split("\n")[:-1]]
    assert sorted(got) == sorted(map(tuple, expected))
    assert max(sizes) <= LIMIT
    assert archive.read_archive(spark, out).count() == len(expected)


def test_replayed_batch_adds_only_missing_files(spark, data_root, tmp_path):
    clicks, out = read_clicks(spark, os.path.join(data_root, "sf0.001")), str(tmp_path)
    archive._archive_batch(clicks, out, 3, LIMIT)
    lines = sorted(r.line for r in archive.read_archive(spark, out).collect())
    hour = min(h for h in os.listdir(out) if not h.startswith("_"))
    lost = min(f for f in os.listdir(f"{out}/{hour}") if f.endswith(".txt"))
    os.remove(f"{out}/{hour}/{lost}")
    archive._archive_batch(clicks, out, 3, LIMIT)
    assert sorted(r.line for r in archive.read_archive(spark, out).collect()) == lines
    assert len(lines) == clicks.count()


def test_busy_hour_is_cut_in_ranges(spark):
    lines = spark.range(400).selectExpr("id AS seq", "repeat('x', int(id % 7)) AS line", "'h' AS hour")
    whole, split = (sorted(map(tuple, archive.cut_by_bytes(lines, 50, rows).collect())) for rows in (1000, 10))
    assert whole == split


def test_archive_without_clicks(spark, data_root, tmp_path):
    archive._archive_batch(read_clicks(spark, os.path.join(data_root, "sf0.001")).limit(0), str(tmp_path), 0, LIMIT)
    assert archive.read_archive(spark, str(tmp_path)).collect() == []


def test_hours_that_fit_a_file_need_no_running_sum(spark):
    lines = spark.range(400).selectExpr("id AS seq", "'x' AS line", "string(id % 3) AS hour")
    cut = archive.cut_by_bytes(lines, 1000)
    assert "Window" not in cut._jdf.queryExecution().optimizedPlan().toString()
    assert {r.part for r in cut.collect()} == {0}
