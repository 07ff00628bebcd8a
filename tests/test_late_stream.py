"""The stream of corrected window counts equals the batch job, also across a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators.lateness import lateness_labels
from clickwise.plans.lateness import late_side_output, late_url_counts
from clickwise.sources.tables import read_clicks
from clickwise.streaming.jobs import read_click_stream
from clickwise.streaming.late_counts import late_url_counts_stream, process_batch, read_counts, read_quarantine
from tests.compare import normalized


def test_counts_and_quarantine_across_a_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    clicks = read_clicks(spark, tables)
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    cuts = [int(c) for c in clicks.approxQuantile("seq", [0.3, 0.6], 0.01)]
    parts = [clicks.where(F.col("seq") < cuts[0]),
             clicks.where((F.col("seq") >= cuts[0]) & (F.col("seq") < cuts[1])),
             clicks.where(F.col("seq") >= cuts[1])]

    def run():
        stream = read_click_stream(spark, f"{landing}/*", files_per_batch=1)
        late_url_counts_stream(stream, out, checkpoint).awaitTermination()

    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{landing}/{i}")
        if i > 0:
            run()
    # A batch replayed after a failure changes nothing.
    process_batch(parts[2], 2, out, 10_000, 2_000, 60_000)

    expected = late_url_counts(spark, tables).groupBy("url", "window_start_ms", "window_end_ms").agg(F.max("cnt"))
    assert normalized(read_counts(spark, out).collect()) == normalized(expected.collect())
    assert normalized(read_quarantine(spark, out).collect()) == normalized(late_side_output(spark, tables).collect())


def test_labels_of_one_batch_spread_over_tasks(spark):
    clicks = spark.range(1_200_000).selectExpr("id AS seq", "id AS ts_ms")
    tasks = lateness_labels(clicks, 10_000, 2_000, 60_000).groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 1


@pytest.mark.parametrize("mark", [None, 40_000])
@pytest.mark.parametrize("lateness_ms", [0, 25_000, 60_000])
def test_statuses_need_no_order(spark, mark, lateness_ms):
    """Times that rise with seq, with every seventh row late by up to two minutes, and some without a time."""
    time = "CASE WHEN id % 50 = 3 THEN NULL WHEN id % 7 = 0 THEN id * 100 - id * 7919 % 120000 ELSE id * 100 - id * 31 % 900 END"
    clicks = spark.range(5000).selectExpr("id AS seq", f"{time} AS ts_ms")
    expected = lateness_labels(clicks, 10_000, 2_000, lateness_ms, mark).drop("wm_before")
    got = lateness_labels(clicks, 10_000, 2_000, lateness_ms, mark, watermark=False).select(*expected.columns)
    assert normalized(got.collect()) == normalized(expected.collect())
    assert expected.select("status").distinct().count() == (3 if lateness_ms else 2)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1  # over the few windows, not the rows
