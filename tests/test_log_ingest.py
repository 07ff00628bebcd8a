"""The continuous ingest of log lines equals the batch jobs, also across a stop and a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickwise.plans.logs import click_log_ingest, click_log_rejects
from clickwise.sources.tables import read_log_lines
from clickwise.streaming import log_ingest
from tests.compare import normalized


def test_two_tables_across_a_restart(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    landing, folder, checkpoint = (str(tmp_path / n) for n in ("in", "out", "ck"))
    lines = read_log_lines(spark, tables)
    files = F.pmod(F.xxhash64("file_name"), F.lit(3))

    def run():
        log_ingest.ingest_stream(log_ingest.read_log_stream(spark, f"{landing}/*", 1), folder, checkpoint).awaitTermination()

    for part in range(3):
        lines.where(files == part).coalesce(1).write.parquet(f"{landing}/{part}")
        if part:
            run()
    log_ingest.ingest_batch(lines, 1, folder)
    clicks, rejects = log_ingest.read_clicks_table(spark, folder), log_ingest.read_rejects_table(spark, folder)
    assert normalized(clicks.drop("event_time").collect()) == normalized(click_log_ingest(spark, tables).collect())
    assert normalized(rejects.collect()) == normalized(click_log_rejects(spark, tables).collect())
    assert clicks.count() + rejects.count() == lines.count()
    assert clicks.where((F.unix_millis("event_time") != F.col("ts_ms"))).count() == 0
