"""Streaming views per URL and window, corrected in place while late clicks arrive.

Each micro-batch labels its clicks by the batch rule (see ``operators/lateness.py``),
starting from the largest event time of all earlier batches, so the result does not
depend on how the stream is cut. On-time and late clicks are added to a keyed table;
clicks past the allowed lateness go unchanged to a quarantine folder. Counts, quarantined
clicks and the carried time are written per batch id, so a replayed batch rewrites what
it wrote before and counts no click twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.lateness import TOO_LATE, lateness_labels
from clickwise.sinks.keyed_table import add_counts_batch, finished_versions, read_keyed_table
from clickwise.sources.tables import CLICK_COLUMNS, CLICK_SCHEMA

KEYS = ["url", "window_start_ms", "window_end_ms"]
COUNTS_SCHEMA = "url string, window_start_ms bigint, window_end_ms bigint, cnt bigint"
MARK_SCHEMA = "mark bigint"


def process_batch(
    batch: DataFrame, batch_id: int, folder: str, size_ms: int, delay_ms: int, lateness_ms: int
) -> None:
    """Fold one micro-batch into the count table and the quarantine under ``folder``."""
    spark = batch.sparkSession
    earlier = [v for v in finished_versions(spark, f"{folder}/marks") if v < batch_id]
    mark = spark.read.schema(MARK_SCHEMA).parquet(f"{folder}/marks/v={earlier[-1]}").first()[0] if earlier else None
    labelled = lateness_labels(batch, size_ms, delay_ms, lateness_ms, mark, watermark=False)
    too_late = F.col("status") == TOO_LATE
    labelled.where(too_late).select(*CLICK_COLUMNS).write.mode("overwrite").parquet(
        f"{folder}/quarantine/batch={batch_id}"
    )
    counted = labelled.where(~too_late & F.col("url").isNotNull())
    add_counts_batch(counted.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("cnt")), f"{folder}/counts", batch_id, KEYS)
    new_mark = batch.agg(F.greatest(F.max("ts_ms"), F.lit(mark).cast("long")).alias("mark"))
    new_mark.write.mode("overwrite").parquet(f"{folder}/marks/v={batch_id}")


def late_url_counts_stream(
    clicks: DataFrame,
    folder: str,
    checkpoint: str,
    size_ms: int = 10_000,
    delay_ms: int = 2_000,
    lateness_ms: int = 60_000,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the job over a stream of clicks; its tables lie under ``folder``."""
    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: process_batch(b, i, folder, size_ms, delay_ms, lateness_ms)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL and window as of the last finished batch."""
    return read_keyed_table(spark, f"{folder}/counts", COUNTS_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """All clicks that came too late, unchanged."""
    return spark.read.schema(CLICK_SCHEMA).parquet(f"{folder}/quarantine/*")
