"""Continuous ingest of raw click log lines into two tables, accepted clicks and rejected lines.

Each micro-batch parses its lines once and publishes both tables' rows in one step, so after a stop
neither table has lines that the other one lacks, and a replayed batch changes neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.click_log import parse_click_lines
from clickwise.sinks.batches import publish_batch
from clickwise.sources.tables import LOG_LINE_SCHEMA
from clickwise.streaming.keyed_state import END_OF_TIME_MS

CLICKS = "file_name string, line_no int, user_name string, url string, ts_ms long, event_time timestamp"
REJECTS = "file_name string, line_no int, value string, reason string"


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Log lines arriving as parquet files in ``path``."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(LOG_LINE_SCHEMA).options(**options).parquet(path)


def ingest_batch(lines: DataFrame, batch_id: int, folder: str) -> None:
    """Publish one micro-batch of log lines. Times outside the years 1 to 9999 have no ``event_time``."""
    parsed = parse_click_lines(lines).withColumnRenamed("reject_reason", "reason")
    rejected = F.col("reason").isNotNull()
    parsed = parsed.withColumns(
        {
            "event_time": F.when(F.col("ts_ms").between(-62_135_596_800_000, END_OF_TIME_MS), F.timestamp_millis("ts_ms")),
            "value": F.when(rejected, F.col("value")),
            "rejected": rejected,
        }
    )
    publish_batch(parsed, folder, batch_id, partition_by=["rejected"])


def ingest_stream(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep both tables in ``folder`` up to date with arriving log lines."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda b, i: ingest_batch(b, i, folder))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _read(spark: SparkSession, folder: str, schema: str, rejected: bool) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch long, rejected boolean").parquet(f"{folder}/rows")
    return rows.where(F.col("rejected") == rejected).drop("batch", "rejected")


def read_clicks_table(spark: SparkSession, folder: str) -> DataFrame:
    """All accepted clicks so far."""
    return _read(spark, folder, CLICKS, False)


def read_rejects_table(spark: SparkSession, folder: str) -> DataFrame:
    """All rejected lines so far, unchanged, with the reason."""
    return _read(spark, folder, REJECTS, True)
