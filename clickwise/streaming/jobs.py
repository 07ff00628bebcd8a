"""Structured Streaming jobs. Each takes its input and output locations and a
checkpoint folder, so a stopped job restarts where it left off: file sinks and
``foreachBatch`` upserts keyed by batch id make every micro-batch land exactly once.

``available_now=True`` runs over the input present at start and stops by itself;
otherwise the query keeps running with the given trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.tokens import space_tokens
from clickwise.sinks.keyed_table import upsert_batch
from clickwise.sources.tables import CLICK_SCHEMA

LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _limit(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def read_click_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Clicks arriving as parquet files in ``path``: all new ones per micro-batch, or so many at most."""
    return spark.readStream.schema(CLICK_SCHEMA).options(**_limit(files_per_batch)).parquet(path)


def read_text_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, strip_cr: bool = True
) -> DataFrame:
    """Lines of text files landing under ``landing`` (any depth), oldest file first:
    ``file_name`` relative to the folder and ``value`` without its ``\n``. With
    ``strip_cr`` a ``\r`` right before the ``\n`` counts as part of the line ending;
    without it the ``\r`` stays in the line, as word counts of raw lines expect.

    Spark looks up the files of a micro-batch in a task each, which takes longer than to read small ones. The session is
    therefore set to deal them over a few tasks per core, unless it has a setting of its own."""
    if spark.conf.get(LISTING_TASKS_CONF, None) is None:
        spark.conf.set(LISTING_TASKS_CONF, 4 * spark.sparkContext.defaultParallelism)
    raw = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .options(**_limit(files_per_batch))
        .text(landing)
    )
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(landing)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toString().rstrip("/") + "/"
    value = F.regexp_replace("value", "\r\\z", "") if strip_cr else F.col("value")
    return raw.select(
        F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})").alias("file_name"),
        value.alias("value"),
    )


def append_lines(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Append streamed lines (file_name, value) to a parquet table, exactly once."""
    writer = (
        lines.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, available_now, interval)


def running_counts_to_table(
    counts: DataFrame,
    key: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep a keyed count table current: the streaming aggregate emits the changed
    keys of each micro-batch (update mode) and they are upserted as version
    ``batch_id`` of the table, so a replayed batch rewrites the same version."""
    schema = f"{key} {dict(counts.dtypes)[key]}, cnt bigint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.select(key, F.col("cnt").cast("long").alias("cnt")), table_path, batch_id, [key], schema)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _start(writer, available_now, interval)


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running count per token of streamed lines."""
    return lines.select(F.explode(space_tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def user_counts_stream(clicks: DataFrame) -> DataFrame:
    """Running click count per user of streamed clicks (null users left out)."""
    return clicks.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
