"""Jobs that write their results and return what was written, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.render import utc_hour_folder
from clickwise.operators.windows import last_window_start
from clickwise.operators.words import word_counts
from clickwise.session import scratch_path
from clickwise.sinks.files import read_text_folder, write_hourly_folders, write_single_text_file
from clickwise.sources.tables import read_clicks, read_text_lines

WINDOW_COUNT_SCHEMA = "url string, window_start_ms bigint, window_end_ms bigint, cnt bigint, hour string"


def window_counts_by_hour(clicks: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Views per URL and tumbling window (every row with time and URL counts), with the
    UTC hour of the window start as ``yyyy-MM-dd--HH``."""
    start = last_window_start(F.col("ts_ms"), size_ms)
    return (
        clicks.where(F.col("ts_ms").isNotNull() & F.col("url").isNotNull())
        .groupBy("url", start.alias("window_start_ms"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            "url", "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "cnt",
            utc_hour_folder(F.col("window_start_ms")).alias("hour"),
        )
    )


def window_counts_hourly_folders(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write per-URL 10 s window counts into one folder per hour (a rerun replaces the
    hours it writes) and return the written rows."""
    out = out_path or scratch_path(spark, "window-counts")
    write_hourly_folders(window_counts_by_hour(read_clicks(spark, tables_dir)), out)
    return spark.read.schema(WINDOW_COUNT_SCHEMA).option("basePath", out).parquet(out).select(
        "url", "window_start_ms", "window_end_ms", "cnt", "hour"
    )


def count_lines(counts: DataFrame) -> DataFrame:
    """Word counts rendered as ``(word,count)``."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")).alias("line"))


def word_count_text_export(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Write the corpus word counts as ``(word,count)`` lines into one file named by
    ``prefix`` and the time in ms, and return the exported lines."""
    target = write_single_text_file(
        count_lines(word_counts(read_text_lines(spark, tables_dir))),
        prefix or scratch_path(spark, "word-counts") + "/counts-",
    )
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line")).distinct()


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every text file under ``folder`` as lines (file_name relative to it, value)."""
    return read_text_folder(spark, folder)
