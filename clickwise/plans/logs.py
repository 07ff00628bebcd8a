"""Jobs over raw click log lines: parsing, reject summaries and hourly top URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.click_log import accepted_clicks, parse_click_lines, rejected_lines
from clickwise.operators.ranking import top_n
from clickwise.sources.tables import read_log_lines

HOUR = 3_600_000


def click_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks from every valid log line (one per line, files sent twice included)."""
    return accepted_clicks(parse_click_lines(read_log_lines(spark, tables_dir)))


def click_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed log lines, unchanged, with file, line number and reason."""
    return rejected_lines(parse_click_lines(read_log_lines(spark, tables_dir)))


def log_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines accepted and rejected by the parser."""
    parsed = parse_click_lines(read_log_lines(spark, tables_dir))
    ok = F.col("reject_reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
    )


def log_url_top_n_hourly(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n (3) most viewed URLs per UTC hour of event time, from raw log lines. Lines of
    the one hour whose start lies below the smallest BIGINT are left out."""
    clicks = accepted_clicks(parse_click_lines(read_log_lines(spark, tables_dir)))
    hour = F.try_subtract(F.col("ts_ms"), F.pmod(F.col("ts_ms"), F.lit(HOUR)))
    hourly = clicks.withColumn("hour_start_ms", hour).where(F.col("hour_start_ms").isNotNull())
    counts = hourly.groupBy("hour_start_ms", "url").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(counts, ["hour_start_ms"], [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("hour_start_ms", "rank", "url", "cnt")
