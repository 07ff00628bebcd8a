"""Event-time declaration, disorder audits, lateness labels, late corrections and timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import lateness as L
from clickwise.sources.tables import CLICK_COLUMNS, read_clicks

WINDOW_MS = 10_000
DELAY_MS = 2_000
LATENESS_MS = 60_000


def event_time_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and the watermark after each click, for input assumed in order (delay 0)."""
    marked = L.with_watermark_after(read_clicks(spark, tables_dir).select("seq", "ts_ms"), 0)
    return marked.select("seq", "event_time", "watermark_ms")


def event_time_bounded_delay(spark: SparkSession, tables_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Event time and the watermark after each click, tolerating ``delay_ms`` of disorder."""
    marked = L.with_watermark_after(read_clicks(spark, tables_dir).select("seq", "ts_ms"), delay_ms)
    return marked.select("seq", "event_time", "watermark_ms")


def event_lag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click's event time beside the watermark it met, and how far behind it was."""
    marked = L.with_wm_before(read_clicks(spark, tables_dir).select("seq", "ts_ms"), 0)
    behind = F.when(
        F.col("wm_before").isNotNull(),
        F.greatest(F.col("wm_before") + F.lit(1) - F.col("ts_ms"), F.lit(0).cast("long")),
    )
    return marked.select("seq", "ts_ms", "wm_before", behind.alias("behind_ms"))


def click_lateness_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """on_time, late or too_late per click: 10 s windows, 2 s delay, 60 s allowed lateness."""
    labelled = L.lateness_labels(
        read_clicks(spark, tables_dir).select("seq", "ts_ms"), WINDOW_MS, DELAY_MS, LATENESS_MS
    )
    return labelled.select("seq", "window_start_ms", "wm_before", "status")


def late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks past their window's allowed lateness, all columns unchanged."""
    labelled = L.lateness_labels(read_clicks(spark, tables_dir), WINDOW_MS, DELAY_MS, LATENESS_MS)
    return labelled.where(F.col("status") == L.TOO_LATE).select(*CLICK_COLUMNS)


def late_url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL and window: a first result, then a corrected total per late click."""
    labelled = L.lateness_labels(
        read_clicks(spark, tables_dir).select("seq", "url", "ts_ms"), WINDOW_MS, DELAY_MS, LATENESS_MS
    )
    return L.late_counts(labelled, "url").select("url", "window_start_ms", "window_end_ms", "cnt", "kind")


def window_close_audit(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Clicks per user per 10 s window under a 5 s delay, with the closing watermark."""
    return L.window_close_audit(read_clicks(spark, tables_dir), WINDOW_MS, delay_ms)


def event_time_timer(spark: SparkSession, tables_dir: str, delay_ms: int = WINDOW_MS) -> DataFrame:
    """Arrival rows per click and deduplicated per-user timers 10 s of event time later."""
    return L.event_timers(read_clicks(spark, tables_dir), delay_ms)
