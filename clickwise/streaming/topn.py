"""Streaming top-N URLs per sliding window, emitted once per window when it closes.

Each micro-batch of clicks (taken in seq order) is processed with the same per-row
rule as the batch job: a click counts in a window only if the window's end is above
the high mark ``M`` (largest event time of all earlier clicks). The high mark carried
over from earlier batches is combined with the in-batch running scan, so results do
not depend on how the stream is cut into batches.

State lives in versioned folders, one per batch id: the carried high mark and the
counts of windows still open. A window whose end is at or below the new high mark can
gain no more clicks; its ranking is appended to the output (folder per batch id) and
its counts leave the state. Replaying a batch rewrites the same versions, so a restart
neither repeats nor loses a window. ``flush_open_windows`` emits what remains at the
end of bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.ranking import top_n
from clickwise.operators.scan import prior_max
from clickwise.operators.windows import windowed_counts
from clickwise.sinks.keyed_table import finished_versions

COUNTS_SCHEMA = "url string, window_start_ms bigint, window_end_ms bigint, cnt bigint"
MARK_SCHEMA = "mark bigint"
RANKED_SCHEMA = "window_start_ms bigint, window_end_ms bigint, rank int, url string, cnt bigint"


def _state(spark: SparkSession, state_path: str, before: int | None) -> tuple[DataFrame, int | None]:
    done = finished_versions(spark, state_path)
    # A replayed batch reads the last version written before it, not its own.
    usable = [x for x in done if before is None or x < before]
    v = usable[-1] if usable else None
    if v is None:
        return spark.createDataFrame([], COUNTS_SCHEMA), None
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{state_path}/v={v}/counts")
    mark = spark.read.schema(MARK_SCHEMA).parquet(f"{state_path}/v={v}/mark").first()
    return counts, (mark[0] if mark else None)


def _rank(counts: DataFrame, n: int) -> DataFrame:
    ranked = top_n(counts, ["window_start_ms"], [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("window_start_ms", "window_end_ms", "rank", "url", "cnt")


def process_batch(
    batch: DataFrame, batch_id: int, state_path: str, out_path: str, size_ms: int, slide_ms: int, n: int
) -> None:
    """Fold one micro-batch of clicks into the open-window state and emit closed windows."""
    spark = batch.sparkSession
    open_counts, mark = _state(spark, state_path, batch_id)
    timed = batch.where(F.col("ts_ms").isNotNull()).select("seq", "url", "ts_ms").persist()
    marked = prior_max(timed).withColumn(
        "prior_max", F.greatest(F.col("prior_max"), F.lit(mark).cast("long"))
    )
    fresh = windowed_counts(marked.where(F.col("url").isNotNull()), ["url"], size_ms, slide_ms)
    merged = (
        open_counts.unionByName(fresh.select(*open_counts.columns))
        .groupBy("url", "window_start_ms", "window_end_ms")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )
    batch_max = timed.agg(F.max("ts_ms")).first()[0]
    new_mark = max(x for x in (mark, batch_max) if x is not None) if (mark is not None or batch_max is not None) else None
    if new_mark is None:
        closed, still_open = merged.limit(0), merged
    else:
        closed = merged.where(F.col("window_end_ms") <= new_mark)
        still_open = merged.where(F.col("window_end_ms") > new_mark)
    _rank(closed, n).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    still_open.write.mode("overwrite").parquet(f"{state_path}/v={batch_id}/counts")
    spark.createDataFrame([(new_mark,)], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{state_path}/v={batch_id}/mark"
    )
    timed.unpersist()
    # The version counts as finished once its marker exists.
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{state_path}/v={batch_id}/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()


def url_top_n_stream(
    clicks: DataFrame,
    state_path: str,
    out_path: str,
    checkpoint: str,
    size_ms: int = 10_000,
    slide_ms: int = 5_000,
    n: int = 2,
    available_now: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Start the streaming top-N job over a stream of clicks."""
    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: process_batch(b, i, state_path, out_path, size_ms, slide_ms, n)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def flush_open_windows(spark: SparkSession, state_path: str, out_path: str, n: int = 2) -> None:
    """At the end of bounded input, emit the rankings of all windows still open."""
    counts, _ = _state(spark, state_path, None)
    _rank(counts, n).write.mode("overwrite").parquet(f"{out_path}/batch=final")


def read_emitted(spark: SparkSession, out_path: str) -> DataFrame:
    """All rankings emitted so far."""
    return spark.read.schema(RANKED_SCHEMA).parquet(f"{out_path}/*")
