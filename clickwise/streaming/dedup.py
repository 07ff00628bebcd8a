"""Dropping redelivered clicks from a stream, with state bounded in time.

A click is dropped when an earlier delivery of the same event_id (lower seq) arrived
at most ``horizon`` before it; a copy arriving later than that is kept again. Arrival
times never fall as seq rises, so the nearest earlier delivery is the one to compare.

Each micro-batch compares its rows with the previous row of the same id inside the
batch and, for the first row of an id, with the id's last arrival kept in state. The
state holds only ids that arrived within the horizon of the newest arrival, so it is
bounded by the arrival rate, not by the stream's length. State and kept rows are
written per batch id, so a replayed batch rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.sinks.keyed_table import finished_versions
from clickwise.sources.tables import CLICK_SCHEMA

STATE_SCHEMA = "event_id bigint, last_arrived_at timestamp"


def process_batch(batch: DataFrame, batch_id: int, state_path: str, out_path: str, horizon: str) -> None:
    spark = batch.sparkSession
    usable = [v for v in finished_versions(spark, state_path) if v < batch_id]
    if usable:
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/v={usable[-1]}")
    else:
        state = spark.createDataFrame([], STATE_SCHEMA)
    prev_in_batch = F.lag("arrived_at").over(Window.partitionBy("event_id").orderBy("seq"))
    rows = batch.withColumn("_prev", prev_in_batch).join(state, "event_id", "left")
    previous = F.coalesce(F.col("_prev"), F.col("last_arrived_at"))
    limit = F.col("arrived_at") - F.expr(f"INTERVAL {horizon}")
    kept = rows.where(previous.isNull() | (previous < limit)).select(*[f.name for f in CLICK_SCHEMA.fields])
    kept.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
    newest = batch.agg(F.max("arrived_at")).first()[0]
    arrivals = batch.select("event_id", F.col("arrived_at").alias("last_arrived_at")).unionByName(state)
    if newest is not None:
        # before grouping, so that only the ids of the last stretch of time are shuffled
        arrivals = arrivals.where(F.col("last_arrived_at") >= F.lit(newest) - F.expr(f"INTERVAL {horizon}"))
    latest = arrivals.groupBy("event_id").agg(F.max("last_arrived_at").alias("last_arrived_at"))
    latest.write.mode("overwrite").parquet(f"{state_path}/v={batch_id}")
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{state_path}/v={batch_id}/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done, True).close()


def dedup_stream(
    clicks: DataFrame, state_path: str, out_path: str, checkpoint: str, horizon: str = "10 minutes",
    available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Start the deduplicating stream; kept clicks are appended under ``out_path``."""
    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: process_batch(b, i, state_path, out_path, horizon)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_kept(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(CLICK_SCHEMA).parquet(f"{out_path}/*")
