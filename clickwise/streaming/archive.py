"""A readable archive of the click stream: text files of limited size in hourly folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.render import render_click, utc_hour_folder
from clickwise.operators.scan import DEFAULT_MAX_GROUP_ROWS, running_many, seq_ranges

GIB = 1 << 30


def cut_by_bytes(lines: DataFrame, max_bytes: int, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Add ``part``: which file of its ``hour`` a ``line`` belongs to, so that no file exceeds ``max_bytes``.

    Lines are dealt out in seq order by the running sum of their bytes, newline included. A file's first line may
    begin before the cut, so cuts leave room for the longest line; only with lines over half the limit can
    a file grow larger. A busy hour is summed up in seq ranges, not in one task. If every hour fits
    one file, no running sum is needed."""
    size = F.octet_length("line") + F.lit(1).cast("long")
    hours = lines.groupBy("hour").agg(F.max(size).alias("longest"), F.sum(size).alias("total"))
    longest, fullest = hours.agg(F.max("longest"), F.max("total")).first()
    step = max(max_bytes - (longest or 0), max_bytes // 2, 1)
    if (fullest or 0) <= step:
        return lines.withColumn("part", F.lit(0).cast("long"))
    ends = running_many(
        seq_ranges(lines), [(size, "sum", "end")], order_cols=["seq"], keys=["hour"], max_group_rows=max_group_rows
    )
    return ends.withColumn("part", F.floor((F.col("end") - 1) / step).cast("long")).drop("end")


def _archive_batch(clicks: DataFrame, out_path: str, batch_id: int, max_bytes: int) -> None:
    """Write a micro-batch aside, then move its files into their folders.

    A file's name follows from the batch, and its lines from their seq order. A batch that is replayed after a
    failure therefore finds the files it had moved already, leaves them, and adds the missing ones."""
    spark = clicks.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(out_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = f"{out_path}/_writing/{batch_id}-{uuid.uuid4().hex[:12]}"
    lines = clicks.select(
        "seq", render_click(F.col("user_name"), F.col("url"), F.col("ts_ms")).alias("line"),
        utc_hour_folder(F.unix_millis("arrived_at")).alias("hour"),
    )
    cut = cut_by_bytes(lines, max_bytes).repartition("hour", "part").sortWithinPartitions("hour", "part", "seq")
    cut.select("line", "hour", "part").write.partitionBy("hour", "part").option("lineSep", "\n").text(aside)
    for hour in files.globStatus(path(f"{aside}/hour=*")):
        folder = path(f"{out_path}/{hour.getPath().getName().removeprefix('hour=')}")
        files.mkdirs(folder)
        for file in files.globStatus(path(f"{hour.getPath()}/part=*/part-*")):
            part = file.getPath().getParent().getName().removeprefix("part=")
            target = path(folder, f"clicks-{batch_id:08d}-{int(part):05d}.txt")
            if not files.exists(target) and not files.rename(file.getPath(), target):
                raise OSError(f"could not move {file.getPath()} to {target}")
    files.delete(path(aside), True)


def archive_clicks(
    clicks: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
    roll_interval: str = "15 minutes", max_bytes: int = GIB,
) -> StreamingQuery:
    """Archive clicks as UTF-8 ``Event{...}`` lines in one folder per UTC arrival hour, ``yyyy-MM-dd--HH``.

    Every trigger finishes its files, so ``roll_interval`` bounds how long a line waits; within an hour
    files are cut at ``max_bytes``. A restart neither loses nor repeats a line."""
    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _archive_batch(batch, out_path, batch_id, max_bytes)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=roll_interval)).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived lines, from every hour."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(F.col("value").alias("line"))
