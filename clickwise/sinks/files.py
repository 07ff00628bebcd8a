"""File sinks: hourly folders, a single named text export and text archives."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_hourly_folders(df: DataFrame, path: str, hour_col: str = "hour") -> None:
    """Write ``df`` as parquet with one folder per value of ``hour_col``. A rerun
    replaces exactly the folders it writes and leaves other hours alone (dynamic
    partition overwrite). Rows of one hour are brought together; a large hour is split
    over several tasks and files."""
    (
        df.hint("rebalance", hour_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(hour_col)
        .parquet(path)
    )


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def write_single_text_file(lines: DataFrame, prefix: str, col: str = "line") -> str:
    """Write one column of text lines as a single UTF-8 file named ``<prefix><epoch ms>``
    and return its path. Lines are computed by many tasks and written by one into a staging folder next to
    the target, and the part file is then renamed through the Hadoop file system API,
    so the target appears complete or not at all."""
    spark = lines.sparkSession
    target = f"{prefix}{int(time.time() * 1000)}"
    staging = f"{target}._staging"
    lines.select(col).repartition(1).write.mode("errorifexists").option("lineSep", "\n").text(staging)
    fs, stage_path, jvm = _fs_and_path(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    if parts:
        fs.rename(parts[0], target_path)
    else:
        fs.create(target_path).close()
    fs.delete(stage_path, True)
    return target


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as UTF-8 lines: ``file_name`` relative to the folder
    and ``value`` without its line ending. Only ``\\n`` ends a line; a ``\\r`` right
    before it belongs to the ending and is removed, any other ``\\r`` stays."""
    fs, root, _ = _fs_and_path(spark, folder)
    prefix = fs.makeQualified(root).toString().rstrip("/") + "/"
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return raw.select(
        F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})").alias("file_name"),
        F.regexp_replace("value", "\r\\z", "").alias("value"),
    )
