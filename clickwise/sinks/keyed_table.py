"""A keyed table kept current by merging batches of changes (upsert), without an
external table format.

Keys are dealt over hash buckets. Merging a batch reads the newest rows of the buckets
that its keys fall into and publishes these buckets anew, all in one step; other buckets
stay as they are. A batch that is replayed after a failure finds itself published and
changes nothing. A bucket's rows are those of the last batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sinks.batches import batch_path, publish_batch, published_batches

# Buckets of a table. The number must stay the same over a table's life.
BUCKETS = 32

# Folders that this process has published: only these are removed once they are outdated.
_own_folders: set[str] = set()


def finished_versions(spark: SparkSession, path: str) -> list[int]:
    """Ids of the finished versions under ``path``, ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _bucket_folders(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """Per bucket its published folders, the newest last."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in files.globStatus(hadoop_path(f"{path}/rows/batch=*/bucket=*")) or []:
        batch, bucket = (int(p.getName().split("=")[1]) for p in (status.getPath().getParent(), status.getPath()))
        found.append((batch, bucket))
    folders: dict[int, list[str]] = {}
    for batch, bucket in sorted(found):
        folders.setdefault(bucket, []).append(f"{batch_path(path, batch)}/bucket={bucket}")
    return folders


def _remove_outdated(spark: SparkSession, folders: Sequence[str]) -> None:
    """Remove those of ``folders`` that this process wrote, and batches of its own left without any."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in _own_folders.intersection(folders):
        path = hadoop_path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.delete(path, True)
        _own_folders.remove(folder)
        if not files.globStatus(hadoop_path(path.getParent(), "bucket=*")):
            files.delete(path.getParent(), True)


def read_keyed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table as of its latest published batch (empty before the first)."""
    newest = [folders[-1] for folders in _bucket_folders(spark, path).values()]
    return spark.read.schema(schema).parquet(*newest) if newest else spark.createDataFrame([], schema)


def _merge_batch(
    changes: DataFrame, path: str, batch_id: int, keys: Sequence[str], schema: str, buckets: int, merged: Sequence[Column],
) -> None:
    """Publish the buckets that ``changes`` touches, with one row per key: its ``merged`` columns are aggregates over
    the key's stored and changed rows, of which the latter have ``_new`` set.

    The rows that a bucket had before its last change stay too, for readers that have begun on them."""
    spark = changes.sparkSession
    if batch_id in published_batches(spark, path):
        return
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = changes.persist()
    touched = changes.agg(F.collect_set(bucket)).first()[0]
    folders = _bucket_folders(spark, path)
    rows = changes.coalesce(buckets).withColumn("_new", F.lit(True))
    if stored := [folders[b][-1] for b in touched if b in folders]:
        rows = rows.unionByName(spark.read.schema(schema).parquet(*stored).withColumn("_new", F.lit(False)))
    # One task merges a bucket and writes it as one file. Spark doesn't adapt plans within stateful streams, so hints won't do.
    dealt = rows.withColumn("bucket", bucket).repartitionById(buckets, "bucket")
    publish_batch(dealt.groupBy("bucket", *keys).agg(*merged), path, batch_id, ["bucket"])
    changes.unpersist()
    _own_folders.update(f"{batch_path(path, batch_id)}/bucket={b}" for b in touched)
    _remove_outdated(spark, [folder for b in touched for folder in folders.get(b, [])[:-1]])


def upsert_batch(
    changes: DataFrame, path: str, batch_id: int, keys: Sequence[str], schema: str, buckets: int = BUCKETS
) -> None:
    """Merge ``changes`` (one row per changed key, holding its new values) into the table."""
    newest = [F.max_by(c, "_new").alias(c) for c in changes.columns if c not in keys]
    _merge_batch(changes, path, batch_id, list(keys), schema, buckets, newest)


def add_counts_batch(
    delta: DataFrame, path: str, batch_id: int, keys: str | Sequence[str], count_col: str = "cnt", buckets: int = BUCKETS
) -> None:
    """Add per-key count increments to a keyed count table."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    types = dict(delta.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in keys] + [f"{count_col} bigint"])
    total = F.sum(count_col).cast("long").alias(count_col)
    _merge_batch(delta.groupBy(*keys).agg(total), path, batch_id, keys, schema, buckets, [total])
