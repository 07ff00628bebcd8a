"""A user-defined parallel source: each task emits the numbers of its own shard.

Built on the Python Data Source API, in batch and as a stream. The input is a Parquet file or a folder of them. The reader
plans one input partition per shard, file and row group, so every shard is read by its own tasks
and large inputs still spread over many tasks; the ``task`` column is the shard index. A task of shard ``i``
emits the rows whose value leaves remainder ``i`` when divided by the shard count,
with the sign of the value as in truncating division, so negative odd values and
nulls are emitted by no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SOURCE_NAME = "sharded_numbers"
SCHEMA = "task int, seq bigint, value int"


@dataclass
class ShardPart(InputPartition):
    shard: int
    file: str
    row_group: int


class _Shards:
    """What the batch and the stream reader share."""

    def __init__(self, path: str, shards: int):
        self.path, self.shards = path, shards

    def files(self) -> list[str]:
        """The Parquet files at the path, oldest first."""
        system, path = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [path]
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        found = [f for f in found if f.type == fs.FileType.File and f.extension == "parquet" and not f.base_name.startswith(("_", "."))]
        return [f.path for f in sorted(found, key=lambda f: (f.mtime_ns, f.path))]

    def parts(self, files: list[str]) -> list[ShardPart]:
        system, _ = fs.FileSystem.from_uri(self.path)
        groups = [(f, g) for f in files for g in range(pq.read_metadata(f, filesystem=system).num_row_groups)]
        return [ShardPart(shard, f, g) for shard in range(self.shards) for f, g in groups]

    def read(self, partition: ShardPart | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark plans one task also when there is nothing to read
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.file) as source:
            table = pq.ParquetFile(source).read_row_group(partition.row_group, columns=["seq", "value"])
        known = table.filter(table["value"].is_valid())
        mine = known.filter(pa.array(np.fmod(known["value"].to_numpy(), self.shards) == partition.shard))
        task = pa.array(np.full(mine.num_rows, partition.shard, np.int32))
        yield from pa.table([task, mine["seq"], mine["value"]], ["task", "seq", "value"]).to_batches()


class ShardedNumbersReader(_Shards, DataSourceReader):
    def partitions(self) -> list[ShardPart]:
        return self.parts(self.files())


class ShardedNumbersStream(_Shards, DataSourceStreamReader):
    """The offset is the number of files taken so far; files must only be added, not changed or removed."""

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        return {"files": len(self.files())}

    def partitions(self, start: dict, end: dict) -> list[ShardPart]:
        return self.parts(self.files()[start["files"] : end["files"]])


class ShardedNumbersSource(DataSource):
    """Options: ``path`` (Parquet with ``seq`` and ``value``) and ``shards``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ShardedNumbersReader:
        return ShardedNumbersReader(self.options["path"], int(self.options.get("shards", "2")))

    def streamReader(self, schema) -> ShardedNumbersStream:
        return ShardedNumbersStream(self.options["path"], int(self.options.get("shards", "2")))


def read_sharded_numbers(spark: SparkSession, path: str, shards: int = 2, stream: bool = False) -> DataFrame:
    """The numbers of ``path`` as emitted by ``shards`` parallel source tasks, now or as files arrive."""
    spark.dataSource.register(ShardedNumbersSource)
    reader = spark.readStream if stream else spark.read
    return reader.format(SOURCE_NAME).option("path", path).option("shards", str(shards)).load()
