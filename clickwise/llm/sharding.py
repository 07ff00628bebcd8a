"""Documents dealt over shards by a consistent-hash ring with bounded loads.

The ring is cut into cells of equal width, far finer than the arcs between the virtual
nodes. One aggregation gives every cell's bytes and rows; on this table of fixed size each
cell goes to the shard of the next virtual node clockwise, or, where that shard would exceed
its bound, further clockwise to the first one with room. So all shards end up within the
bound, and most cells stay where plain consistent hashing puts them.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.session import table_path

#: Cells of the ring; also the size of the table that is sent to every task.
CELLS = 1 << 16
VIRTUAL_NODES = 128
#: A shard may exceed the mean size by this share.
SLACK = 0.001


def _virtual_nodes(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes in ring order; a shard's own never depend on the others."""
    place = lambda shard, k: int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8], "big") % CELLS
    return sorted((place(s, k), s) for s in range(shards) for k in range(VIRTUAL_NODES))


def assign_cells(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of every cell in ``sizes`` (cell to bytes), large cells first.

    A cell that fits nowhere, which takes a document larger than the slack, goes to the
    shard with the least load.
    """
    ring = _virtual_nodes(shards)
    bound = sum(sizes.values()) / shards * (1 + SLACK)
    loads, placed = [0] * shards, {}
    for cell, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        start, tried = bisect.bisect_left(ring, (cell, -1)), set()
        for step in range(len(ring)):
            shard = ring[(start + step) % len(ring)][1]
            if shard not in tried and loads[shard] + size <= bound:
                break
            tried.add(shard)
            if len(tried) == shards:
                shard = loads.index(min(loads))
                break
        loads[shard] += size
        placed[cell] = shard
    return placed


def place_documents(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of ``docs`` (doc_id, text).

    Size is the text's UTF-8 bytes plus 1; a null text counts as empty. Slots number a
    shard's rows from 0 without gaps. Rows that repeat a doc_id share a cell and so a shard;
    rows without one are placed by their text. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(CELLS)).cast("int").alias("cell"),
    )
    cells = {r.cell: r for r in rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    placed = assign_cells({c: r.size for c, r in cells.items()}, shards)
    taken, table = [0] * shards, []
    for cell in sorted(placed):
        table.append((cell, placed[cell], taken[placed[cell]]))
        taken[placed[cell]] += cells[cell].rows
    table = docs.sparkSession.createDataFrame(table, "cell int, shard int, before long")
    inside = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("inside", inside).join(F.broadcast(table), "cell").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = place_documents(spark.read.parquet(table_path(tables_dir, "documents")), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
