"""Appending rows to a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_to_table(
    df: DataFrame,
    url: str,
    table: str,
    driver: str,
    user: str | None = None,
    password: str | None = None,
    batch_size: int = 1000,
    column_types: str | None = None,
) -> None:
    """Insert every row of ``df`` into ``table`` in batches of ``batch_size`` rows.

    Driver class, address and credentials come from the caller. A failed task is
    retried by Spark (``spark.task.maxFailures``, 5 by default on a cluster), which
    replays its batches; plain inserts may then repeat rows, as with any
    at-least-once sink. For a stream, call this from ``foreachBatch``: each trigger
    flushes its rows."""
    props = {"driver": driver, "batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=props)
