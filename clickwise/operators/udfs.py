"""Running a caller's Python logic over a distributed frame.

Built-in column expressions are preferred everywhere else; these entry points exist
for logic that has no built-in form. All of them move rows in Arrow batches, never one
row per call across the JVM boundary, and none gathers a whole table or key in one place
unless stated. Values arrive as plain Python objects, so integers stay exact also in columns
that hold nulls.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from clickwise.operators.scan import DEFAULT_ROWS_PER_RANGE, seq_ranges

# Keys whose accumulators a task holds at a time, and result rows that it hands on together.
MAX_OPEN_ACCUMULATORS = 100_000
OUTPUT_ROWS = 10_000


def row_function(fn: Callable[..., Any], return_type: T.DataType) -> Callable[..., Column]:
    """Wrap a caller's function of plain Python values as a column function.

    The result can be used in ``select``, ``where`` (as a predicate) or ``groupBy``
    (as a key). Nulls arrive as ``None``."""

    @F.arrow_udf(return_type)
    def apply(*cols: pa.Array) -> pa.Array:
        return pa.array([fn(*row) for row in zip(*(c.to_pylist() for c in cols))], to_arrow_type(return_type))

    return apply


def flat_map(
    df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[tuple]], schema: T.StructType | str
) -> DataFrame:
    """Apply a caller's function that turns one row (as a dict) into any number of
    output rows (tuples in ``schema`` order)."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(names, out)) for rec in batch.to_pylist() for out in fn(rec)]
            if rows:
                yield _batch(rows, out_schema)

    return df.mapInArrow(run, out_schema)


class TaskFunction(Protocol):
    """A per-task function: ``setup`` once before the first row, ``apply`` per batch,
    ``teardown`` once after the last row, also when the task or ``setup`` itself fails."""

    def setup(self, task_index: int) -> None: ...

    def apply(self, batch: pd.DataFrame, task_index: int) -> pd.DataFrame: ...

    def teardown(self) -> None: ...


def map_partitions(df: DataFrame, make: Callable[[], TaskFunction], schema: T.StructType | str) -> DataFrame:
    """Run a caller's per-task function over each partition with setup and teardown."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx is not None else 0
        worker = make()
        try:
            worker.setup(index)
            for pdf in batches:
                out = worker.apply(pdf, index)
                if len(out):
                    yield out
        finally:
            worker.teardown()

    return df.mapInPandas(run, schema)


def _batch(rows: list[dict[str, Any]], schema: T.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(schema))


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    fn: Callable[[list[dict[str, Any]]], list[dict[str, Any]]],
    schema: T.StructType,
) -> DataFrame:
    """Call ``fn`` once per group of equal ``keys`` with the group's rows (dicts)
    sorted by ``order_cols``; ``fn`` returns output rows as dicts.

    Like ``groupBy().applyInPandas`` but with many groups per Arrow batch: rows are
    hash-partitioned by the keys and sorted inside each partition, so a group's rows
    are contiguous; a group split across batches is carried to the next one, so each
    group is seen whole, exactly once. One group's rows are held in memory together."""
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict[str, Any]] = []
        group_key: tuple | None = None
        for batch in batches:
            out: list[dict[str, Any]] = []
            for rec in batch.to_pylist():
                k = tuple(rec[c] for c in keys)
                if group and k != group_key:
                    out.extend(fn(group))
                    group = []
                group_key = k
                group.append(rec)
            if out:
                yield _batch(out, schema)
        last = fn(group) if group else []
        if last:
            yield _batch(last, schema)

    return (
        df.repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys, *order_cols)
        .mapInArrow(run, schema)
    )


def _fold_sorted(
    df: DataFrame, keys: Sequence[str], order_col: str, fn: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]], schema: T.StructType
) -> DataFrame:
    """One row per group of equal ``keys``: its rows folded in order, one held at a time."""
    keys, names = list(keys), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[str, Any] | None = None
        acc_key: tuple | None = None
        for batch in batches:
            out = []
            for rec in batch.to_pylist():
                k = tuple(rec[c] for c in keys)
                if acc is not None and k == acc_key:
                    acc = {**fn(acc, rec), **dict(zip(keys, k))}
                    continue
                if acc is not None:
                    out.append({c: acc[c] for c in names})
                acc, acc_key = rec, k
            if out:
                yield _batch(out, schema)
        if acc is not None:
            yield _batch([{c: acc[c] for c in names}], schema)

    return df.repartition(*keys).sortWithinPartitions(*keys, order_col).mapInArrow(run, schema)


def fold_by_key(
    df: DataFrame,
    key: str,
    order_col: str,
    fn: Callable[[dict[str, Any], dict[str, Any]], dict[str, Any]],
    schema: T.StructType,
    associative: bool = False,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Fold each key's rows in ``order_col`` order with a caller's two-argument
    function ``fn(acc, next) -> row``, like a reduce function.

    By default every row of a key is folded strictly in order, in one task that holds one
    row at a time. A caller that knows ``fn`` to be associative can say so: then rows are
    folded per ``order_col`` range first and the results in range order, which spreads a hot key
    over as many tasks as it has ranges."""
    rows = df.select(*schema.names)
    if not associative:
        return _fold_sorted(rows, [key], order_col, fn, schema)
    partial_schema = T.StructType([*schema.fields, T.StructField("_rng", T.LongType())])
    ranged = seq_ranges(rows, order_col, rows_per_range).df.withColumn("_rng", F.col("_rng").cast("long"))
    return _fold_sorted(_fold_sorted(ranged, [key, "_rng"], order_col, fn, partial_schema), [key], "_rng", fn, schema)


class Accumulator(Protocol):
    """A caller's aggregate: ``create`` an empty accumulator, ``add`` a row, ``merge``
    two accumulators and turn one into a ``result`` row (a dict)."""

    def create(self) -> Any: ...

    def add(self, acc: Any, row: dict[str, Any]) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> dict[str, Any]: ...


def aggregate_by_key(
    df: DataFrame, key: str, agg: Accumulator, schema: T.StructType, max_open: int = MAX_OPEN_ACCUMULATORS
) -> DataFrame:
    """Aggregate each key with a caller's accumulator.

    Each task folds its own rows into one accumulator per key and hands them on once
    ``max_open`` keys are open, so its memory is bounded. The partial accumulators are shuffled by key
    and merged as they pass, one held at a time. A hot key therefore sends a few small partials
    per task, not its rows."""
    partial_schema = T.StructType(
        [df.schema[key], T.StructField("_acc", T.BinaryType())]
    )

    def packed(accs: dict[Any, Any]) -> pa.RecordBatch:
        return _batch([{key: k, "_acc": pickle.dumps(a)} for k, a in accs.items()], partial_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict[Any, Any] = {}
        for batch in batches:
            for rec in batch.to_pylist():
                k = rec[key]
                if k not in accs and len(accs) >= max_open:
                    yield packed(accs)
                    accs = {}
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), rec)
        if accs:
            yield packed(accs)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = ((rec[key], pickle.loads(rec["_acc"])) for batch in batches for rec in batch.to_pylist())
        out: list[dict[str, Any]] = []
        for k, same in groupby(partials, key=itemgetter(0)):
            acc = agg.create()
            for _, other in same:
                acc = agg.merge(acc, other)
            out.append({**agg.result(acc), key: k})
            if len(out) == OUTPUT_ROWS:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)

    return df.mapInArrow(partial, partial_schema).repartition(key).sortWithinPartitions(key).mapInArrow(merge, schema)


def apply_per_window(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, int, int, list[dict[str, Any]]], dict[str, Any]],
    schema: T.StructType,
) -> DataFrame:
    """Give a caller's function the key, the window bounds and all rows of each window
    as dicts (``window_start_ms`` and ``window_end_ms`` columns must be present). One
    window's rows are held in memory together, so pass only the columns it needs."""
    def run(rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
        first = rows[0]
        return [fn(tuple(first[k] for k in keys), int(first["window_start_ms"]), int(first["window_end_ms"]), rows)]

    return map_sorted_groups(df, [*keys, "window_start_ms", "window_end_ms"], [], run, schema)
