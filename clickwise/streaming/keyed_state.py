"""A caller's logic per key on a stream, with a list of rows and timers that outlive a micro-batch.

State and timers lie in Spark's state store, so a stopped query goes on from its checkpoint with all of
them. Timers follow event time, which is the largest time seen by the end of the micro-batch before, or the
wall clock. Rows are never dropped for being late: logic that has a lateness rule applies it itself.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: In place of a time column: timers follow the time of day.
WALL_CLOCK = "wall clock"
#: Later than any event: 9999-12-31. Once a row has this time, all event-time timers fire.
END_OF_TIME_MS = 253_402_214_400_000


class KeyState:
    """The list and the timers of one key."""

    def __init__(self, handle, items, now_ms: int):
        self._handle, self._items = handle, items
        #: Event time or wall clock of the micro-batch; no timer at or before it is still to fire after this batch.
        self.now_ms = now_ms

    def add(self, *rows: tuple) -> None:
        """Append rows to the list."""
        if rows:
            self._items.appendList(list(rows))

    def read(self) -> list[tuple]:
        """All rows of the list, in the order in which they were added."""
        return [tuple(row) for row in self._items.get()]

    def clear(self) -> None:
        """Empty the list; timers stay."""
        self._items.clear()

    def replace(self, rows: Sequence[tuple]) -> None:
        """Make ``rows`` the whole list."""
        if rows:
            self._items.put(list(rows))
        else:
            self._items.clear()

    def set_timer(self, time_ms: int) -> None:
        """Call ``on_timer`` once the clock has reached ``time_ms``; setting the same time again changes nothing."""
        self._handle.registerTimer(time_ms)


class KeyedLogic(ABC):
    """What a caller implements. Both methods return output rows, as tuples in the order of ``output``."""

    #: Columns of the rows in the key's list.
    state: str
    #: Columns of the output.
    output: str

    @abstractmethod
    def on_rows(self, key: tuple, rows: Iterator[Row], state: KeyState) -> Iterable[tuple]:
        """Called once per key and micro-batch with the key's new rows, in no particular order."""

    def on_timer(self, key: tuple, time_ms: int, state: KeyState) -> Iterable[tuple]:
        """Called for every timer of the key that is due."""
        return ()


class _Processor(StatefulProcessor):
    def __init__(self, logic: KeyedLogic, names: list[str], wall_clock: bool):
        self._logic, self._names, self._wall_clock = logic, names, wall_clock

    def init(self, handle) -> None:
        self._handle = handle
        self._items = handle.getListState("items", self._logic.state)

    def _state(self, timer_values) -> KeyState:
        now = timer_values.getCurrentProcessingTimeInMs() if self._wall_clock else timer_values.getCurrentWatermarkInMs()
        return KeyState(self._handle, self._items, now)

    def _rows(self, found: Iterable[tuple]) -> Iterator[Row]:
        return (Row(**dict(zip(self._names, row))) for row in found)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        # a row without a key only moves the clock
        return iter(()) if None in tuple(key) else self._rows(self._logic.on_rows(tuple(key), rows, self._state(timerValues)))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._rows(self._logic.on_timer(tuple(key), expiredTimerInfo.getExpiryTimeInMs(), self._state(timerValues)))

    def close(self) -> None:
        pass


def apply_keyed(rows: DataFrame, keys: Sequence[str], logic: KeyedLogic, clock: str | None = None) -> DataFrame:
    """Run ``logic`` over a stream, grouped by ``keys``.

    Timers follow the column ``clock`` (milliseconds) or, for WALL_CLOCK, the time of day; without a clock there are none.
    A query on the wall clock always has a next micro-batch, so it runs until it is stopped. Rows with a null key
    don't reach the logic, but they move event time. All rows of a key in a micro-batch go to one task.
    Keyed state with timers needs the RocksDB state store, which is chosen on the session here.
    """
    rows.sparkSession.conf.set(STORE_CONF, ROCKS_DB)
    mode = {None: "None", WALL_CLOCK: "ProcessingTime"}.get(clock, "EventTime")
    if mode == "EventTime":
        # The time column is left out again behind the watermark: it drives the timers, but drops no late rows.
        time = F.timestamp_millis(F.least(F.greatest(F.col(clock), F.lit(0)), F.lit(END_OF_TIME_MS)))
        names = rows.columns
        rows = rows.withColumn("_clock", time).withWatermark("_clock", "0 seconds").select(*names)
    schema = T._parse_datatype_string(logic.output)
    processor = _Processor(logic, schema.names, clock == WALL_CLOCK)
    return rows.groupBy(*keys).transformWithState(processor, schema, "append", mode)


def end_of_input(spark: SparkSession, path: str, schema: T.StructType, clock: str) -> None:
    """Write a last file to ``path`` for a stream that reads it: a row of nulls whose ``clock`` makes all timers fire."""
    columns = [F.lit(END_OF_TIME_MS if f.name == clock else None).cast(f.dataType).alias(f.name) for f in schema]
    spark.range(1).select(*columns).write.parquet(path)
