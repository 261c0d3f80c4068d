"""User logic over a keyed stream, with state and timers of its own for each key.

A :class:`KeyedLogic` sees a key's new rows, what it kept for that key, and a
clock: the latest time that any row of the stream has shown.  It can ask to be
called at a later time, which then happens when the clock passes it, whether or
not the key has further rows.  State and timers live in Spark's state store, one
entry for each key, so they survive a stop and move with the key when the
cluster changes; memory doesn't follow the number of keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, StructField, StructType

from eventide.session import ship_package

CLOCK = "_clock"
#: Rows are dropped as late only beyond this; the clock doesn't wait for them.
LATEST = 3650
#: Rows that a task packs by key at once.
PACK_ROWS = 500_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Timers:
    """The timers of one key, in epoch milliseconds; the same time twice is one timer."""

    #: The clock as of the last micro-batch.
    clock_ms = 0

    def __init__(self, handle: StatefulProcessorHandle):
        self.set, self.cancel = handle.registerTimer, handle.deleteTimer


class KeyedLogic:
    """Subclass this with the two schemas and the methods that need it."""

    #: What is kept for a key between calls.
    state: str
    #: The rows that come out.
    output: str

    def on_rows(self, key: tuple, rows: pd.DataFrame, kept: tuple | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple] | pd.DataFrame]:
        """A key's new rows, unordered: what to keep (None: nothing) and the rows to put out, as tuples or a frame."""
        raise NotImplementedError

    def on_timer(self, key: tuple, at_ms: int, kept: tuple | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple] | pd.DataFrame]:
        """The clock has passed a timer of this key."""
        return kept, ()


class Packer:
    """Makes one row of each key's rows in a task, with an array for each further column.

    Spark hands rows over to keyed Python code one by one; this way there are few of them.
    """

    def __init__(self, keys: list[str], schema: StructType):
        self.keys, self.rest = keys, [f.name for f in schema if f.name not in (*keys, CLOCK)]
        self.schema = StructType([schema[k] for k in keys] + [schema[CLOCK]] + [StructField(c, ArrayType(schema[c].dataType)) for c in self.rest])

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PACK_ROWS:
                yield from self.pack(held)
                held, rows = [], 0
        if rows:
            yield from self.pack(held)

    def pack(self, held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        code = np.zeros(len(table), dtype=np.int64)
        for k in self.keys:
            values = table[k].combine_chunks().dictionary_encode(null_encoding="encode")
            # Numbered anew each time, so that many keys don't overflow.
            code = np.unique(code * len(values.dictionary) + values.indices.to_numpy(), return_inverse=True)[1]
        order = np.argsort(code, kind="stable")
        starts = np.flatnonzero(np.diff(code[order], prepend=-1))
        table, ends = table.take(order), pa.array(np.append(starts, len(order)), pa.int32())
        clock = table[CLOCK].cast(pa.int64()).to_numpy()
        columns = [table[k].take(starts).combine_chunks() for k in self.keys]
        columns.append(pa.array(np.maximum.reduceat(clock, starts), pa.int64()).cast(table.schema.field(CLOCK).type))
        columns += [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in self.rest]
        return pa.Table.from_arrays([pa.chunked_array([c]) for c in columns], names=self.schema.names).to_batches()


class Processor(StatefulProcessor):
    def __init__(self, logic: KeyedLogic, columns: list[str], packed: list[str]):
        self.logic, self.columns, self.packed = logic, columns, packed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept, self.timers = handle.getValueState("kept", self.logic.state), Timers(handle)

    def settle(self, before: tuple | None, after: tuple | None, out: Iterable[tuple] | pd.DataFrame) -> Iterator[pd.DataFrame]:
        if after is None and before is not None:
            self.kept.clear()
        elif after is not None and after != before:
            self.kept.update(after)
        found = out if isinstance(out, pd.DataFrame) else pd.DataFrame(rows, columns=self.columns, dtype=object) if (rows := list(out)) else ()
        if len(found):
            yield found

    def current(self) -> tuple | None:
        return tuple(self.kept.get()) if self.kept.exists() else None

    def unpacked(self, frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
        parts = list(frames)
        return pd.DataFrame({c: np.concatenate([cell for part in parts for cell in part[c]]) for c in self.packed})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before, self.timers.clock_ms = self.current(), timerValues.getCurrentWatermarkInMs()
        yield from self.settle(before, *self.logic.on_rows(key, self.unpacked(rows), before, self.timers))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        before, self.timers.clock_ms = self.current(), timerValues.getCurrentWatermarkInMs()
        yield from self.settle(before, *self.logic.on_timer(key, expiredTimerInfo.getExpiryTimeInMs(), before, self.timers))

    def close(self) -> None:
        pass


def keyed_process(rows: DataFrame, keys: list[str], time: str, logic: KeyedLogic) -> DataFrame:
    """Run ``logic`` over the stream ``rows`` by ``keys``; ``time`` is the timestamp column that moves the clock.

    A row that comes after later ones still reaches the logic; only one that is ten
    years late may be dropped.  The logic gets a key's new rows of one micro-batch in
    one frame, with all columns but ``keys`` and ``time``.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # the only store with timers
    ship_package(spark)
    ahead = rows.withColumn(CLOCK, F.col(time) + F.make_dt_interval(F.lit(LATEST))).drop(time)
    packer = Packer(keys, ahead.schema)
    packed = ahead.mapInArrow(packer, packer.schema).withWatermark(CLOCK, f"{LATEST} days")
    return packed.groupBy(*keys).transformWithStateInPandas(
        Processor(logic, StructType.fromDDL(logic.output).names, packer.rest), logic.output, "append", "EventTime")
