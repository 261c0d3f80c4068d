"""Extension points for logic that column expressions cannot state.

Prefer built-in functions: they stay in the JVM and inside whole-stage code
generation.  When Python is unavoidable these wrappers keep it vectorized
(Arrow batches) and partition-aware:

* ``vectorized`` -- a scalar function over pandas Series (mapper, predicate,
  key function).
* ``map_partitions_with_setup`` -- per-task setup and teardown around a batch
  mapper, with the task's partition id and attempt.
* ``flat_map`` -- zero or more output rows per input row.
* ``grouped_fold`` -- a user reduction per key as a grouped-aggregate pandas
  UDF; ``partial_fold`` first folds inside each partition and then merges the
  partials per key, so no key's rows have to meet in one task.
* ``keyed_process`` -- user logic over a key's rows in order, with state of
  its own for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import ship_package


def vectorized(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(series, ...) -> series`` as an Arrow-batched pandas UDF."""
    return F.pandas_udf(fn, return_type)


def map_partitions_with_setup(df: DataFrame, setup: Callable[[int, int], object],
                              fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                              teardown: Callable[[object], None], schema: str) -> DataFrame:
    """Run ``fn(resource, batch)`` over each task's batches.

    ``setup(partition_id, attempt)`` runs once per task before the first batch
    and ``teardown(resource)`` once after the last, also when a batch fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = setup(ctx.partitionId() if ctx else 0, ctx.attemptNumber() if ctx else 0)
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)
    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps one batch to its output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def grouped_fold(df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[pd.Series], object],
                 return_type: str, name: str = "result") -> DataFrame:
    """A user reduction per key, as a grouped-aggregate pandas UDF."""
    udf = F.pandas_udf(fn, return_type)
    return df.groupBy(*keys).agg(udf(F.col(value)).alias(name))


def partial_fold(df: DataFrame, keys: Sequence[str], create: Callable[[pd.DataFrame], pd.DataFrame],
                 merge: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str, result_schema: str) -> DataFrame:
    """A user accumulator in two phases: ``create`` folds each partition's rows
    into partial rows (one per key), ``merge`` combines all partials of a key.

    Only the partials are shuffled, so a key's rows never meet in one task.
    """
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            yield create(pd.concat(parts))
    ship_package(df.sparkSession)
    partials = df.mapInPandas(first, partial_schema)
    return partials.groupBy(*keys).applyInPandas(merge, result_schema)


def keyed_process(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  fn: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[tuple]], schema: str, *,
                  dealt: bool = False) -> DataFrame:
    """User logic over each key's rows in ``order``.

    ``fn(key, batches)`` reads the key's rows as Arrow batches and yields output
    rows.  What it keeps in its local variables is the key's state, from the
    first row to the last.  A task holds one batch of rows at a time, however
    many a key has; batches that ``fn`` leaves unread are skipped.  Say ``dealt``
    if each key's rows are in one partition already; they aren't shuffled then.
    """
    target, places = to_arrow_schema(StructType.fromDDL(schema)), [df.columns.index(k) for k in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        parts = groupby(cut_by_key(batches, places), key=lambda part: part[0])
        for (_, key), group in parts:
            for row in fn(key, (rows for _, rows in group)):
                out.append(row)
                if len(out) == 10_000:
                    yield as_batch(out, target)
                    out = []
        if out:
            yield as_batch(out, target)
    ship_package(df.sparkSession)
    rows = df if dealt else df.repartition(*keys)
    return rows.sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema.names)


def cut_by_key(batches: Iterable[pa.RecordBatch], places: Sequence[int]) -> Iterator[tuple[tuple[int, tuple], pa.RecordBatch]]:
    """Cut sorted batches where a key column changes: ((number of the key, key), its rows)."""
    number, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, bool)
        for column in (batch.column(i) for i in places):
            a, b = column[:-1], column[1:]
            changed |= pc.fill_null(pc.not_equal(a, b), False).to_numpy(zero_copy_only=False)
            changed |= pc.xor(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        keys = zip(*(batch.column(i).take(pa.array(starts)).to_pylist() for i in places), strict=True)
        for key, start, end in zip(keys, starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
            number, last = number + (key != last), key
            yield (number, key), batch.slice(start, end - start)
