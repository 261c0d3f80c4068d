"""Per-key running operators: one output row per input row, in a given order.

These are the batch forms of keyed stateful stream operators (value, list,
reducing, aggregating and map state).  Built-in aggregates run as window
frames inside the skew-safe bucketed scan; the running top-k, which has no
built-in frame aggregate, is a vectorized prefix scan over sorted Arrow
batches (``mapInPandas``), seeded with the buckets before it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import sequence as sq


def with_buckets(df: DataFrame, order_num: Column, width: int | None = None) -> DataFrame:
    return df if sq.BUCKET in df.columns else sq.bucketed(df, order_num, width=width)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], order_num: Column,
            aggs: dict, *, width: int | None = None, inclusive: bool = True) -> DataFrame:
    """Running aggregates per key over ``order`` (see ``sequence.scan``)."""
    return sq.scan(with_buckets(df, order_num, width), keys, order, aggs, inclusive=inclusive)


def first_per_value(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                    cols: Sequence[str]) -> DataFrame:
    """The first row (by ``order``) of each distinct (keys, value); copies collapse.

    A plain aggregate of the minimum (order, columns) struct, so map-side
    partial aggregation handles keys and values of any frequency.
    """
    tagged = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])
    first = df.groupBy(*keys, value).agg(F.min(tagged).alias("_f"))
    return first.select(*keys, value, *[F.col("_f").getField(f"_v_{c}").alias(c) for c in cols
                                        if c not in (*keys, value)])


def distinct_so_far(df: DataFrame, keys: Sequence[str], order: Sequence[str], order_num: Column,
                    value: str, out: str, *, width: int | None = None) -> DataFrame:
    """Per row, the ascending distinct ``value``s of its key up to and including it.

    A set changes only at the first row of a value, so one pass over the sorted
    rows builds each set once and repeats it until the next change.  A bucket
    starts with the values first seen in earlier ones, which come as a row of
    their own before its rows.
    """
    from eventide.session import ship_package

    ship_package(df.sparkSession)
    keys = list(keys)
    part = keys + [sq.BUCKET]
    b, tasks = sq.spread(df, keys, order_num, width=width)
    cut = b.where(F.col(sq.BUCKET) != sq.WHOLE)
    firsts = cut.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.min(sq.BUCKET).alias(sq.BUCKET))
    fresh = firsts.groupBy(*part).agg(F.collect_set(value).alias("_new"))
    buckets = cut.select(*part).distinct().join(fresh, on=part, how="left")
    ws = Window.partitionBy(*keys).orderBy(sq.BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*part, F.flatten(F.collect_list("_new").over(ws)).alias("_carry")).where(F.size("_carry") > 0)
    # Empty arrays, since Arrow takes much longer to write a column of null ones.
    nothing = F.array().cast(f"array<{_type_of(df, value)}>").alias("_carry")
    rows = b.select("*", nothing).unionByName(carry, allowMissingColumns=True).repartition(tasks, *[F.col(c) for c in part])
    ordered = rows.sortWithinPartitions(*part, F.size("_carry") == 0, *order)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(df.schema[value].dataType))])
    return ordered.mapInArrow(_held_sets(part, value, df.columns, out), schema)


def _held_sets(part: Sequence[str], value: str, columns: Sequence[str], out: str):
    """A mapInArrow function over sorted rows: the distinct values so far in each ``part`` segment."""
    def run(batches):
        last, held = None, []
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            starts = np.zeros(n, dtype=bool)
            for c in part:
                same = batch.column(c).dictionary_encode().indices.fill_null(-1).to_numpy()
                starts[1:] |= same[1:] != same[:-1]
            first = tuple(batch.column(c)[0].as_py() for c in part)
            starts[0] = first != last
            last = tuple(batch.column(c)[n - 1].as_py() for c in part)
            carried = batch.column("_carry")
            brought = pc.list_value_length(carried).to_numpy(zero_copy_only=False) > 0
            coded = batch.column(value).dictionary_encode()
            codes, known = coded.indices.fill_null(-1).to_numpy(), coded.dictionary.to_pylist()
            segments = np.cumsum(starts)
            news = np.unique(segments * (len(known) + 1) + codes + 1, return_index=True)[1]
            # The sets of this batch one after another, and the rows from which they hold.
            pool, begins, sizes, since = list(held), [0], [len(held)], [0]
            for i in np.union1d(news, np.flatnonzero(starts | brought)).tolist():
                if starts[i]:
                    held = []
                if brought[i]:
                    held = sorted(carried[i].as_py())
                elif codes[i] >= 0:
                    new = known[codes[i]]
                    at = bisect_left(held, new)
                    if at == len(held) or held[at] != new:
                        held.insert(at, new)
                    elif not starts[i]:
                        continue
                begins.append(len(pool))
                sizes.append(len(held))
                since.append(i)
                pool += held
            rows = np.flatnonzero(~brought)
            which = np.searchsorted(since, rows, side="right") - 1
            lengths = np.array(sizes)[which]
            ends = np.cumsum(lengths)
            places = np.repeat(np.array(begins)[which] - ends + lengths, lengths) + np.arange(lengths.sum())
            sets = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(pool, coded.dictionary.type).take(pa.array(places)))
            kept = batch.select(list(columns)).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, sets], [*columns, out])
    return run


def _type_of(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


_LOW = np.iinfo(np.int64).min


def segmented_top_k(init: np.ndarray, segments: np.ndarray, k: int) -> np.ndarray:
    """Running k largest per segment: row i holds the k largest values among
    ``init`` rows of its segment up to and including i, descending, padded
    with the smallest int64.  ``init`` has k columns (one value and padding,
    or a partial top-k); rows of a segment are contiguous.

    Keeping the k largest is associative, so this is a prefix scan: after step
    s each row merges the row 2**s before it when both lie in one segment --
    log2(n) vectorized merges and no per-row Python.
    """
    cur = init.copy()
    n = len(cur)
    shift = 1
    while shift < n:
        earlier = np.full((n, k), _LOW, dtype=np.int64)
        same = segments[shift:] == segments[:-shift]
        tail = earlier[shift:]
        tail[same] = cur[:-shift][same]
        merged = np.concatenate([cur, earlier], axis=1)
        merged.sort(axis=1)
        cur = merged[:, : -k - 1: -1]
        shift *= 2
    return np.ascontiguousarray(cur)


def running_top_k(values: np.ndarray, k: int, seed: Sequence[int] = ()) -> np.ndarray:
    """The k largest of ``seed`` and ``values[:i + 1]`` for every row i (one segment)."""
    init = np.full((len(values), k), _LOW, dtype=np.int64)
    init[:, 0] = values
    cur = segmented_top_k(init, np.zeros(len(values), dtype=np.int64), k)
    if len(seed):
        top = sorted((int(v) for v in seed), reverse=True)[:k]
        carry = np.array(top + [_LOW] * (k - len(top)), dtype=np.int64)
        merged = np.concatenate([cur, np.broadcast_to(carry, cur.shape)], axis=1)
        merged.sort(axis=1)
        cur = merged[:, : -k - 1: -1]
    return cur


def _segment_ids(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for c in cols:
        v = pdf[c].to_numpy()
        change[1:] |= v[1:] != v[:-1]
    return np.cumsum(change)


def _merge_seed(cur: np.ndarray, seeds: np.ndarray, k: int) -> np.ndarray:
    merged = np.concatenate([cur, seeds], axis=1)
    merged.sort(axis=1)
    return np.ascontiguousarray(merged[:, : -k - 1: -1])


def _scan_partitions(part: Sequence[str], k: int, value: str | None, seed_col: str | None,
                     exclusive: bool, out_cols: Sequence[str]):
    """A mapInPandas function over rows sorted by ``part`` and order inside each
    partition: the running top-k per ``part`` segment, continued across Arrow
    batch edges.  ``value`` is one value per row, or None when the rows carry a
    ``_top`` array (partial top-k per row); ``seed_col`` holds per-row seeds to
    merge in; ``exclusive`` leaves each row's own value out."""
    part = list(part)

    def run(batches):
        last_key, last_top = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            n = len(pdf)
            init = np.full((n, k), _LOW, dtype=np.int64)
            if value is not None:
                init[:, 0] = pdf[value].to_numpy(dtype=np.int64)
            else:
                for i, arr in enumerate(pdf["_top"].tolist()):
                    vals = sorted((int(v) for v in arr), reverse=True)[:k]
                    init[i, : len(vals)] = vals
            seg = _segment_ids(pdf, part)
            first_key = tuple(pdf[c].iloc[0] for c in part)
            cur = segmented_top_k(init, seg, k)
            if exclusive:
                prev = np.full((n, k), _LOW, dtype=np.int64)
                same = seg[1:] == seg[:-1]
                tail = prev[1:]
                tail[same] = cur[:-1][same]
                cur = prev
            # Seeds are the same for every row of a segment: read them once
            # per segment and spread them to its rows.
            starts = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
            seg_rows = np.full((len(starts), k), _LOW, dtype=np.int64)
            if seed_col is not None:
                column = pdf[seed_col].to_numpy()
                for j, i in enumerate(starts):
                    arr = column[i]
                    if arr is not None and len(arr):
                        vals = sorted((int(v) for v in arr), reverse=True)[:k]
                        seg_rows[j, : len(vals)] = vals
            seeds = seg_rows[np.searchsorted(starts, np.arange(n), side="right") - 1]
            if last_key == first_key and last_top is not None:
                # The segment continues from the previous batch, whose last
                # row already holds everything before it, seed included.
                seeds[seg == seg[0]] = last_top
            cur = _merge_seed(cur, seeds, k)
            tail_top = cur[-1]
            if exclusive:
                # The next batch's rows come after this batch's last row too.
                tail_top = _merge_seed(cur[-1:], init[-1:], k)[0]
            last_key, last_top = tuple(pdf[c].iloc[-1] for c in part), tail_top
            res = pdf[list(out_cols)].copy()
            for j in range(k):
                res[f"_top{j}"] = cur[:, j]
            yield res
    return run


def top_k_so_far(df: DataFrame, keys: Sequence[str], order: Sequence[str], order_num: Column,
                 value: str, out: str, k: int = 3, pass_cols: Sequence[str] = (),
                 *, width: int | None = None) -> DataFrame:
    """Per row, the ``k`` largest ``value``s of its key so far, descending, repeats kept.

    The k largest of each (key, bucket) come from a row-number limit, for keys
    that are cut into buckets.  A pass over that small table, sorted by
    key and bucket, gives each bucket the k largest values of the buckets
    before it; the rows, partitioned by (key, bucket) and sorted, are then
    scanned once with ``segmented_top_k``.  Both passes stream Arrow batches
    through ``mapInPandas``, so memory is bounded by the batch size, not by a
    key's rows.
    """
    from eventide.session import ship_package

    ship_package(df.sparkSession)
    keys = list(keys)
    part = keys + [sq.BUCKET]
    b, tasks = sq.spread(df, keys, order_num, width=width)
    wtop = Window.partitionBy(*part).orderBy(F.col(value).desc())
    bucket_top = (b.where(F.col(sq.BUCKET) != sq.WHOLE).select(*part, value).withColumn("_r", F.row_number().over(wtop))
                  .where(F.col("_r") <= k).groupBy(*part).agg(F.collect_list(value).alias("_top")))
    key_fields = list(b.select(*part).schema.fields)
    slot_fields = [T.StructField(f"_top{j}", T.LongType()) for j in range(k)]
    carry_sorted = (bucket_top.repartition(*[F.col(c) for c in keys]) if keys else bucket_top.coalesce(1)) \
        .sortWithinPartitions(*part)
    carry_slots = carry_sorted.mapInPandas(
        _scan_partitions(keys, k, None, None, True, part), T.StructType(key_fields + slot_fields))
    carry = carry_slots.select(*part, F.filter(F.array(*[F.col(f"_top{j}") for j in range(k)]),
                                               lambda x: x != F.lit(_LOW)).alias("_carry"))
    # Empty arrays, since Arrow takes much longer to write a column of null ones.
    rows = b.join(carry, on=part, how="left").withColumn("_carry", F.coalesce("_carry", F.array().cast("array<bigint>")))
    pass_cols = list(dict.fromkeys(list(pass_cols)))
    out_schema = T.StructType([rows.schema[c] for c in pass_cols] + slot_fields)
    cols = list(dict.fromkeys(pass_cols + list(order) + [value, "_carry"] + part))
    ordered = rows.select(*cols).repartition(tasks, *[F.col(c) for c in part]).sortWithinPartitions(*part, *order)
    slots = ordered.mapInPandas(_scan_partitions(part, k, value, "_carry", False, pass_cols), out_schema)
    # Unused slots hold the smallest long; the array keeps only filled ones.
    top = F.filter(F.array(*[F.col(f"_top{j}") for j in range(k)]), lambda x: x != F.lit(_LOW))
    return slots.select(*pass_cols, top.cast(f"array<{_type_of(df, value)}>").alias(out))
