"""Keyed time, session and count windows.

Tumbling and sliding windows use ``F.window``, which works unchanged on batch
and streaming DataFrames and aggregates with map-side combine.  Batch session
windows are computed as gaps-and-islands over the bucketed sequence instead of
``F.session_window``: the latter merges sessions in one task per key, which a
key holding a large share of the rows would overwhelm.  Count windows number
each key's rows with the bucketed running count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import sequence as sq


def event_time_ms(col: str) -> Column:
    """Epoch milliseconds as a timestamp, for time windows and watermarks."""
    return F.timestamp_millis(F.col(col))


def window_bounds_ms(window: Column) -> tuple[Column, Column]:
    return F.unix_millis(window.getField("start")), F.unix_millis(window.getField("end"))


def window_micros(spark: SparkSession, size: str) -> int:
    """Microseconds in a window's ``size``, such as "5 seconds", as ``F.window`` reads it."""
    bounds = "SELECT window(timestamp_micros(0), :size) AS w"
    return spark.sql(f"SELECT unix_micros(w.end) - unix_micros(w.start) FROM ({bounds})", args={"size": size}).first()[0]


def time_windows(df: DataFrame, keys: Sequence[str], time: Column, size: str, slide: str | None,
                 aggs: Sequence[Column], *, sparse: bool = False) -> DataFrame:
    """Aggregate per key and tumbling (``slide`` None) or sliding time window.

    Returns the keys, a ``window`` struct (start, end) and the aggregates;
    windows without rows are not produced.  Say ``sparse`` for a batch whose
    windows hold few rows each, so that memory doesn't follow their number.
    """
    w = F.window(time, size, slide) if slide else F.window(time, size)
    if sparse:
        return sq.gathered(df.withColumn("window", w), [*keys, "window"]).groupBy(*keys, "window").agg(*aggs)
    return df.groupBy(*keys, w.alias("window")).agg(*aggs)


def sessions(df: DataFrame, keys: Sequence[str], time_num: str, gap: int, aggs: Sequence[Column], *,
             width: int | None = None, end_col: Column | None = None) -> DataFrame:
    """Sessions per key: a row more than ``gap`` after the previous row's
    session end starts a new session; rows exactly ``gap`` apart share one.

    With ``end_col`` each row covers [time, end_col] and sessions chain
    overlapping or touching intervals (a per-row dynamic gap).  Returns keys,
    ``window_start`` (first time), ``window_end`` (latest covered end) and the
    aggregates.
    """
    keys = list(keys)
    end = end_col if end_col is not None else F.col(time_num) + F.lit(gap)
    b, tasks = sq.spread(df.withColumn("_end", end), keys, F.col(time_num), width=width)
    bounds = [F.min(time_num).alias("window_start"), F.max("_end").alias("window_end"), *aggs]

    # Keys in a single bucket need nothing carried.
    part = keys + [sq.BUCKET]
    w = Window.partitionBy(*part).orderBy(time_num)
    reached = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    whole = b.where(F.col(sq.BUCKET) == sq.WHOLE).withColumn("_reach", reached)
    start = F.when(F.col("_reach").isNull() | (F.col(time_num) > F.col("_reach")), F.col(time_num))
    whole = whole.withColumn("_session", F.max(start).over(w))

    rows = sq.positions(b.where(F.col(sq.BUCKET) != sq.WHOLE), keys, [time_num])
    reach = sq.scan(rows, keys, ["_pos"], {"_reach": ("max", F.col("_end"))}, inclusive=False)
    flagged = reach.withColumn("_new", (F.col("_reach").isNull() | (F.col(time_num) > F.col("_reach")))
                                       .cast("int"))
    numbered = sq.scan(flagged, keys, ["_pos"], {"_session": ("sum", F.col("_new"))})

    # Only a bucket's first and last session can reach into other buckets.  These are few but may be
    # long, so they are summed up before the shuffle.  Of the others there may be nearly as many as
    # rows, so they are dealt to as many tasks as the rows before they are summed up.
    bucket = Window.partitionBy(*part)
    numbered = numbered.withColumns({"_first": F.min("_session").over(bucket), "_last": F.max("_session").over(bucket)})
    inside = (F.col("_session") > F.col("_first")) & (F.col("_session") < F.col("_last"))
    across = numbered.where(~inside).groupBy(*keys, "_session").agg(*bounds)
    cols = [*b.columns, "_session"]
    within = whole.select(*cols).unionByName(numbered.where(inside).select(*cols)).repartition(tasks, *part, "_session")
    within = within.groupBy(*part, "_session").agg(*bounds)
    return within.drop(sq.BUCKET, "_session").unionByName(across.drop("_session"))


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], order_num: Column,
                  size: int, value: str, *, width: int | None = None) -> DataFrame:
    """Tumbling windows of ``size`` rows per key; only full windows are emitted.

    Returns keys, ``first_seq``/``last_seq`` of the window's first and last row
    and ``vc_sum``-style ``sum`` of ``value`` as ``value_sum``.
    """
    b = sq.bucketed(df, order_num, width=width)
    n = sq.scan(b, keys, order, {"_n": ("count", F.lit(1))})
    grouped = n.groupBy(*keys, F.floor((F.col("_n") - 1) / size).alias("_w")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by("seq", "_n").alias("first_seq"),
        F.max_by("seq", "_n").alias("last_seq"), F.sum(value).alias("value_sum"))
    return grouped.where(F.col("_rows") == size).drop("_w", "_rows")


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], order_num: Column,
                          size: int, slide: int, value: str, cols: Sequence[str], *,
                          width: int | None = None) -> DataFrame:
    """Every ``slide``-th row of a key fires a window over its last ``size`` rows.

    Returns the firing row's ``cols``, the running row number ``_n``, the sum
    of ``value`` over the window and ``oldest``, a struct of the window's
    oldest row.
    """
    b = sq.bucketed(df, order_num, width=width)
    payload = list(dict.fromkeys(list(cols) + [value]))
    n = sq.neighbors(b, keys, order, payload, prev=size - 1).withColumnRenamed("_pos", "_n")
    prevs = [F.col(f"prev_{j}") for j in range(1, size)]
    total = F.col(value).cast("long")
    for p in prevs:
        total = total + F.coalesce(p.getField(value).cast("long"), F.lit(0))
    own = F.struct(*[F.col(c) for c in payload])
    oldest = F.coalesce(*reversed(prevs), own)
    return (n.where(F.col("_n") % slide == 0)
            .select(*cols, "_n", total.alias("value_sum"), oldest.alias("oldest")))
