"""Watermarks and late-data classification over an arrival-ordered log.

A stream's watermark after a row is the greatest event time seen so far minus
a delay.  Replaying a log in arrival order, each row meets the watermark set
by the rows strictly before it.  That is a running maximum with no key; the
bucketed scan computes it without sending the log through one task.  Exact
copies (same tie column) are not "before" each other: every copy meets the
watermark its first copy met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import sequence as sq


def max_before(df: DataFrame, order: Sequence[str], order_num: Column, value: str, out: str, *,
               tie: str, keys: Sequence[str] = (), width: int | None = None) -> DataFrame:
    """Add ``out``: the maximum ``value`` over rows strictly earlier in ``order``.

    Rows equal in ``order`` (copies sharing ``tie``) are not earlier than each
    other.  Null when no earlier row exists.
    """
    keys = list(keys)
    b = sq.bucketed(df, order_num, width=width)
    m = sq.scan(b, keys, order, {"_m": ("max", F.col(value))}, inclusive=False)
    # A row-based frame counts earlier copies of a row as "before" it.  The
    # copies of one row are peers in ``order``; the first copy's value is the
    # smallest among them, whatever order the copies were visited in, and null if
    # nothing came before it.
    peers = (Window.partitionBy(*keys, sq.BUCKET).orderBy(*[F.col(c) for c in order])
             .rangeBetween(Window.currentRow, Window.currentRow))
    first = F.when(F.count("_m").over(peers) == F.count(F.lit(1)).over(peers), F.min("_m").over(peers))
    return m.select(*df.columns, first.alias(out))


def classify(ts: Column, seen_max: Column, size: int, delay: int, lateness: int) -> Column:
    """'on_time', 'accepted_late' or 'dropped' for a row of a tumbling window.

    The row's window is [s, s + size); with m the greatest earlier event time,
    it is on time when there is no earlier row or m - delay < s + size,
    accepted late when m - delay < s + size + lateness, dropped otherwise.
    """
    start = sq.bucket_of(ts, size)
    wm = seen_max - F.lit(delay)
    return (F.when(seen_max.isNull() | (wm < start + size), F.lit("on_time"))
            .when(wm < start + size + lateness, F.lit("accepted_late"))
            .otherwise(F.lit("dropped")))
