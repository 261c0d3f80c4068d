"""Joins the event jobs need beyond Spark's equi-join.

``control_asof_join`` applies the latest control value to each data row, with a
tagged union of both sides and a bucketed carry-forward scan, whatever their sizes.

``match_once_join`` pairs rows of two sides per key in arrival order where a
row consumes the waiting row of the other side, or waits, replacing a waiting
row of its own side.  In a key's order, flag each row whose side differs from
the previous row's; in each unbroken run of flagged rows, the 1st, 3rd, 5th...
match their predecessor.  That needs a lag, a running count and a running
maximum -- all skew-safe sequence primitives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import sequence as sq


def control_asof_join(data: DataFrame, control: DataFrame, ts: str, control_id: str, value: str) -> DataFrame:
    """Add ``value`` of the control row with the greatest ``ts`` not after each
    data row's ``ts`` (ties: greatest ``control_id``), and ``_applied`` (false
    when no control row applies).  Both ``ts`` columns are numeric epochs.
    """
    ctl = control.select(F.col(ts).alias("_cts"), F.col(control_id).alias("_cid"),
                         F.col(value).alias("_cval"))
    d = data.withColumn("_kind", F.lit(1)).withColumn("_cid", F.lit(None).cast("long")) \
        .withColumn("_cts", F.col(ts)).withColumn("_ctl", F.lit(None).cast(f"struct<_cval:{ctl.schema['_cval'].dataType.simpleString()}>"))
    c = ctl.select("_cts", "_cid", F.struct("_cval").alias("_ctl"), F.lit(0).alias("_kind"))
    for col in data.columns:
        c = c.withColumn(col, F.lit(None).cast(data.schema[col].dataType))
    both = d.unionByName(c.select(*d.columns))
    b = sq.bucketed(both, F.col("_cts"))
    res = sq.scan(b, [], ["_cts", "_kind", "_cid"], {"_last": ("last", F.col("_ctl"))})
    return (res.where(F.col("_kind") == 1)
            .select(*data.columns, F.col("_last._cval").alias(value), F.col("_last").isNotNull().alias("_applied")))


def match_once_join(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str],
                    left_cols: Sequence[str], right_cols: Sequence[str], *, width: int | None = None) -> DataFrame:
    """Pair rows of ``left`` and ``right`` per key, each row matching at most once.

    Both inputs carry ``keys`` and the ``order`` columns (first one numeric);
    ``order`` should put the side that wins ties first via a ``_side`` column
    (0 for left, 1 for right) that this function adds after the first order
    column.  Returns keys, ``l`` (struct of ``left_cols``) and ``r`` (struct of
    ``right_cols``) per match.
    """
    keys = list(keys)
    lcols, rcols = list(left_cols), list(right_cols)
    tagged_l = left.select(*keys, *order, F.lit(0).alias("_side"),
                           F.struct(*[F.col(c) for c in lcols]).alias("_l"),
                           F.lit(None).cast(right.select(F.struct(*rcols)).schema[0].dataType).alias("_r"))
    tagged_r = right.select(*keys, *order, F.lit(1).alias("_side"),
                            F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_l"),
                            F.struct(*[F.col(c) for c in rcols]).alias("_r"))
    both = tagged_l.unionByName(tagged_r)
    seq_order = [order[0], "_side", *order[1:], "_l", "_r"]
    b = sq.bucketed(both, F.col(order[0]), width=width)
    nb = sq.neighbors(b, keys, seq_order, ["_side", "_l", "_r"], prev=1)
    flag = nb.withColumn("_flip", F.col("prev_1").isNotNull() & (F.col("prev_1._side") != F.col("_side")))
    z = sq.scan(flag, keys, ["_pos"], {"_z": ("max", F.when(~F.col("_flip"), F.col("_pos")))})
    hit = z.where(F.col("_flip") & (((F.col("_pos") - F.col("_z")) % 2) == 1))
    lv = F.when(F.col("_side") == 0, F.col("_l")).otherwise(F.col("prev_1._l"))
    rv = F.when(F.col("_side") == 1, F.col("_r")).otherwise(F.col("prev_1._r"))
    return hit.select(*keys, lv.alias("l"), rv.alias("r"))
