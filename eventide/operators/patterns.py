"""Event-sequence matching on keyed, ordered rows.

A pattern is described by Boolean step conditions evaluated by Spark as
ordinary column expressions.  Every shape below is a composition of the
skew-safe sequence primitives (neighbour lookup, running counts and scans,
time-bounded pairing), so matching runs in the JVM, partitioned by
(key, order bucket), and all overlapping matches are returned.

Each function takes the rows already filtered to those taking part, the key
columns, the order columns (first one numeric: the event time), and returns
one row per match with the seqs of each step's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators import sequence as sq


def _prepared(df: DataFrame, order: Sequence[str], width: int | None) -> DataFrame:
    if sq.BUCKET in df.columns:
        return df
    return sq.bucketed(df, F.col(order[0]), width=width)


def next_outcomes(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                  start: Column, then: Column, within: int | None, cols: Sequence[str], *,
                  width: int | None = None) -> DataFrame:
    """``begin(start).next(then).within(bound)`` with timeouts.

    Every row satisfying ``start`` is judged by the very next row of its key:
    ``matched`` if that row satisfies ``then`` and comes less than ``within``
    after it; ``timeout`` if there is no next row or it comes ``within`` or
    more later; otherwise the attempt is dropped.  With ``within`` None there
    is no bound and a missing next row is a timeout.  Returns the key, ``a`` and
    ``b`` structs of ``cols`` (``b`` null on timeouts) and ``status``.
    """
    cols = list(dict.fromkeys(list(cols) + [ts]))
    base = _prepared(df.withColumn("_then", then).withColumn("_start", start), order, width)
    nb = sq.neighbors(base, keys, order, cols + ["_then"], nxt=1)
    nxt = F.col("next_1")
    gap = nxt.getField(ts) - F.col(ts)
    in_time = F.lit(True) if within is None else gap < F.lit(within)
    status = (F.when(nxt.isNull(), F.lit("timeout"))
              .when(~in_time, F.lit("timeout"))
              .when(nxt.getField("_then"), F.lit("matched")))
    a = F.struct(*[F.col(c) for c in cols])
    b = F.when(status == "matched", F.struct(*[nxt.getField(c).alias(c) for c in cols]))
    return (nb.where(F.col("_start"))
            .select(*keys, a.alias("a"), b.alias("b"), status.alias("status"))
            .where(F.col("status").isNotNull()))


def runs_within(df: DataFrame, keys: Sequence[str], ts: str, bound: int, cols: Sequence[str], *,
                min_len: int, width: int | None = None, group: str | None = None,
                max_len: int | None = None) -> DataFrame:
    """Every stretch of consecutive rows i..j (by ``_pos``) of ``df`` with
    ``ts_j - ts_i < bound`` and ``min_len <= j - i + 1 (<= max_len)``.

    ``df`` carries ``_pos``, the rows' consecutive positions within their key.
    With ``group``, a stretch may not cross a change of that column.  Rows are
    bucketed by time with a halo of ``bound``, so each start sees every row it
    can reach in one window partition.  A ``width`` equal to ``bound`` keeps
    partitions small even for a busy key.  Returns keys, ``rows`` (array of
    structs of ``cols`` in order), ``first_ts`` and ``last_ts``.
    """
    keys = list(keys)
    if width is None:
        width = sq.bucket_width(df, F.col(ts), min_width=bound)
    w = max(int(width), int(bound))
    payload = list(dict.fromkeys(["_pos", ts] + list(cols) + ([group] if group else [])))
    halo = sq.time_halo(df, ts, bound, w)
    wr = (Window.partitionBy(*keys, sq.BUCKET).orderBy(F.col(ts))
          .rangeBetween(Window.currentRow, bound - 1))
    coll = F.collect_list(F.struct(*[F.col(c) for c in payload])).over(wr)
    starts = halo.withColumn("_ahead", coll).where(F.col(sq.OWN))
    later = F.filter("_ahead", lambda x: (x["_pos"] > F.col("_pos")) &
                     (F.lit(True) if group is None else x[group] == F.col(group)))
    starts = starts.withColumn("_ahead", F.array_sort(later))
    own = F.struct(*[F.col(c) for c in payload])
    lo = max(min_len - 1, 1)
    hi = F.size("_ahead") if max_len is None else F.least(F.size("_ahead"), F.lit(max_len - 1))
    ext = starts.where(hi >= lo).withColumn("_k", F.explode(F.sequence(F.lit(lo), hi)))
    rows = F.concat(F.array(own), F.slice("_ahead", 1, F.col("_k")))
    out = ext.select(*keys, rows.alias("rows"), F.col(ts).alias("first_ts"),
                     F.element_at(rows, -1).getField(ts).alias("last_ts"))
    if min_len <= 1:
        single = df.select(*keys, F.array(own).alias("rows"), F.col(ts).alias("first_ts"), F.col(ts).alias("last_ts"))
        out = out.unionByName(single)
    return out


# ----------------------------------------------------------------------------
# Pattern shapes with arbitrary step conditions.  ``df`` carries the bucket
# column (see ``sequence.bucketed``) bucketing the first order column; every
# function returns the key columns plus ``a`` (array of structs of ``cols``
# for the first step) and, for two-step shapes, ``b``.

def _rows(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def single(df: DataFrame, keys: Sequence[str], cond: Column, cols: Sequence[str]) -> DataFrame:
    """``begin(a).where(cond)``: every matching row alone."""
    return df.where(cond).select(*keys, F.array(_rows(cols)).alias("a"))


def strict_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], a: Column, b: Column,
                cols: Sequence[str], *, ts: str | None = None, within: int | None = None) -> DataFrame:
    """``a`` immediately followed by ``b`` (the very next row), optionally with
    ``b.ts - a.ts < within``."""
    cols = list(dict.fromkeys(list(cols) + ([ts] if ts else [])))
    nb = sq.neighbors(df.withColumn("_b_ok", b), keys, order, cols + ["_b_ok"], nxt=1)
    ok = a & F.coalesce(F.col("next_1._b_ok"), F.lit(False))
    if within is not None:
        ok = ok & (F.col(f"next_1.{ts}") - F.col(ts) < within)
    nxt = F.struct(*[F.col(f"next_1.{c}").alias(c) for c in cols])
    return nb.where(ok).select(*keys, F.array(_rows(cols)).alias("a"), F.array(nxt).alias("b"))


def not_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], a: Column, b: Column,
             cols: Sequence[str]) -> DataFrame:
    """``a`` whose next row exists and does not satisfy ``b``."""
    nb = sq.neighbors(df.withColumn("_b_ok", b), keys, order, ["_b_ok"], nxt=1)
    ok = a & F.col("next_1").isNotNull() & ~F.coalesce(F.col("next_1._b_ok"), F.lit(False))
    return nb.where(ok).select(*keys, F.array(_rows(cols)).alias("a"))


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], a: Column, b: Column,
                cols: Sequence[str]) -> DataFrame:
    """``a`` with the first later row satisfying ``b``, skipping other rows."""
    pos = sq.positions(df, keys, order)
    first_b = sq.scan(pos, keys, ["_pos"], {"_nb": ("first", F.when(b, _rows(cols)))},
                      following=True, inclusive=False)
    return first_b.where(a & F.col("_nb").isNotNull()).select(
        *keys, F.array(_rows(cols)).alias("a"), F.array("_nb").alias("b"))


def followed_by_any(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, a: Column, b: Column,
                    cols: Sequence[str], within: int) -> DataFrame:
    """``a`` with every later row satisfying ``b`` less than ``within`` after it."""
    cols = list(dict.fromkeys(list(cols) + [ts]))
    pos = sq.positions(df, keys, order).withColumn("_a_ok", a).withColumn("_b_ok", b)
    left = pos.where("_a_ok").select(*keys, F.col("_pos").alias("l_pos"), F.col(ts).alias(f"l_{ts}"),
                                     _rows(cols).alias("l_row"))
    right = pos.where("_b_ok").select(*keys, F.col("_pos").alias("r_pos"), F.col(ts).alias(f"r_{ts}"),
                                      _rows(cols).alias("r_row"))
    pairs = sq.pairs_within(left, right, keys, ts, within, within, after=F.col("r_pos") > F.col("l_pos"))
    return pairs.select(*keys, F.array("l_row").alias("a"), F.array("r_row").alias("b"))


def times(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column, cols: Sequence[str],
          lo: int, hi: int, *, consecutive: bool = False) -> DataFrame:
    """Every run of ``lo`` to ``hi`` rows satisfying ``cond``; other rows are
    skipped between them unless ``consecutive``, which requires adjacent rows."""
    if consecutive:
        nb = sq.neighbors(df.withColumn("_ok", cond), keys, order, list(cols) + ["_ok"], nxt=hi - 1)
        out = []
        for n in range(lo, hi + 1):
            steps = [F.col(f"next_{j}") for j in range(1, n)]
            ok = F.col("_ok")
            for s in steps:
                ok = ok & F.coalesce(s.getField("_ok"), F.lit(False))
            rows = F.array(_rows(cols), *[F.struct(*[s.getField(c).alias(c) for c in cols]) for s in steps])
            out.append(nb.where(ok).select(*keys, rows.alias("a")))
    else:
        nb = sq.neighbors(df.where(cond), keys, order, list(cols), nxt=hi - 1)
        out = []
        for n in range(lo, hi + 1):
            steps = [F.col(f"next_{j}") for j in range(1, n)]
            present = F.lit(True)
            for s in steps:
                present = present & s.isNotNull()
            out.append(nb.where(present).select(*keys, F.array(_rows(cols), *steps).alias("a")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def combinations(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, cond: Column,
                 cols: Sequence[str], within: int) -> DataFrame:
    """Every ordered pair of rows satisfying ``cond`` less than ``within`` apart,
    other rows skipped (``times(2).allowCombinations()``)."""
    return followed_by_any(df, keys, order, ts, cond, cond, cols, within).select(
        *keys, F.concat("a", "b").alias("a"))


def until(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, cond: Column, stop: Column,
          cols: Sequence[str], lo: int, within: int) -> DataFrame:
    """Runs of at least ``lo`` rows satisfying ``cond`` (others skipped) that
    do not cross a ``stop`` row, spanning less than ``within``.  Stop rows
    belong to no match."""
    pos = sq.positions(df.withColumn("_stop", stop), keys, order)
    seg = sq.scan(pos, keys, ["_pos"], {"_seg": ("sum", F.col("_stop").cast("long"))})
    eligible = seg.where(cond & ~F.col("_stop")).withColumnRenamed("_pos", "_fpos").drop(sq.BUCKET)
    eligible = sq.positions(sq.add_buckets(eligible, F.col(ts), within), keys, ["_fpos"])
    runs = runs_within(eligible.drop(sq.BUCKET), keys, ts, within, list(cols), min_len=lo, group="_seg",
                       width=within)
    return runs.select(*keys, F.transform("rows", lambda r: F.struct(*[r[c].alias(c) for c in cols])).alias("a"))


def optional_then(df: DataFrame, keys: Sequence[str], order: Sequence[str], a: Column, n: int, b: Column,
                  cols: Sequence[str]) -> DataFrame:
    """``a.times(n).optional()`` then directly ``b``: ``n`` rows satisfying ``a``
    (others skipped) whose last is immediately followed by a ``b`` row; and,
    without the optional step, every ``b`` row alone (``a`` empty)."""
    pos = sq.neighbors(df.withColumn("_b_ok", b), keys, order, list(cols) + ["_b_ok"], nxt=1)
    pos = pos.withColumnRenamed("next_1", "_after").withColumnRenamed("_pos", "_fpos")
    picked = pos.where(a).select(*keys, *cols, "_after", "_fpos", sq.BUCKET)
    steps = sq.neighbors(picked, keys, ["_fpos"], list(cols) + ["_after"], nxt=n - 1)
    last = F.col(f"next_{n - 1}") if n > 1 else F.struct(*[F.col(c) for c in cols], F.col("_after").alias("_after"))
    ok = F.coalesce(last.getField("_after").getField("_b_ok"), F.lit(False))
    a_rows = F.array(_rows(cols), *[F.struct(*[F.col(f"next_{j}.{c}").alias(c) for c in cols]) for j in range(1, n)])
    b_row = F.struct(*[last.getField("_after").getField(c).alias(c) for c in cols])
    with_step = steps.where(ok).select(*keys, a_rows.alias("a"), F.array(b_row).alias("b"))
    alone = df.where(b).select(*keys, F.array().cast(with_step.schema["a"].dataType).alias("a"),
                               F.array(_rows(cols)).alias("b"))
    return with_step.unionByName(alone)


def pair_twice(df: DataFrame, keys: Sequence[str], order: Sequence[str], a: Column, b: Column,
               cols: Sequence[str]) -> DataFrame:
    """The group ``(a, directly b)`` twice: the second pair starts at the first
    ``a`` row after the first pair's ``b`` row, and its very next row must be
    ``b``.  Returns ``a`` (both ``a`` rows) and ``b`` (both ``b`` rows)."""
    base = sq.neighbors(df.withColumn("_a_ok", a).withColumn("_b_ok", b), keys, order, list(cols) + ["_b_ok"],
                        nxt=1).withColumnRenamed("next_1", "_n1")
    is_pair = F.col("_a_ok") & F.coalesce(F.col("_n1._b_ok"), F.lit(False))
    start = F.when(F.col("_a_ok"), F.struct(_rows(cols).alias("r"), F.col("_n1").alias("n"), is_pair.alias("ok")))
    nxt_a = sq.scan(base, keys, ["_pos"], {"_na": ("first", start)}, following=True, inclusive=False)
    # The first a row after the b row is the one the b row's scan found.
    second = sq.neighbors(nxt_a.withColumnRenamed("_pos", "_fpos"), keys, ["_fpos"], ["_na"], nxt=1)
    p2 = F.col("next_1._na")
    hit = second.where(is_pair & F.coalesce(p2.getField("ok"), F.lit(False)))
    def strip(s: Column) -> Column:
        return F.struct(*[s.getField(c).alias(c) for c in cols])

    return hit.select(*keys, F.array(_rows(cols), p2.getField("r")).alias("a"),
                      F.array(strip(F.col("_n1")), strip(p2.getField("n"))).alias("b"))
