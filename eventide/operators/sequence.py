"""Skew-safe processing of ordered, keyed event sequences.

A window partitioned by key alone sends every row of a key to one task; when
one key holds a large share of the rows (a chatty sensor, a crawler account,
a global running total with no key at all) that task becomes the whole job.
The functions here split each key's ordered rows into *order buckets* --
consecutive ranges of a numeric order column -- and work in two levels:

1. a small per-(key, bucket) summary, built with map-side partial
   aggregation, carries what earlier (or later) buckets contribute;
2. the rows are processed in windows partitioned by (key, bucket) and joined
   with that summary on the same columns, so the large side is shuffled once
   and every later window on (key, bucket) reuses that partitioning.

Buckets are cut by row count (``bucket_cuts``), so that each holds about
``target_rows`` rows even if a single key holds a third of all rows, or one
second nine tenths of them.

Key columns passed here must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
OWN = "_own"
DEFAULT_TARGET_ROWS = 2_000_000
DEFAULT_MAX_BUCKETS = 1 << 20
SEGMENTS = 1000
MOST_CUTS = 32_000
FAN = 32
#: Rows that a task sorts or groups at once; more rows make more tasks, not larger ones.
TASK_ROWS = 500_000
#: The bucket of all rows of a key that is small enough to stay whole.
WHOLE = -1

AggSpec = tuple[str, Column]


def bucket_width(df: DataFrame, order_num: Column, *, target_rows: int = DEFAULT_TARGET_ROWS,
                 min_width: int = 1, max_buckets: int = DEFAULT_MAX_BUCKETS) -> int:
    """Width of an order bucket so that buckets hold about ``target_rows`` rows.

    One small aggregate (row count and two percentiles of the order column)
    sizes the buckets.  The width follows the stretch that holds the middle 98%
    of the rows, so a few stray values -- a device whose clock was reset -- only
    fill buckets of their own.  It never drops below ``min_width`` and never
    yields more than ``max_buckets`` buckets over that stretch.  The width only
    shapes the partitioning; any width gives the same results.
    """
    row = df.agg(F.count(order_num).alias("n"),
                 F.percentile_approx(order_num.cast("long"), [0.01, 0.99], 1000).alias("ends")).first()
    if not row["n"]:
        return max(1, int(min_width))
    lo, hi = row["ends"]
    span = int(hi) - int(lo) + 1
    width = -(-span * int(target_rows) // int(row["n"]))
    return max(width, -(-span // int(max_buckets)), int(min_width), 1)


def bucket_of(order_num: Column, width: int) -> Column:
    """Start of the order bucket holding ``order_num`` (exact integer floor)."""
    w = F.lit(int(width)).cast("long")
    x = order_num.cast("long")
    return (x - F.pmod(x, w)).cast("long")


def add_buckets(df: DataFrame, order_num: Column, width: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(order_num, width))


def bucket_cuts(df: DataFrame, order_num: Column, *, target_rows: int = DEFAULT_TARGET_ROWS) -> list[int]:
    """Where to cut the rows' order so that each stretch holds about ``target_rows`` rows.

    One small aggregate reads quantiles of the order column.  Rows with equal
    values stay together.  Beyond ``SEGMENTS`` stretches, those between
    neighbouring quantiles are cut into equal widths.  Pass the cuts to
    ``bucketed`` to use them again for other rows; they only shape the
    partitioning, and any cuts give the same results.
    """
    shares = [i / SEGMENTS for i in range(1, SEGMENTS)]
    row = df.agg(F.count(order_num).alias("n"), F.percentile_approx(order_num.cast("long"), shares, 10 * SEGMENTS).alias("cuts")).first()
    if not row["n"]:
        return [0]
    buckets = max(2, -(-row["n"] // int(target_rows)))
    quantiles = [int(c) for c in row["cuts"]]
    if buckets <= SEGMENTS:
        return sorted({quantiles[i * SEGMENTS // buckets - 1] for i in range(1, buckets)})
    parts = min(-(-buckets // SEGMENTS), MOST_CUTS // SEGMENTS)
    return sorted({lo + (hi - lo) * k // parts for lo, hi in zip(quantiles, quantiles[1:], strict=False) for k in range(parts)} | {quantiles[-1]})


def cuts_below(x: Column, cuts: Sequence[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``x``: a few comparisons, or a search through tables of tables."""
    if len(cuts) <= FAN:
        return sum((F.coalesce(x >= F.lit(c), F.lit(False)).cast("long") for c in cuts), F.lit(0).cast("long"))
    size = FAN
    while size * FAN < len(cuts):
        size *= FAN
    heads = cuts[::size]
    group = cuts_below(x, heads)
    rest = [cuts[i + 1 : i + size] for i in range(0, len(cuts), size)]
    inner = F.array(*[F.array(*[F.lit(c).cast("long") for c in r]) for r in rest])
    inside = F.coalesce(F.size(F.filter(F.try_element_at(inner, group.cast("int")), lambda c: c <= x)), F.lit(0))
    return F.when(group > 0, (group - 1) * size + 1 + inside).otherwise(F.lit(0)).cast("long")


def bucketed(df: DataFrame, order_num: Column, *, width: int | Sequence[int] | None = None,
             target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """``df`` with a bucket column, of a fixed ``width`` or between cuts (taken from ``df`` by default)."""
    if isinstance(width, int):
        return add_buckets(df, order_num, width)
    cuts = bucket_cuts(df, order_num, target_rows=target_rows) if width is None else width
    return df.withColumn(BUCKET, cuts_below(order_num.cast("long"), cuts))


def task_count(df: DataFrame) -> int:
    """How many tasks to deal the rows of ``df`` to, so that each gets about ``TASK_ROWS``."""
    return max(1, -(-df.count() // TASK_ROWS))


def gathered(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``groups`` to tasks of about ``TASK_ROWS`` rows, to aggregate it by just these columns.

    For groups of few rows each.  Combining them before the shuffle would only
    fill the memory of the tasks that read the rows.
    """
    return df.repartition(task_count(df), *[F.col(c) for c in groups])


def spread(df: DataFrame, keys: Sequence[str], order_num: Column, *, width: int | None = None) -> tuple[DataFrame, int]:
    """``df`` dealt by (key, bucket) to tasks of about ``TASK_ROWS`` rows, and the number of these tasks.

    Only keys with more than half as many rows are cut into buckets; the others
    stay in the bucket ``WHOLE``, so nothing has to be carried between buckets for them.
    With a ``width``, or buckets that ``df`` has already, all keys are cut.
    """
    keys, tasks = list(keys), task_count(df)
    if BUCKET in df.columns:
        cut = df
    elif width is not None or not keys:
        cut = bucketed(df, order_num, width=width, target_rows=TASK_ROWS)
    else:
        large = df.groupBy(*keys).count().where(F.col("count") > TASK_ROWS // 2).select(*keys, F.lit(True).alias("_large"))
        within = cuts_below(order_num.cast("long"), bucket_cuts(df, order_num, target_rows=TASK_ROWS))
        cut = (df.withColumn(BUCKET, within).join(F.broadcast(large), on=keys, how="left")
               .select(*df.columns, F.when(F.col("_large"), F.col(BUCKET)).otherwise(F.lit(WHOLE)).cast("long").alias(BUCKET)))
    return cut.repartition(tasks, *[F.col(c) for c in (*keys, BUCKET)]), tasks


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Mapping[str, AggSpec], *,
         following: bool = False, inclusive: bool = True) -> DataFrame:
    """Running aggregates over each key's ordered rows, across buckets.

    ``aggs`` maps an output column to ``(kind, expression)`` with kind one of
    ``sum``, ``count``, ``max``, ``min``, ``first``, ``last`` (first and last
    skip nulls, by order).  With ``following`` the frame runs from the row to
    the key's end instead of from its start; ``inclusive`` decides whether the
    row itself is in the frame.  ``df`` must carry the bucket column.
    """
    keys, order = list(keys), list(order)
    part = keys + [BUCKET]
    okey = _order_struct(order)

    partial = []
    for name, (kind, expr) in aggs.items():
        if kind == "sum":
            p = F.sum(expr)
        elif kind == "count":
            p = F.count(expr)
        elif kind == "max":
            p = F.max(expr)
        elif kind == "min":
            p = F.min(expr)
        elif kind in ("first", "last"):
            tagged = F.when(expr.isNotNull(), F.struct(okey.alias("o"), expr.alias("v")))
            p = F.min(tagged) if kind == "first" else F.max(tagged)
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
        partial.append(p.alias(f"_sq_p_{name}"))
    summary = df.groupBy(*part).agg(*partial)

    # A frame reaching to the partition's end is recomputed row by row in
    # Spark, so a forward scan runs as a backward scan over the reversed order.
    bucket_order = F.col(BUCKET).desc() if following else F.col(BUCKET)
    ws = _window(keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, (kind, _) in aggs.items():
        p = F.col(f"_sq_p_{name}")
        if kind in ("sum", "count"):
            c = F.sum(p).over(ws)
        elif kind == "max" or kind == "last":
            c = F.max(p).over(ws)
        else:
            c = F.min(p).over(ws)
        if kind in ("first", "last"):
            c = c.getField("v")
        carried.append(c.alias(f"_sq_c_{name}"))
    carry = summary.select(*part, *carried)

    # Windows run on the rows before the join, so they always get their own
    # (key, bucket) exchange; the small carry table joins afterwards.
    row_order = [F.col(c).desc() if following else F.col(c) for c in order]
    wb = Window.partitionBy(*part).orderBy(*row_order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    inner = []
    for name, (kind, expr) in aggs.items():
        if kind == "sum":
            i = F.sum(expr).over(wb)
        elif kind == "count":
            i = F.count(expr).over(wb)
        elif kind == "max":
            i = F.max(expr).over(wb)
        elif kind == "min":
            i = F.min(expr).over(wb)
        elif kind == "first":
            # Earliest in order: on a reversed frame, the frame's last row.
            i = F.last(expr, ignorenulls=True).over(wb) if following else F.first(expr, ignorenulls=True).over(wb)
        else:
            i = F.first(expr, ignorenulls=True).over(wb) if following else F.last(expr, ignorenulls=True).over(wb)
        inner.append(i.alias(f"_sq_i_{name}"))
    rows = df.select("*", *inner).join(carry, on=part, how="inner")

    out = []
    for name, (kind, expr) in aggs.items():
        c, i = F.col(f"_sq_c_{name}"), F.col(f"_sq_i_{name}")
        if kind == "sum":
            v = F.when(c.isNull() & i.isNull(), F.lit(None)).otherwise(
                F.coalesce(c, F.lit(0)) + F.coalesce(i, F.lit(0)))
        elif kind == "count":
            v = (F.coalesce(c, F.lit(0)) + i).cast("long")
        elif kind == "max":
            v = F.greatest(c, i)
        elif kind == "min":
            v = F.least(c, i)
        elif kind == "first":
            v = F.coalesce(i, c) if following else F.coalesce(c, i)
        else:
            v = F.coalesce(c, i) if following else F.coalesce(i, c)
        out.append(v.alias(name))
    return rows.select(*df.columns, *out)


def neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] = (), *,
              prev: int = 0, nxt: int = 0) -> DataFrame:
    """Add ``prev_j`` / ``next_j`` struct columns: the row j steps before or after.

    Each struct holds ``cols`` of that row, or is null when the key has no
    such row.  Rows near a bucket edge take their neighbours from a small halo
    table of the first/last ``k`` rows of the adjacent buckets.

    Also adds ``_pos``, the row's 1-based position within its key, computed in
    the same window pass.  Rows that tie on ``order`` (exact copies) get
    distinct positions; later scans should order by ``_pos`` so every value
    derived for a row refers to the same position.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    part = keys + [BUCKET]
    payload = F.struct(*[F.col(c) for c in cols])
    wb = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order])
    edge = df.select(*part, _order_struct(order).alias("_sq_o"), payload.alias("_sq_v"))

    # Per (key, bucket): row count and the first/last k rows.  One step each
    # way (the common case) is a min/max of (order, payload) structs inside
    # the same partial aggregation as the count; more steps use a row-number
    # limit, which Spark also applies before the shuffle.
    tagged = F.struct(_order_struct(order).alias("_sq_o"), payload.alias("_sq_v"))
    summary = [F.count(F.lit(1)).alias("_sq_cnt")]
    if nxt == 1:
        summary.append(F.array(F.min(tagged)).alias("_sq_first"))
    if prev == 1:
        summary.append(F.array(F.max(tagged)).alias("_sq_last"))
    halo = df.groupBy(*part).agg(*summary)
    ws = _window(keys).orderBy(BUCKET)
    halo = halo.withColumn("_sq_before", F.coalesce(
        F.sum("_sq_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if nxt > 1:
        first = (edge.withColumn("_sq_rn", F.row_number().over(wb.orderBy(F.col("_sq_o"))))
                 .where(F.col("_sq_rn") <= nxt)
                 .groupBy(*part).agg(F.array_sort(F.collect_list(F.struct("_sq_o", "_sq_v"))).alias("_sq_first")))
        halo = halo.join(first, on=part, how="left")
    if prev > 1:
        last = (edge.withColumn("_sq_rn", F.row_number().over(wb.orderBy(F.col("_sq_o").desc())))
                .where(F.col("_sq_rn") <= prev)
                .groupBy(*part).agg(F.array_sort(F.collect_list(F.struct("_sq_o", "_sq_v"))).alias("_sq_last")))
        halo = halo.join(last, on=part, how="left")
    hcols = []
    if nxt:
        hcols.append(F.flatten(F.collect_list("_sq_first").over(ws.rowsBetween(1, nxt))).alias("_sq_nh"))
    if prev:
        hcols.append(F.flatten(F.collect_list("_sq_last").over(ws.rowsBetween(-prev, -1))).alias("_sq_ph"))
    halo = halo.select(*part, "_sq_before", *hcols)

    r = F.row_number().over(wb)
    n = F.count(F.lit(1)).over(wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    inner = [r.alias("_sq_rn"), n.alias("_sq_n")]
    inner += [F.lead(payload, j).over(wb).alias(f"_sq_next_{j}") for j in range(1, nxt + 1)]
    inner += [F.lag(payload, j).over(wb).alias(f"_sq_prev_{j}") for j in range(1, prev + 1)]
    rows = df.select("*", *inner).join(halo, on=part, how="inner")
    extra = []
    for j in range(1, nxt + 1):
        idx = F.greatest(F.col("_sq_rn") + j - F.col("_sq_n"), F.lit(1)).cast("int")
        outside = F.try_element_at(F.col("_sq_nh"), idx).getField("_sq_v")
        extra.append(F.when(F.col("_sq_rn") + j <= F.col("_sq_n"), F.col(f"_sq_next_{j}"))
                     .otherwise(outside).alias(f"next_{j}"))
    for j in range(1, prev + 1):
        idx = -F.greatest(F.lit(j) - F.col("_sq_rn") + 1, F.lit(1)).cast("int")
        outside = F.try_element_at(F.col("_sq_ph"), idx).getField("_sq_v")
        extra.append(F.when(F.col("_sq_rn") - j >= 1, F.col(f"_sq_prev_{j}")).otherwise(outside).alias(f"prev_{j}"))
    extra.append((F.col("_sq_before") + F.col("_sq_rn")).cast("long").alias("_pos"))
    return rows.select(*[c for c in df.columns if c != "_pos"], *extra)


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_pos``: each row's 1-based position within its key's order."""
    return neighbors(df, keys, order)


def time_halo(df: DataFrame, ts_col: str, bound: int, width: int) -> DataFrame:
    """Bucket rows by time and copy each row into the previous bucket as halo.

    A row whose time lies less than ``bound`` after its bucket's start is also
    emitted, flagged ``_own = false``, in the previous bucket, so any window
    partitioned by (key, bucket) sees every row up to ``bound`` past the end of
    its own rows.  Requires ``width >= bound``; at most doubles the rows.
    """
    if width < bound:
        raise ValueError("bucket width must be at least the time bound")
    b = bucket_of(F.col(ts_col), width)
    own = df.withColumn(BUCKET, b).withColumn(OWN, F.lit(True))
    halo = (df.withColumn(BUCKET, b)
            .where(F.col(ts_col) - F.col(BUCKET) < F.lit(bound))
            .withColumn(BUCKET, F.col(BUCKET) - F.lit(int(width)))
            .withColumn(OWN, F.lit(False)))
    return own.unionByName(halo)


def pairs_within(left: DataFrame, right: DataFrame, keys: Sequence[str], ts_col: str, bound: int,
                 width: int, after: Column | None = None) -> DataFrame:
    """Equi-join on ``keys`` of every (left, right) pair with
    ``0 <= right.ts - left.ts < bound``, plus the optional ``after`` condition.

    ``left`` and ``right`` must have distinct column names apart from
    ``keys``.  Both sides are bucketed by time; a right row also joins the
    previous bucket when it lies within ``bound`` of its bucket start, so only
    pairs less than two widths apart meet.  Pass ``width`` equal to ``bound``
    (the smallest allowed) to keep candidates close to the matches.
    """
    lts, rts = f"l_{ts_col}", f"r_{ts_col}"
    width = max(int(width), int(bound))
    lb = left.withColumn(BUCKET, bucket_of(F.col(lts), width))
    rb = time_halo(right, rts, bound, width).drop(OWN)
    cond = (F.col(rts) - F.col(lts) < F.lit(bound)) & (F.col(rts) >= F.col(lts))
    if after is not None:
        cond = cond & after
    return lb.join(rb, on=list(keys) + [BUCKET], how="inner").where(cond).drop(BUCKET)
