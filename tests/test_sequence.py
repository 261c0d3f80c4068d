"""The sequence primitives against plain Python on small made-up sequences."""

import random

from pyspark.sql import functions as F

from eventide.operators import sequence as sq


def _rows(n_keys=4, n=60, seed=3):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_keys):
        t = 0
        for i in range(rnd.randint(1, n)):
            t += rnd.choice([0, 1, 1, 2, 5])
            rows.append((f"k{k}", t, i, rnd.choice([None, 1, 2, 3, 7])))
    return rows


def _by_key(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault(r[0], []).append(r)
    return out


def test_scan_both_directions_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, i long, v int")
    b = sq.add_buckets(df, F.col("t"), 7)
    aggs = {"s": ("sum", F.col("v").cast("long")), "n": ("count", F.col("v")), "mx": ("max", F.col("v")),
            "f": ("first", F.col("v")), "l": ("last", F.col("v"))}
    back = {(r.k, r.i): (r.s, r.n, r.mx, r.f, r.l) for r in sq.scan(b, ["k"], ["t", "i"], aggs).collect()}
    fwd = {(r.k, r.i): (r.s, r.n, r.mx, r.f, r.l)
           for r in sq.scan(b, ["k"], ["t", "i"], aggs, following=True, inclusive=False).collect()}
    for key, rs in _by_key(rows).items():
        for j, r in enumerate(rs):
            pre = [x[3] for x in rs[: j + 1] if x[3] is not None]
            post = [x[3] for x in rs[j + 1:] if x[3] is not None]
            exp_b = (sum(pre) if pre else None, len(pre), max(pre) if pre else None,
                     pre[0] if pre else None, pre[-1] if pre else None)
            exp_f = (sum(post) if post else None, len(post), max(post) if post else None,
                     post[0] if post else None, post[-1] if post else None)
            assert back[(key, r[2])] == exp_b
            assert fwd[(key, r[2])] == exp_f


def test_neighbors_and_positions_across_buckets(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "k string, t long, i long, v int")
    b = sq.add_buckets(df, F.col("t"), 3)
    got = {(r.k, r.i): (r._pos, r.prev_1 and r.prev_1.i, r.prev_2 and r.prev_2.i, r.next_1 and r.next_1.i,
                        r.next_3 and r.next_3.i)
           for r in sq.neighbors(b, ["k"], ["t", "i"], ["i"], prev=2, nxt=3).collect()}
    for key, rs in _by_key(rows).items():
        ids = [r[2] for r in rs]
        for j, i in enumerate(ids):
            def at(d, j=j):
                return ids[j + d] if 0 <= j + d < len(ids) else None
            assert got[(key, i)] == (j + 1, at(-1), at(-2), at(1), at(3))
