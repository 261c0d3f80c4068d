"""Results of the sequence primitives do not depend on how buckets cut the keys."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import sequence as sq

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 9))),
    min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 50))
def test_primitives_are_bucket_invariant(spark, rows, width):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = sq.add_buckets(spark.createDataFrame(data, "k string, t long, i long, v int"), F.col("t"), width)
    aggs = {"s": ("sum", F.col("v").cast("long")), "mn": ("min", F.col("v")), "f": ("first", F.col("v"))}
    scanned = {r.i: (r.s, r.mn, r.f) for r in sq.scan(df, ["k"], ["t", "i"], aggs).collect()}
    near = {r.i: (r._pos, r.prev_2 and r.prev_2.i, r.next_1 and r.next_1.i, r.next_3 and r.next_3.i)
            for r in sq.neighbors(df, ["k"], ["t", "i"], ["i"], prev=2, nxt=3).collect()}
    by_key = {}
    for r in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for rs in by_key.values():
        ids = [r[2] for r in rs]
        for j, r in enumerate(rs):
            vals = [x[3] for x in rs[: j + 1] if x[3] is not None]
            assert scanned[r[2]] == (sum(vals) if vals else None, min(vals) if vals else None,
                                     vals[0] if vals else None)

            def at(d, j=j):
                return ids[j + d] if 0 <= j + d < len(ids) else None
            assert near[r[2]] == (j + 1, at(-2), at(1), at(3))
