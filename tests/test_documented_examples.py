"""The documented example results, reproduced on our own small sensor rows.

Six made-up readings of two sensors, one per second:
line 1 s1 t=1 vc=10, line 2 s1 t=2 vc=20, line 3 s2 t=3 vc=30,
line 4 s1 t=4 vc=40, line 5 s2 t=5 vc=50, line 6 s1 t=6 vc=60.
Patterns run unkeyed (one constant key), as in the examples.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import patterns, running, windows
from eventide.operators import sequence as sq

ROWS = [(1, "s1", 1, 10), (2, "s1", 2, 20), (3, "s2", 3, 30), (4, "s1", 4, 40), (5, "s2", 5, 50), (6, "s1", 6, 60)]
BASE = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def sensor_rows(spark):
    rows = [(line, sid, ts, vc, BASE + dt.timedelta(seconds=line), "all") for line, sid, ts, vc in ROWS]
    df = spark.createDataFrame(rows, "line long, id string, ts long, vc int, arrived_at timestamp, k string")
    return sq.add_buckets(df, F.col("ts"), 2)


def lines(df, col="a"):
    return sorted(tuple(x.line for x in r[col]) for r in df.collect())


def pairs(df):
    return sorted((tuple(x.line for x in r.a), tuple(x.line for x in r.b)) for r in df.collect())


K, ORDER, COLS = ["k"], ["ts", "line"], ["line", "ts"]


def s1():
    return F.col("id") == "s1"


def test_running_values(sensor_rows):
    b = sq.add_buckets(sensor_rows, F.col("ts"), 2)
    out = running.running(b, ["id"], ORDER, F.col("ts"), {"s": ("sum", F.col("vc").cast("long")),
                                                           "m": ("max", F.col("vc")), "f": ("first", F.col("ts"))})
    got = {r.line: (r.s, r.m, r.f) for r in out.collect()}
    assert [got[i][0] for i in (1, 2, 4, 6)] == [10, 30, 70, 130] and [got[i][0] for i in (3, 5)] == [30, 80]
    assert got[6][1:] == (60, 1)
    top = running.top_k_so_far(b, ["id"], ORDER, F.col("ts"), "vc", "top", 3, ["line"])
    last = {r.line: r.top for r in top.collect()}
    assert last[6] == [60, 40, 20] and last[5] == [50, 30]


def test_jump_alerts(sensor_rows):
    nb = sq.neighbors(sensor_rows, ["id"], ORDER, ["vc"], prev=1)
    alerts = nb.where(F.abs(F.col("vc") - F.coalesce(F.col("prev_1.vc"), F.lit(0))) > 10)
    assert sorted(r.line for r in alerts.collect()) == [3, 4, 5, 6]


def test_windows(sensor_rows):
    df = sensor_rows.withColumn("t", F.timestamp_seconds("ts"))
    counts = windows.time_windows(df, ["id"], F.col("t"), "5 seconds", None, [F.count(F.lit(1)).alias("n")])
    got = sorted((r.id, r.window.start.second, r.n) for r in counts.collect())
    assert got == [("s1", 0, 3), ("s1", 5, 1), ("s2", 0, 1), ("s2", 5, 1)]
    slide = windows.sliding_count_windows(sensor_rows, ["id"], ORDER, F.col("ts"), 5, 2, "vc", ["line", "id"])
    assert sorted((r.id, r.value_sum) for r in slide.collect()) == [("s1", 30), ("s1", 130), ("s2", 80)]


def test_single_and_conditions(sensor_rows):
    assert lines(patterns.single(sensor_rows, K, s1(), COLS)) == [(1,), (2,), (4,), (6,)]
    cond = (s1() & (F.col("vc") > 30)) | (F.col("ts") > 3)
    assert lines(patterns.single(sensor_rows, K, cond, COLS)) == [(4,), (5,), (6,)]


def test_contiguity(sensor_rows):
    assert pairs(patterns.strict_next(sensor_rows, K, ORDER, s1(), s1(), COLS)) == [((1,), (2,))]
    assert lines(patterns.not_next(sensor_rows, K, ORDER, s1(), s1(), COLS)) == [(2,), (4,)]
    assert pairs(patterns.followed_by(sensor_rows, K, ORDER, s1(), s1(), COLS)) == [((1,), (2,)), ((2,), (4,)),
                                                                               ((4,), (6,))]
    any_pairs = pairs(patterns.followed_by_any(sensor_rows, K, ORDER, "ts", s1(), s1(), COLS, 1000))
    assert any_pairs == [((1,), (2,)), ((1,), (4,)), ((1,), (6,)), ((2,), (4,)), ((2,), (6,)), ((4,), (6,))]


def test_loops(sensor_rows):
    assert lines(patterns.times(sensor_rows, K, ORDER, s1(), COLS, 2, 2)) == [(1, 2), (2, 4), (4, 6)]
    assert lines(patterns.times(sensor_rows, K, ORDER, s1(), COLS, 2, 4)) == \
        sorted([(1, 2), (2, 4), (4, 6), (1, 2, 4), (2, 4, 6), (1, 2, 4, 6)])
    assert lines(patterns.times(sensor_rows, K, ORDER, s1(), COLS, 3, 4)) == [(1, 2, 4), (1, 2, 4, 6), (2, 4, 6)]
    assert lines(patterns.times(sensor_rows, K, ORDER, s1(), COLS, 2, 2, consecutive=True)) == [(1, 2)]
    assert lines(patterns.combinations(sensor_rows, K, ORDER, "ts", s1(), COLS, 1000)) == \
        [(1, 2), (1, 4), (1, 6), (2, 4), (2, 6), (4, 6)]


def test_within_tie_order(spark):
    # Lines 2 and 3 share a time: the order puts line 2 first, so only (3/4)
    # is an s1-then-s2 pair less than 2 s apart.
    rows = [(1, "s2", 1, 0), (2, "s2", 3, 0), (3, "s1", 3, 0), (4, "s2", 4, 0)]
    df = spark.createDataFrame([r + ("all",) for r in rows], "line long, id string, ts long, vc int, k string")
    df = sq.add_buckets(df, F.col("ts"), 2)
    got = pairs(patterns.strict_next(df, K, ORDER, F.col("id") == "s1", F.col("id") == "s2", COLS,
                                     ts="ts", within=2))
    assert got == [((3,), (4,))]


# Second made-up set, in milliseconds: s1 at 1, 2, 4, 5 s with 10, 20, 40, 50
# and s2 at 3 and 6 s with 30 and 60.
TABLE_ROWS = [(1, "s1", 1000, 10), (2, "s1", 2000, 20), (3, "s2", 3000, 30), (4, "s1", 4000, 40),
              (5, "s1", 5000, 50), (6, "s2", 6000, 60)]


@pytest.fixture(scope="module")
def table_rows(spark):
    rows = [(line, sid, ts, vc, BASE + dt.timedelta(seconds=line)) for line, sid, ts, vc in TABLE_ROWS]
    return spark.createDataFrame(rows, "line long, id string, ts long, vc int, arrived_at timestamp")


def _sums(df):
    return sorted((r.id, r.window.start.second, r.window.end.second, r.s) for r in df.collect())


def test_table_windows(table_rows):
    df = table_rows.withColumn("t", F.timestamp_millis("ts"))
    agg = [F.sum("vc").alias("s")]
    assert _sums(windows.time_windows(df, ["id"], F.col("t"), "3 seconds", None, agg)) == \
        [("s1", 0, 3, 30), ("s1", 3, 6, 90), ("s2", 3, 6, 30), ("s2", 6, 9, 60)]
    assert _sums(windows.time_windows(df, ["id"], F.col("t"), "3 seconds", "2 seconds", agg)) == \
        [("s1", 0, 3, 30), ("s1", 2, 5, 60), ("s1", 4, 7, 90), ("s2", 2, 5, 30), ("s2", 4, 7, 60), ("s2", 6, 9, 60)]
    sessions = windows.sessions(table_rows, ["id"], "ts", 2000, agg)
    assert sorted((r.id, r.window_start, r.window_end, r.s) for r in sessions.collect()) == \
        [("s1", 1000, 7000, 120), ("s2", 3000, 5000, 30), ("s2", 6000, 8000, 60)]
    counts = windows.count_windows(table_rows.withColumnRenamed("line", "seq"), ["id"], ["ts", "seq"],
                                   F.col("ts"), 2, "vc")
    assert sorted((r.id, r.value_sum) for r in counts.collect()) == [("s1", 30), ("s1", 90), ("s2", 90)]


def test_table_sum_changelog(table_rows):
    from eventide.plans.feed import changelog
    rows = table_rows.withColumnRenamed("id", "sensor_id")
    changes = changelog(rows, "sensor_id", ["arrived_at", "line"], "vc", ["line"]).collect()
    adds = [r for r in changes if r.is_add]
    assert len(adds) == 6 and len(changes) - len(adds) == 4
    final = {}
    for r in sorted(adds, key=lambda r: r.line):
        final[r.sensor_id] = r.vc_sum
    assert final == {"s1": 120, "s2": 90}


def test_until_optional_group(sensor_rows):
    stop = F.col("vc") >= 40
    got = lines(patterns.until(sensor_rows, K, ORDER, "ts", s1(), stop, COLS, 2, 1_000_000))
    assert got == [(1, 2)]
    opt = sorted((tuple(x.line for x in r.a), tuple(x.line for x in r.b))
                 for r in patterns.optional_then(sensor_rows, K, ORDER, s1(), 2, F.col("id") == "s2", COLS).collect())
    assert opt == [((), (3,)), ((), (5,)), ((1, 2), (3,)), ((2, 4), (5,))]
    assert pairs(patterns.pair_twice(sensor_rows, K, ORDER, s1(), F.col("id") == "s2", COLS)) == [((2, 4), (3, 5))]


def test_timeouts(sensor_rows):
    out = patterns.next_outcomes(sensor_rows, K, ORDER, "ts", s1(), F.col("id") == "s2", 2, ["line"])
    got = sorted((r.a.line, r.b.line if r.b else None, r.status) for r in out.collect())
    # s1 at 2 s is followed by s2 at 3 s (matched); s1 at 4 s by s2 at 5 s;
    # s1 at 6 s has no next row (timeout); s1 at 1 s is followed by s1 (dropped).
    assert got == [(2, 3, "matched"), (4, 5, "matched"), (6, None, "timeout")]
