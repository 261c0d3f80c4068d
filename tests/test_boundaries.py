"""Boundary cases on small made-up sensor rows."""

import datetime as dt

import numpy as np

import pytest
from pyspark.sql import functions as F

from eventide.operators import joins, lateness, running, windows
from eventide.operators import sequence as sq
from eventide.plans import lateness as lt
from eventide.plans import sensors

BASE = dt.datetime(2026, 3, 2)
SCHEMA = "seq long, sensor_id string, ts long, vc int, arrived_at timestamp"


def readings(spark, rows):
    """rows: (seq, sensor, ts_ms, vc, arrival seconds after BASE)."""
    return spark.createDataFrame([(a, b, c, d, BASE + dt.timedelta(seconds=e)) for a, b, c, d, e in rows], SCHEMA)


def test_lateness_sequence(spark):
    # Event times 101, 108, 102, 110, 103 s arrive in that order; 5 s windows,
    # 3 s delay, 2 s allowed lateness.
    times = [101, 108, 102, 110, 103]
    df = readings(spark, [(i, "s", t * 1000, 1, i) for i, t in enumerate(times)])
    seen = lt.with_seen_max(df).withColumn(
        "class", lateness.classify(F.col("ts"), F.col("_m"), 5000, 3000, 2000))
    got = {r.ts // 1000: r["class"] for r in seen.collect()}
    assert got == {101: "on_time", 108: "on_time", 102: "accepted_late", 110: "on_time", 103: "dropped"}


def test_side_output_thresholds(spark):
    df = readings(spark, [(1, "s", 0, 10, 0), (2, "s", 0, 5, 1), (3, "s", 0, 11, 2), (4, "s", 0, None, 3)])
    got = sorted((r.seq, r.output) for r in sensors.route_outputs(df).collect())
    assert got == [(1, "main"), (1, "mid"), (2, "main"), (3, "high"), (3, "main"), (4, "main")]


def test_jump_of_exactly_ten_does_not_alert(spark):
    df = readings(spark, [(1, "s", 0, 10, 0), (2, "s", 0, 20, 1), (3, "s", 0, 31, 2)])
    b = sq.bucketed(df, sensors.arrival_num())
    nb = sq.neighbors(b, ["sensor_id"], sensors.ARRIVAL, ["vc"], prev=1)
    prev = F.coalesce(F.col("prev_1.vc"), F.lit(0))
    assert sorted(r.seq for r in nb.where(F.abs(F.col("vc") - prev) > 10).collect()) == [3]


def test_rising_alert_lone_row_and_cancel(spark):
    alone = readings(spark, [(1, "a", 0, 5, 0)])
    got = [(r.sensor_id, r.armed_seq) for r in sensors.rising_alert_outputs(alone)[1].collect()]
    assert got == [("a", 1)]
    cancelled = readings(spark, [(1, "b", 0, 5, 0), (2, "b", 0, 5, 2)])
    assert sensors.rising_alert_outputs(cancelled)[1].count() == 0
    # A deadline due exactly at a row's time fires before that row is handled.
    due = readings(spark, [(1, "c", 0, 5, 0), (2, "c", 0, 6, 5)])
    fired = sorted((r.armed_seq, r.alert_at) for r in sensors.rising_alert_outputs(due)[1].collect())
    assert fired == [(1, BASE + dt.timedelta(seconds=5)), (2, BASE + dt.timedelta(seconds=10))]


def test_count_windows_drop_incomplete_tail(spark):
    df = readings(spark, [(i, "s", 0, i, i) for i in range(1, 13)])
    out = windows.count_windows(df, ["sensor_id"], sensors.ARRIVAL, sensors.arrival_num(), 5, "vc")
    assert sorted((r.first_seq, r.last_seq, r.value_sum) for r in out.collect()) == [(1, 5, 15), (6, 10, 40)]


def test_top_k_keeps_repeats(spark):
    df = readings(spark, [(1, "s", 0, 7, 0), (2, "s", 0, 7, 1), (3, "s", 0, 3, 2), (4, "s", 0, 7, 3)])
    out = running.top_k_so_far(df, ["sensor_id"], sensors.ARRIVAL, sensors.arrival_num(), "vc", "top", 3,
                               ["seq"])
    assert sorted((r.seq, r.top) for r in out.collect()) == [(1, [7]), (2, [7, 7]), (3, [7, 7, 3]), (4, [7, 7, 7])]


def test_rows_before_first_control_take_default(spark):
    data = spark.createDataFrame([(1, 50), (2, 150), (3, 250), (4, 300)], "seq long, ts long")
    ctl = spark.createDataFrame([(10, 100, "1"), (11, 200, None), (12, 200, "2")],
                                "update_id long, ts long, switch_value string")
    got = sorted((r.seq, r.switch_value, r._applied) for r in
                 joins.control_asof_join(data, ctl, "ts", "update_id", "switch_value").collect())
    assert got == [(1, None, False), (2, "1", True), (3, "2", True), (4, "2", True)]


def test_a_stray_time_leaves_the_buckets_small(spark):
    df = spark.range(10_000).select((F.col("id") + 1_700_000_000_000).alias("ts")).union(spark.range(1))
    b = sq.bucketed(df, F.col("ts"), target_rows=100)
    assert b.groupBy(sq.BUCKET).count().agg(F.max("count")).first()[0] <= 200


def test_a_burst_is_cut_into_buckets_like_any_other_time(spark):
    # Nine tenths of the rows lie in one second of a year.
    burst = spark.range(9_000).select((F.col("id") % 1000 + 1_700_000_000_000).alias("ts"))
    df = burst.union(spark.range(1_000).select(F.col("id") * 31_536_000 + 1_680_000_000_000))
    for target in (5000, 100, 20):
        sizes = [r["count"] for r in sq.bucketed(df, F.col("ts"), target_rows=target).groupBy(sq.BUCKET).count().collect()]
        assert max(sizes) <= 2 * target and len(sizes) <= 2 * 10_000 / target + 1


@pytest.mark.parametrize("n", [0, 1, 32, 33, 200, 1500])
def test_buckets_number_the_cuts_below(spark, n):
    cuts = [10 * i for i in range(n)]
    found = spark.range(-5, 10 * n + 15, 5).withColumn("b", sq.cuts_below(F.col("id"), cuts)).collect()
    assert all(r["b"] == sum(c <= r["id"] for c in cuts) for r in found)


def test_heartbeat_series(spark):
    df = readings(spark, [(1, "s", 0, 1, 0), (2, "s", 0, 1, 0), (3, "s", 0, 1, 7), (4, "t", 0, 1, 0)])
    rows = sensors.heartbeats(df).collect()
    assert sorted((r.sensor_id, r.period_ms, r.started_by, r.readings) for r in rows) == [("s", 200, 1, 2), ("s", 200, 3, 1), ("t", 200, 4, 1)]
    arrived = {r.seq: r.arrived_at for r in df.collect()}
    assert all((r.first_tick - arrived[r.started_by]).total_seconds() == 0.2 for r in rows)


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([("s", 0), ("s", 4000), ("s", 8001), ("s", 8001)], "sensor_id string, ts long")
    out = windows.sessions(df, ["sensor_id"], "ts", 4000, [F.count(F.lit(1)).alias("rows")])
    assert sorted((r.window_start, r.window_end, r.rows) for r in out.collect()) == [(0, 8000, 2), (8001, 12001, 2)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sensors.rising_alert_outputs(empty)[1].count() == 0
    assert running.running(empty, ["sensor_id"], sensors.ARRIVAL, sensors.arrival_num(),
                           {"s": ("sum", F.col("vc"))}).count() == 0


def test_running_top_k_scan_matches_walk():
    import random

    rnd = random.Random(5)
    for n in (1, 2, 3, 7, 64, 333):
        vals = [rnd.randint(-5, 9) for _ in range(n)]
        seed = [rnd.randint(-5, 9) for _ in range(rnd.randint(0, 4))]
        got = running.running_top_k(np.array(vals, dtype="int64"), 3, seed)
        pool = list(seed)
        for i, v in enumerate(vals):
            pool.append(v)
            want = sorted(pool, reverse=True)[:3]
            assert [int(x) for x in got[i][: len(want)]] == want


def test_top_k_across_arrow_batches(spark):
    import random

    rnd = random.Random(9)
    rows, expected = [], {}
    for key in ("a", "b", "c"):
        pool = []
        for i in range(rnd.randint(5, 40)):
            vc = rnd.randint(0, 12)
            pool.append(vc)
            seq = len(rows)
            rows.append((seq, key, 0, vc, BASE + dt.timedelta(seconds=i)))
            expected[seq] = sorted(pool, reverse=True)[:3]
    df = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        out = running.top_k_so_far(df, ["sensor_id"], sensors.ARRIVAL, sensors.arrival_num(), "vc", "top", 3,
                                   ["seq"], width=7_000_000)
        got = {r.seq: r.top for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected
