import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.operators.lateness import max_before
from eventide.plans import lateness as lt
from eventide.plans import orders
from eventide.sources.feed import _csv_fields
from tests.oracle import assert_same

EXACT = [
    (lt.sensor_window_lateness, lt.SENSOR_WINDOW_LATENESS_SQL),
    (lt.late_rows_output, lt.LATE_ROWS_OUTPUT_SQL),
    (lt.watermark_audit, lt.WATERMARK_AUDIT_SQL),
    (lt.tumble_monotonic_watermark, lt.TUMBLE_MONOTONIC_WATERMARK_SQL),
    (orders.payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_sql(spark, small, medium, job, sql):
    for folder in (small, medium):
        assert_same(job(spark, folder), folder, sql)


def _walk(events):
    """Brute-force match-once walk over (side, payload) in order."""
    waiting, out = None, []
    for side, payload in events:
        if waiting is not None and waiting[0] != side:
            out.append((waiting[1], payload) if waiting[0] == 0 else (payload, waiting[1]))
            waiting = None
        else:
            waiting = (side, payload)
    return out


def test_match_once_against_brute_force(spark):
    import itertools
    rows_l, rows_r, expected = [], [], []
    key = 0
    for n in range(1, 7):
        for sides in itertools.product([0, 1], repeat=n):
            key += 1
            events = [(s, i) for i, s in enumerate(sides)]
            for s, i in events:
                (rows_l if s == 0 else rows_r).append((key, i, i))
            expected += [(key, a, b) for a, b in _walk(events)]
    left = spark.createDataFrame(rows_l, "k long, ts long, id long")
    right = spark.createDataFrame(rows_r, "k long, ts long, rid long")
    got = joins.match_once_join(left, right, ["k"], ["ts"], ["id"], ["rid"], width=2)
    got = sorted((r.k, r.l.id, r.r.rid) for r in got.collect())
    assert got == sorted(expected)


def test_payment_boundaries(spark):
    orders_rows = [(1, "pay", "t1", 10), (2, "pay", "t1", 11), (3, "pay", "t2", 10), (4, "pay", "", 10),
                   (5, "create", "", 5)]
    receipts_rows = [("t1", "b", 12), ("t2", None, 9), ("t2", "a", 11), ("", "a", 10)]
    o = spark.createDataFrame(orders_rows, "order_id long, event_type string, tx_id string, ts long")
    r = spark.createDataFrame(receipts_rows, "tx_id string, pay_channel string, ts long")
    got = sorted(tuple(x) for x in orders.reconcile(o, r).collect())
    # t1: pay 1 waits, pay 2 replaces it, the receipt matches pay 2.
    # t2: the receipt at 9 waits, pay 3 matches it; the receipt at 11 waits unmatched.
    assert got == [(2, "t1", 11, 12, "b"), (3, "t2", 10, 9, None)]


def test_asof_join_equals_search(spark, small):
    from eventide.plans import sensors
    data = sensors.readings(spark, small).select("seq", "sensor_id", "ts")
    from eventide.sources.tables import read_table
    ctl = read_table(spark, small, "switch_updates")
    found = joins.control_asof_join(data, ctl, "ts", "update_id", "switch_value").collect()
    steps = sorted((r.ts, r.update_id, r.switch_value) for r in ctl.collect())
    times = [s[0] for s in steps]
    want = [(r.seq, r.sensor_id, r.ts, steps[i - 1][2] if i else None, i > 0)
            for r in data.collect() for i in [bisect.bisect_right(times, r.ts)]]
    assert Counter(map(tuple, found)) == Counter(want)


def test_watermark_copies_meet_same_watermark(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    rows = [(1, "a", 10_000, 1, t), (2, "a", 20_000, 1, t + dt.timedelta(seconds=1)),
            (2, "a", 20_000, 1, t + dt.timedelta(seconds=1)), (3, "a", 5_000, 1, t + dt.timedelta(seconds=2))]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, vc int, arrived_at timestamp")
    got = sorted((r.seq, r._m) for r in lt.with_seen_max(df).collect())
    assert got == [(1, None), (2, 10_000), (2, 10_000), (3, 20_000)]


def test_copies_of_the_first_row_have_no_earlier_row(spark):
    rows = spark.createDataFrame([(1, 10_000), (1, 10_000), (2, 9_000)], "seq long, ts long")
    found = max_before(rows, ["seq"], F.col("seq"), "ts", "seen", tie="seq").collect()
    assert sorted((r["seq"], r["seen"]) for r in found if r["seen"]) == [(2, 10_000)]
    assert [r["seen"] for r in found if r["seq"] == 1] == [None, None]


def test_numbers_with_line_breaks_are_malformed(spark):
    """The messages are made up."""
    values = spark.createDataFrame([("a,1,2",), ("a,1,2\n",), ("a,1\n,2",)], "v string")
    ok = _csv_fields(F.split("v", ",", -1))[0]
    assert [r[0] for r in values.select(ok).collect()] == [True, False, False]
