from pyspark.sql import Row

from eventide.plans import orders
from tests.oracle import assert_same


def test_order_timeouts_matches_sql(spark, small, medium):
    for folder in (small, medium):
        assert_same(orders.order_timeouts(spark, folder), folder, orders.ORDER_TIMEOUTS_SQL)


def test_creation_outcomes_boundaries(spark):
    rows = [
        Row(order_id=1, event_type="create", tx_id="", ts=100),
        Row(order_id=1, event_type="pay", tx_id="t1", ts=999),     # 899 s later: matched
        Row(order_id=2, event_type="create", tx_id="", ts=100),
        Row(order_id=2, event_type="pay", tx_id="t2", ts=1000),    # exactly 900 s: timeout
        Row(order_id=3, event_type="create", tx_id="", ts=100),    # no next event: timeout
        Row(order_id=4, event_type="create", tx_id="", ts=100),
        Row(order_id=4, event_type="create", tx_id="", ts=150),    # next is a create: dropped
        Row(order_id=4, event_type="pay", tx_id="t4", ts=160),     # judged for the second create
        Row(order_id=5, event_type="pay", tx_id="t5", ts=100),     # payment without creation
    ]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, ts long")
    got = sorted(tuple(r) for r in orders.creation_outcomes(df).collect())
    assert got == [(1, 100, 999, "matched"), (2, 100, None, "timeout"), (3, 100, None, "timeout"),
                   (4, 150, 160, "matched")]


def test_creation_outcomes_across_buckets(spark):
    """Tiny buckets force every neighbour lookup across a bucket edge."""
    from eventide.operators import patterns
    from pyspark.sql import functions as F
    rows = [(1, "create" if i % 2 == 0 else "pay", "", 100 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, ts long")
    res = patterns.next_outcomes(df, ["order_id"], ["ts", "event_type", "tx_id"], "ts",
                                 F.col("event_type") == "create", F.col("event_type") == "pay",
                                 900, ["ts"], width=150)
    got = sorted((r.a.ts, r.b.ts, r.status) for r in res.collect())
    assert got == [(100 * i, 100 * i + 100, "matched") for i in range(0, 40, 2)]
