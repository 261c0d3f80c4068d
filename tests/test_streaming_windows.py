"""Streaming windows and de-duplication against their batch forms on made-up, in-order rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.streaming import jobs

BASE = dt.datetime(2026, 3, 2)
SCHEMA = "seq long, sensor_id string, ts long, vc int, arrived_at timestamp"


def _land(spark, rows, folder):
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def test_tumbling_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-windows-")
    landing = os.path.join(base, "landing")
    first = [(i, f"s{i % 2}", 1_000 * i, i % 7, BASE + dt.timedelta(seconds=i)) for i in range(40)]
    second = [(i, f"s{i % 2}", 1_000 * i, i % 7, BASE + dt.timedelta(seconds=i)) for i in range(40, 80)]
    # A reading far ahead moves the watermark past every earlier window.
    end = [(999, "s9", 1_000_000, 1, BASE + dt.timedelta(seconds=999))]
    for part in (first, second, end):
        _land(spark, part, landing)
        q = jobs.start_window_counts(spark, landing, os.path.join(base, "ckpt"), os.path.join(base, "table"),
                                     max_files=1)
        q.awaitTermination(300)
        q.stop()
    got = sorted(tuple(r) for r in jobs.read_window_counts(spark, os.path.join(base, "table")).collect())
    batch = spark.createDataFrame(first + second, SCHEMA).withColumn("t", F.timestamp_millis("ts"))
    want = windows.time_windows(batch, ["sensor_id"], F.col("t"), "5 seconds", None,
                                [F.count(F.lit(1)).alias("rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum")])
    want = sorted((r.sensor_id, int(r.window.start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
                   int(r.window.end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.rows, r.vc_sum)
                  for r in want.collect())
    assert got == want


def test_dedup_stream_drops_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-dedup-")
    landing = os.path.join(base, "landing")
    rows = [(i, "s", i, i, BASE + dt.timedelta(seconds=i)) for i in range(10)]
    _land(spark, rows + rows[:3], landing)
    late = (10, "s", 10, 10, BASE - dt.timedelta(days=3))  # late, but no copy
    _land(spark, [*rows[5:7], late], landing)
    q = jobs.start_dedup(spark, landing, os.path.join(base, "ckpt"), os.path.join(base, "table"), max_files=1)
    q.awaitTermination(300)
    q.stop()
    got = sorted(r.seq for r in jobs.read_dedup(spark, os.path.join(base, "table")).collect())
    assert got == list(range(11))


def _run(q):
    q.awaitTermination(300)
    q.stop()


def test_lateness_split_across_batches(spark):
    # Event times 101, 108, 102, 110, 103 s arrive in that order, split over
    # three micro-batches; the per-row rule must hold across batch edges.
    base = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(base, "landing")
    times = [101, 108, 102, 110, 103]
    rows = [(i, "s", t * 1000, 1, BASE + dt.timedelta(seconds=i)) for i, t in enumerate(times)]
    for part in (rows[:2], rows[2:4], rows[4:]):
        _land(spark, part, landing)
    _run(jobs.start_lateness_split(spark, landing, os.path.join(base, "ckpt"), os.path.join(base, "out"),
                                   max_files=1))
    counts = sorted(tuple(r) for r in jobs.read_lateness_counts(spark, os.path.join(base, "out")).collect())
    assert counts == [("s", 100000, 105000, 1, 1, 2), ("s", 105000, 110000, 1, 0, 1),
                      ("s", 110000, 115000, 1, 0, 1)]
    assert [r.ts for r in jobs.read_late_rows(spark, os.path.join(base, "out")).collect()] == [103000]


def test_side_outputs_and_control_join(spark):
    base = tempfile.mkdtemp(prefix="stream-fanout-")
    landing = os.path.join(base, "landing")
    _land(spark, [(1, "s", 100, 11, BASE), (2, "s", 250, 7, BASE), (3, "s", 50, 3, BASE)], landing)
    _run(jobs.start_side_outputs(spark, landing, os.path.join(base, "ckpt1"), os.path.join(base, "out"),
                                 max_files=1))
    def seqs(name):
        return sorted(r.seq for r in spark.read.parquet(os.path.join(base, "out", name, "batch_id=*")).collect())
    assert (seqs("main"), seqs("high"), seqs("mid")) == ([1, 2, 3], [1], [2])
    ctl = os.path.join(base, "control")
    spark.createDataFrame([(1, 90, "1"), (2, 200, "2")], "update_id long, ts long, switch_value string") \
        .write.parquet(ctl)
    _run(jobs.start_control_join(spark, landing, ctl, os.path.join(base, "ckpt2"), os.path.join(base, "joined"),
                                 max_files=1))
    got = sorted((r.seq, r.branch) for r in spark.read.parquet(os.path.join(base, "joined", "rows", "batch_id=*"))
                 .collect())
    assert got == [(1, "logic_1"), (2, "logic_2"), (3, "default")]


def test_streaming_topic_filter(spark):
    base = tempfile.mkdtemp(prefix="stream-topic-")
    landing = os.path.join(base, "landing")
    # Made-up queue messages: two valid readings of the kept sensor, one of
    # another sensor and one malformed value.
    msgs = [("sensor-csv", 0, 1, None, "ws_1,10,5", BASE), ("sensor-csv", 0, 2, None, "ws_2,11,6", BASE),
            ("sensor-csv", 1, 1, None, "ws_1,12,x", BASE), ("sensor-csv", 1, 2, None, "ws_1,13,7", BASE)]
    spark.createDataFrame(msgs, "topic string, msg_partition int, msg_offset long, msg_key string, "
                                "msg_value string, published_at timestamp").write.parquet(landing)
    _run(jobs.start_topic_filter(spark, landing, os.path.join(base, "ckpt"), os.path.join(base, "topic"), "ws_1"))
    got = sorted(r.value for r in spark.read.schema("key string, value string").json(os.path.join(base, "topic"))
                 .collect())
    assert got == ["ws_1,10,5", "ws_1,13,7"]


def test_reconciliation_wait_bound(spark):
    base = tempfile.mkdtemp(prefix="stream-pay-")
    pays, recs = os.path.join(base, "pays"), os.path.join(base, "recs")
    # Made-up payments and receipts: t1 matches 10 s apart; t2's receipt comes
    # 5000 s after its payment, past a 1000 s bound.
    spark.createDataFrame([(1, "pay", "t1", 100), (2, "pay", "t2", 100)],
                          "order_id long, event_type string, tx_id string, ts long").write.parquet(pays)
    spark.createDataFrame([("t1", "card", 110), ("t2", "card", 5100)],
                          "tx_id string, pay_channel string, ts long").write.parquet(recs)
    for bound, want in ((None, [(1, "t1"), (2, "t2")]), (1000, [(1, "t1")])):
        out = os.path.join(base, f"out-{bound}")
        _run(jobs.start_payment_reconciliation(spark, pays, recs, os.path.join(base, f"ckpt-{bound}"), out,
                                               max_wait_s=bound))
        assert sorted((r.order_id, r.tx_id) for r in jobs.read_payment_reconciliation(spark, out).collect()) == want
