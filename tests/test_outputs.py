"""Separate output tables, corrected windows, daily tables and text files, on rows made up for the tests."""

import collections
import datetime as dt
import random

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.plans import activity, feed, lateness, orders, sensors, text
from eventide.sinks.outputs import output, write_outputs
from eventide.sources.files import read_lines
from eventide.sources.tables import FEED_MESSAGES, ORDER_EVENTS, SENSOR_READINGS
from eventide.streaming import jobs

START = dt.datetime(2026, 3, 2)
WINDOW_COUNTS = "sensor_id string, window_start timestamp, window_end timestamp, rows long"


def readings(spark, rows):
    """Readings from (seq, ts in ms, vc), one arriving each second."""
    return spark.createDataFrame([(seq, "s", ts, vc, START + dt.timedelta(seconds=seq)) for seq, ts, vc in rows], SENSOR_READINGS)


def test_every_corrected_window_is_put_out(spark, tmp_path):
    rows = [(1, 101_000, 1), (2, 102_000, 1), (3, 108_500, 1), (4, 103_000, 1), (5, 104_000, 1), (6, 120_000, 1), (7, 101_500, 1)]
    judged = lateness.with_seen_max(readings(spark, rows)).withColumn("class", lateness.lateness.classify(F.col("ts"), F.col("_m"), 5000, 3000, 2000)) \
        .withColumn("window_start", F.floor(F.col("ts") / 5000) * 5000)
    written = lateness.window_versions(judged, f"{tmp_path}/out")
    versions = output(written, "windows").where("window_start = 100000").orderBy("rows").collect()
    assert [(r.seq, r.on_time, r.accepted_late, r.rows) for r in versions] == [(2, 2, 0, 2), (4, 2, 1, 3), (5, 2, 2, 4)]
    assert [r.seq for r in output(written, "late").collect()] == [7]


def test_timeouts_and_invalid_messages_have_tables_of_their_own(spark, tmp_path):
    log = spark.createDataFrame([(1, "create", "", 0), (1, "pay", "t", 10), (2, "create", "", 5)], ORDER_EVENTS)
    written = orders.write_outcomes(orders.creation_outcomes(log), f"{tmp_path}/orders")
    assert [r.order_id for r in output(written, "matched").collect()] == [1]
    assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/orders/output=timeout").collect()] == [2]
    messages = spark.createDataFrame([("sensor-csv", 0, 1, None, "a,1,2", START), ("sensor-csv", 0, 2, None, "a;1", START)], FEED_MESSAGES)
    parsed = feed.write_parsed(feed.parse_feed(messages), f"{tmp_path}/feed")
    assert [r.vc for r in output(parsed, "readings").collect()] == [2]
    assert [r.msg_value for r in output(parsed, "quarantine").collect()] == ["a;1"]


def test_alerts_are_beside_a_record_for_every_reading(spark, tmp_path):
    rows = [(seq, 0, seq) for seq in range(1, 9)]
    written = sensors.write_alerts(readings(spark, rows), f"{tmp_path}/alerts")
    assert sorted(r.seq for r in output(written, "ok").collect()) == list(range(1, 9))
    assert [r.armed_seq for r in output(written, "alerts").orderBy("alert_at").collect()] == [1, 6]


def test_window_functions_see_key_bounds_and_rows_in_order(spark):
    def middle(key, batches):
        levels = [v for b in batches for v in b.column("vc").to_pylist()]
        yield key[1].second, key[2].second, levels[len(levels) // 2]
    rows = readings(spark, [(seq, 0, 100 - seq) for seq in range(10)]).repartition(4)
    found = sensors.apply_to_windows(rows, "5 seconds", middle, "first int, end int, middle int").collect()
    assert sorted(map(tuple, found)) == [(0, 5, 98), (5, 10, 93)]


def test_window_bounds_are_not_shuffled(spark):
    rows = readings(spark, [(seq, 0, seq) for seq in range(10)]).select("sensor_id", *sensors.ARRIVAL)
    plan = sensors.apply_to_windows(rows, "5 seconds", sensors.count_rows, WINDOW_COUNTS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1
    assert "window" not in plan.split("RepartitionByExpression")[1]


def test_window_functions_on_odd_readings(spark):
    """Equal rows count each, a missing sensor has windows of its own, and a missing arrival lies in no window."""
    before, edge = dt.datetime(1969, 12, 31, 23, 59, 58), START + dt.timedelta(seconds=7)
    rows = [(1, "a", START), (1, "a", START), (2, None, START), (3, "a", None), (4, "a", before), (5, "", edge), (6, "a", edge - dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows * 3, "seq long, sensor_id string, arrived_at timestamp").repartition(5)
    counts = sensors.apply_to_windows(df, "7 seconds", sensors.count_rows, WINDOW_COUNTS)
    wanted = df.groupBy("sensor_id", F.window("arrived_at", "7 seconds").alias("w")).count().select("sensor_id", "w.start", "w.end", "count")
    assert collections.Counter(map(tuple, counts.collect())) == collections.Counter(map(tuple, wanted.collect()))
    assert sum(r.rows for r in counts.collect()) == 18
    assert sensors.apply_to_windows(df.limit(0), "7 seconds", sensors.count_rows, WINDOW_COUNTS).collect() == []


def test_keyed_state_lasts_over_batches_and_unread_rows_are_skipped(spark):
    rows = spark.range(50_000).select(F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("k"), "id").repartition(7)
    def second(key, batches):
        yield *key, next(iter(batches)).column("id")[1].as_py()
    def total(key, batches):
        yield *key, sum(b.num_rows for b in batches)
    found = {r.k: r.v for r in udfs.keyed_process(rows, ["k"], ["id"], second, "k long, v long").collect()}
    assert found == {None: 5, 0: 4, 1: 3}
    assert {r.k: r.v for r in udfs.keyed_process(rows, ["k"], ["id"], total, "k long, v long").collect()} == {None: 10_000, 0: 20_000, 1: 20_000}


def test_portions_in_any_order_and_run_twice_give_the_same_days(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.randrange(5), rng.randrange(4 * 86_400), rng.choice(["pv", "buy", "PV"])) for _ in range(200)]
    parts = [spark.createDataFrame(rows[i::3], "user_id long, ts long, behavior string") for i in range(3)]
    for i in (2, 0, 1, 0):
        activity.add_portion(activity.activity(parts[i], "shop", "behavior"), f"{tmp_path}/table", f"p{i}")
    found = {(r.user_id, r.day_start): (r.actions, r.page_views, r.purchases) for r in activity.read_activity(spark, f"{tmp_path}/table").collect()}
    wanted = collections.defaultdict(lambda: [0, 0, 0])
    for user, ts, kind in rows:
        for i, hit in enumerate((True, kind == "pv", kind == "buy")):
            wanted[user, ts // 86_400 * 86_400][i] += hit
    assert found == {k: tuple(v) for k, v in wanted.items()}


def test_lines_of_split_text_files_keep_their_numbers(spark, tmp_path):
    lines = {name: [f"{name} word{i % 7} {'x' * (i % 40)}" for i in range(3000)] for name in ("a.txt", "b.txt")}
    (tmp_path / "text").mkdir()
    for name, content in lines.items():
        (tmp_path / "text" / name).write_text("\n".join(content))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_lines(spark, f"{tmp_path}/text")
        assert found.rdd.getNumPartitions() > 2
        assert [r.line for r in found.orderBy("line_id").collect()] == lines["a.txt"] + lines["b.txt"]
        assert [r.line_id for r in found.orderBy("line_id").collect()] == list(range(6000))
        wanted = collections.Counter(w for content in lines.values() for line in content for w in line.rstrip(" ").split(" "))
        assert {r["word"]: r["count"] for r in text.count_words(found).collect()} == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    jobs.start_word_count(spark, f"{tmp_path}/text", f"{tmp_path}/checkpoint", f"{tmp_path}/counts", text_files=True).awaitTermination()
    assert {r["word"]: r["count"] for r in jobs.read_word_count(spark, f"{tmp_path}/counts").collect()} == wanted


def test_every_output_has_a_file_open_instead_of_a_sort(spark, tmp_path, monkeypatch):
    name, during, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **options: (during.append(spark.conf.get(name)), write(*args, **options)))
    written = write_outputs(spark.range(6), f"{tmp_path}/out", {"all": F.lit(True), "odd": F.col("id") % 2 == 1})
    assert sorted((r.output, r.id) for r in written.collect()) == [("all", i) for i in range(6)] + [("odd", i) for i in (1, 3, 5)]
    assert (during, spark.conf.get(name)) == (["2"], before)
