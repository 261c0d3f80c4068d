"""Work dealt to more tasks as rows grow, with keys cut into buckets and keys left whole."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.operators import running, windows
from eventide.operators import sequence as sq
from eventide.plans import sensors

ROWS = 40


@pytest.fixture
def readings(spark, monkeypatch):
    """Made-up readings: sensor a has most of them and is cut into buckets, the others stay whole."""
    monkeypatch.setattr(sq, "TASK_ROWS", ROWS)
    rng = random.Random(5)
    start = datetime(2026, 3, 2, tzinfo=UTC)
    rows = []
    for seq in range(300):
        at = rng.randrange(400)
        rows.append((seq, rng.choice("aaaaaabcdefghijk"), at * 1000, rng.randrange(1, 12), start + timedelta(seconds=at)))
    rows += rows[:20]
    return rows, spark.createDataFrame(rows, "seq long, sensor_id string, ts long, vc int, arrived_at timestamp")


def by_sensor(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r[4], r[0])):
        found.setdefault(row[1], []).append(row)
    return found


def test_distinct_so_far_over_cut_and_whole_keys(readings):
    rows, df = readings
    out = running.distinct_so_far(df, ["sensor_id"], sensors.ARRIVAL, sensors.arrival_num(), "vc", "held")
    assert out.rdd.getNumPartitions() == -(-len(rows) // ROWS)
    want = [(r[0], sorted({x[3] for x in own[:i + 1]})) for own in by_sensor(rows).values() for i, r in enumerate(own)]
    assert sorted((r.seq, r.held) for r in out.collect()) == sorted(want)


def sessions_of(rows, gap):
    """Brute force: (sensor, first time, latest end, rows), each row covering ``gap(row)`` ms."""
    found = []
    for sensor, own in by_sensor(rows).items():
        for row in own:
            at, end = row[2], row[2] + gap(row)
            if found and found[-1][0] == sensor and at <= found[-1][2]:
                found[-1][2:] = [max(found[-1][2], end), found[-1][3] + 1]
            else:
                found.append([sensor, at, end, 1])
    return sorted(map(tuple, found))


@pytest.mark.parametrize("own_gap", [False, True])
def test_sessions_over_cut_and_whole_keys(readings, own_gap):
    rows, df = readings
    end = F.col("ts") + F.col("vc") * 1000 if own_gap else None
    out = windows.sessions(df, ["sensor_id"], "ts", 4000, [F.count(F.lit(1)).alias("rows")], end_col=end)
    assert sorted(map(tuple, out.collect())) == sessions_of(rows, lambda r: r[3] * 1000 if own_gap else 4000)


def test_event_time_sessions(spark, readings, tmp_path):
    rows, df = readings
    df.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    out = sensors.session_event_time(spark, str(tmp_path))
    assert sorted((r.sensor_id, r.window_start, r.window_end, r.rows) for r in out.collect()) == sessions_of(rows, lambda r: 4000)
    assert out.agg(F.sum("vc_sum")).first()[0] == sum(r[3] for r in rows)


@pytest.mark.parametrize("query", [sensors.session_event_time, sensors.session_processing_time])
def test_sessions_are_dealt_by_the_number_of_rows(spark, readings, tmp_path, query):
    rows, df = readings
    df.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert query(spark, str(tmp_path)).rdd.getNumPartitions() >= -(-len(rows) // ROWS)


def test_many_sessions_of_a_cut_key_are_dealt_by_their_number(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sq, "TASK_ROWS", ROWS)
    start = datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(seq, "a", seq * 10_000, 1, start + timedelta(seconds=10 * seq)) for seq in range(10 * ROWS)]
    spark.createDataFrame(rows, "seq long, sensor_id string, ts long, vc int, arrived_at timestamp").write.parquet(f"{tmp_path}/sensor_readings.parquet")
    tasks = sensors.session_processing_time(spark, str(tmp_path)).rdd.glom().map(len).collect()
    assert sum(tasks) == len(rows)
    assert max(tasks) <= 2 * ROWS


def test_arrival_sessions(spark, readings, tmp_path):
    rows, df = readings
    df.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    out = sensors.session_processing_time(spark, str(tmp_path))
    ends = [(r[0], r[2] - r[1], r[3]) for r in sessions_of(rows, lambda r: 5000)]
    found = out.select("sensor_id", (F.unix_millis("window_end") - F.unix_millis("window_start")).alias("ms"), "rows")
    assert sorted(map(tuple, found.collect())) == sorted(ends)


def test_sparse_windows_are_dealt_by_their_number(readings):
    rows, df = readings
    args = (["sensor_id"], F.col("arrived_at"), "6 seconds", "3 seconds", [F.count(F.lit(1)).alias("rows")])
    out = windows.time_windows(df, *args, sparse=True)
    assert out.rdd.getNumPartitions() == -(-2 * len(rows) // ROWS)
    assert sorted(out.collect()) == sorted(windows.time_windows(df, *args).collect())


def test_timers_are_dealt_by_their_number(spark, readings, tmp_path):
    rows, df = readings
    df.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    out = sensors.event_timer(spark, str(tmp_path))
    assert out.rdd.getNumPartitions() == -(-len(rows) // ROWS)
    assert sum(r.registrations for r in out.collect()) == len(rows)


def test_top_k_over_cut_and_whole_keys(readings):
    rows, df = readings
    out = running.top_k_so_far(df, ["sensor_id"], sensors.ARRIVAL, sensors.arrival_num(), "vc", "top", 3, ["seq"])
    assert out.rdd.getNumPartitions() == -(-len(rows) // ROWS)
    want = [(r[0], sorted((x[3] for x in own[:i + 1]), reverse=True)[:3]) for own in by_sensor(rows).values() for i, r in enumerate(own)]
    assert sorted((r.seq, r.top) for r in out.collect()) == sorted(want)
