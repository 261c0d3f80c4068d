"""Keyed logic on streams: state, timers and restarts.  The readings are made up for the tests."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from eventide.sources.tables import SENSOR_READINGS
from eventide.streaming import incidents, keyed, timers

START = dt.datetime(2026, 3, 2)


def run(spark, parts):
    """Land each part of (seq, sensor, vc, hours after the start) and run the job until it has taken it."""
    base = tempfile.mkdtemp(prefix="incidents-")
    found = []
    for i, part in enumerate(parts):
        rows = [(seq, sensor, 0, vc, START + dt.timedelta(hours=h)) for seq, sensor, vc, h in part]
        spark.createDataFrame(rows, SENSOR_READINGS).coalesce(1).write.parquet(f"{base}/landing/part={i}")
        query = incidents.start_incidents(spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/table")
        query.awaitTermination()
        found.append({r["opened_seq"]: (r["sensor_id"], r["closed_at"], r["peak_vc"], r["escalated_at"] is not None)
                      for r in incidents.read_incidents(spark, f"{base}/table").collect()} if os.path.exists(f"{base}/table") else {})
    return found


@pytest.fixture(scope="module")
def steps(spark):
    return run(spark, [
        [(1, "a", 70, 0), (2, "a", 40, 1), (3, "a", 90, 2), (4, "b", 65, 0), (5, "b", 10, 12), (6, "c", 10, 1)],
        [(3, "a", 90, 2), (7, "c", 60, 13), (8, "c", 29, 13)],  # a reading comes again; nothing new from a
        [(9, "a", 95, 14), (10, "d", 80, 15), (11, "a", 5, 15)],
    ])


def test_an_escalation_comes_without_a_further_reading_and_after_a_restart(steps):
    assert steps[1][1] == ("a", None, 90, True)


def test_closing_and_peaks(steps):
    at = lambda h: START + dt.timedelta(hours=h)
    assert steps[-1] == {1: ("a", at(15), 95, True), 4: ("b", at(12), 65, True), 7: ("c", at(13), 60, False)}


class Calls:
    """Notes what is asked of a key's timers."""

    clock_ms = 0

    def __init__(self):
        self.made = []

    def set(self, at):
        self.made.append(("set", at))

    def cancel(self, at):
        self.made.append(("cancel", at))


def test_only_incidents_left_open_take_a_timer():
    logic, hour = incidents.Incidents(), 3_600_000_000
    frame = lambda rows: pd.DataFrame(rows, columns=["arrived_us", "seq", "vc"])
    calls = Calls()
    kept, out = logic.on_rows(("a",), frame([(h * hour, h, vc) for h, vc in enumerate([70, 80, 10, 5, 60, 20, 50, 90])]), None, calls)
    assert list(out) == [("a", 0, 0, 2 * hour, 80, False), ("a", 4, 4 * hour, 5 * hour, 60, False)]
    assert calls.made == [("set", incidents.deadline_ms(7 * hour))]
    kept, out = logic.on_rows(("a",), frame([(7 * hour, 7, 90), (8 * hour, 8, 0)]), kept, calls)
    assert list(out) == [("a", 7, 7 * hour, 8 * hour, 90, False)]
    assert calls.made[1:] == [("cancel", incidents.deadline_ms(7 * hour))]


def test_rows_are_packed_by_key(spark, monkeypatch):
    monkeypatch.setattr(keyed, "PACK_ROWS", 6)
    packer = keyed.Packer(["k", "n"], StructType.fromDDL("k string, v int, n long, _clock timestamp"))
    at = [START + dt.timedelta(hours=h) for h in range(3)]
    batch = pa.table({"k": ["a", None, "a"], "v": pa.array([1, 2, None], pa.int32()), "n": [7, 7, 7],
                      "_clock": pa.array(at, pa.timestamp("us", "UTC"))}).to_batches()[0]
    found = [sorted(b.to_pylist(), key=str) for b in packer([batch] * 3)]
    clock = lambda i: at[i].replace(tzinfo=dt.UTC)
    packed = lambda times: [{"k": "a", "n": 7, "_clock": clock(2), "v": [1, None] * times}, {"k": None, "n": 7, "_clock": clock(1), "v": [2] * times}]
    assert found == [packed(2), packed(1)]


def test_waiting_times_are_kept_as_bytes_and_counted_on():
    logic, calls = timers.ReadingTimers(), Calls()
    kept, out = logic.on_rows(("a", 0), pd.DataFrame({"fire_ts": [30, 10, 10, 20]}), None, calls)
    assert len(kept[0]) == len(kept[1]) == 3 * 8
    assert not len(out)
    calls.clock_ms = 20
    kept, out = logic.on_rows(("a", 0), pd.DataFrame({"fire_ts": [10, 5, 40]}), kept, calls)
    assert out.values.tolist() == [["a", 5, 1], ["a", 10, 3], ["a", 20, 1]]
    calls.clock_ms = 40
    kept, out = logic.on_timer(("a", 0), 30, kept, calls)
    assert kept is None
    assert out.values.tolist() == [["a", 30, 1], ["a", 40, 1]]
    assert calls.made == [("set", 10), ("set", 30)]


def test_late_readings_still_fire_their_timers(spark):
    base, at = tempfile.mkdtemp(prefix="timers-"), 1_000_000
    parts = [[("a", 0), ("a", 0), ("a", 60_000), ("b", 1)], [("a", 10_000), ("a", 0)], [("c", 90_000)]]
    found = []
    for i, part in enumerate(parts):
        rows = [(10 * i + j, sensor, at + ms, 0, START) for j, (sensor, ms) in enumerate(part)]
        spark.createDataFrame(rows, SENSOR_READINGS).coalesce(1).write.parquet(f"{base}/landing/part={i}")
        timers.start_event_timers(spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/table").awaitTermination()
        found.append({(r["sensor_id"], r["fire_ts"] - at): r["registrations"] for r in timers.read_event_timers(spark, f"{base}/table").collect()})
    assert found[0] == {("a", 5000): 2, ("b", 5001): 1}
    assert found[1] == {("a", 5000): 3, ("a", 15_000): 1, ("b", 5001): 1}
    assert found[2] == found[1] | {("a", 65_000): 1}
