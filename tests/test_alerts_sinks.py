import datetime as dt
import random

from eventide.plans import sensor_sinks as ss
from eventide.plans import sensors
from tests.oracle import assert_same, duck


def brute_rising(rows, delay_us=5_000_000):
    """Reference walk of the rising-alert timer job over (sensor, t_us, pos, seq, vc) rows."""
    out = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        last, deadline, armed = None, None, None
        for _, t, _, seq, vc in rs:
            if deadline is not None and deadline <= t:
                out.append((key, deadline, armed))
                deadline = None
            if last is None or vc > last:
                if deadline is None:
                    deadline, armed = t + delay_us, seq
            else:
                deadline = None
            last = vc
        if deadline is not None:
            out.append((key, deadline, armed))
    return sorted(out)


def test_rising_alert_matches_walk(spark, small, medium):
    for folder in (small, medium):
        con = duck(folder)
        rows = con.execute("""SELECT sensor_id, epoch_us(arrived_at), row_number() OVER (PARTITION BY sensor_id
                              ORDER BY arrived_at, seq), seq, vc FROM sensor_readings WHERE vc IS NOT NULL""").fetchall()
        want = brute_rising(rows)
        got = sorted((r.sensor_id, int(r.alert_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), r.armed_seq)
                     for r in sensors.rising_alert(spark, folder).collect())
        assert got == want


def test_rising_alert_random_series(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 2)
    rows, ref = [], []
    for k in range(30):
        t = 0
        for i in range(rnd.randint(1, 25)):
            t += rnd.choice([0, 1, 2, 3, 5, 7]) * 1_000_000
            vc = rnd.randint(0, 6)
            seq = k * 100 + i
            rows.append((seq, f"s{k}", 0, vc, base + dt.timedelta(microseconds=t)))
            ref.append((f"s{k}", int((base + dt.timedelta(microseconds=t)).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6), seq, seq, vc))
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, vc int, arrived_at timestamp")
    got = sorted((r.sensor_id, int(r.alert_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), r.armed_seq)
                 for r in sensors.rising_alert_outputs(df)[1].collect())
    assert got == brute_rising(ref)


def test_sinks_hold_final_state(spark, small):
    assert_same(ss.sensor_latest_kv(spark, small), small, ss.SENSOR_LATEST_KV_SQL)
    assert_same(ss.sensor_document_upsert(spark, small), small, ss.SENSOR_DOCUMENT_UPSERT_SQL)
    assert_same(ss.sensor_custom_writer(spark, small), small, ss.SENSOR_CUSTOM_WRITER_SQL)


def test_writer_closes_on_failure(spark, tmp_path):
    from eventide.sinks import writers
    import pytest
    df = spark.createDataFrame([(1,), (2,), (3,)], "x long").coalesce(1)
    closed = tmp_path / "closed"

    def factory(partition, attempt):
        class W:
            def write(self, row):
                if row["x"] == 2:
                    raise ValueError("bad row")

            def close(self):
                closed.write_text("yes")
        return W()

    with pytest.raises(Exception):
        writers.write_rows(df, factory)
    assert closed.read_text() == "yes"
