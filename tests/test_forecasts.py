"""Level forecasts: better than the plain mean, blind to the day they forecast, and whole."""

import math

from eventide.plans.forecasts import DAY, HOUR, hourly_levels

#: The last of the days with readings, as days since 1970.
LAST = 20_004
SCHEMA = "sensor_id string, seq long, ts long, vc int"


def levels(change: int = 0) -> list[tuple]:
    """Made-up readings: two sensors over five days with cycles of their own; ``change`` is added on the last day."""
    rows = [(name, day * DAY + hour * HOUR + 7, round(base + 40 * math.sin((hour + shift) * math.pi / 12)) + change * (day == LAST))
            for name, base, shift in (("a", 100, 0), ("b", 300, 6)) for day in range(LAST - 4, LAST + 1) for hour in range(24) if (day + hour) % 4]
    return [(name, seq, ts, vc) for seq, (name, ts, vc) in enumerate(rows)]


def forecast(spark, rows) -> dict:
    found = hourly_levels(spark.createDataFrame(rows, SCHEMA)).collect()
    result = {(r.sensor_id, r.hour_start): r.vc_forecast for r in found}
    assert len(result) == len(found) and None not in result.values()
    return result


def test_forecast_follows_the_daily_cycle(spark):
    rows = levels()
    found = forecast(spark, [*rows, *rows[:30], ("a", 9000, (LAST - 1) * DAY, None)])
    assert len(found) == 2 * 2 * 24
    error = plain = 0
    for name in "ab":
        before = [vc for n, _, ts, vc in rows if n == name and ts < LAST * DAY]
        for n, _, ts, vc in rows:
            if n == name and ts >= LAST * DAY:
                error += abs(found[name, ts // HOUR * HOUR] - vc)
                plain += abs(sum(before) / len(before) - vc)
    assert error <= plain / 2


def test_last_day_is_forecast_without_its_own_levels(spark):
    one, other = (forecast(spark, levels(change)) for change in (0, 500))
    assert all(one[k] == other[k] for k in one if k[1] < (LAST + 1) * DAY)
    assert any(one[k] != other[k] for k in one if k[1] >= (LAST + 1) * DAY)


def test_new_sensors_and_no_readings(spark):
    found = forecast(spark, [*levels(), ("new", 9001, LAST * DAY + 5, 10)])
    assert {ts // DAY for name, ts in found if name == "new"} == {LAST + 1}
    assert forecast(spark, []) == {}
