"""Late-data jobs over the sensor log replayed in arrival order.

One watermark covers the whole stream (it is not per sensor): after each
row it is the greatest event time seen so far minus the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import lateness
from eventide.operators import sequence as sq
from eventide.plans.sensors import ARRIVAL, arrival_num, readings
from eventide.session import work_dir
from eventide.sinks.outputs import output, write_outputs

WINDOW_MS = 5000
DELAY_MS = 3000
LATENESS_MS = 2000

_SEEN = """
WITH firsts AS (
  SELECT seq, max(ts) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM (SELECT DISTINCT seq, arrived_at, ts FROM sensor_readings)
), seen AS (
  SELECT r.*, f.m, CAST(floor(r.ts / 5000) * 5000 AS BIGINT) AS s
  FROM sensor_readings r JOIN firsts f USING (seq)
), classed AS (
  SELECT *, CASE WHEN m IS NULL OR m - 3000 < s + 5000 THEN 'on_time'
                 WHEN m - 3000 < s + 7000 THEN 'accepted_late' ELSE 'dropped' END AS class
  FROM seen
)
"""

# Per sensor and 5 s window: rows on time and accepted late (3 s delay, 2 s lateness).
SENSOR_WINDOW_LATENESS_SQL = _SEEN + """
SELECT sensor_id, s AS window_start, s + 5000 AS window_end,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'accepted_late') AS accepted_late,
       count(*) FILTER (WHERE class <> 'dropped') AS rows
FROM classed WHERE class <> 'dropped' GROUP BY sensor_id, s
"""

# Rows that missed their window's allowed lateness.
LATE_ROWS_OUTPUT_SQL = _SEEN + """
SELECT seq, sensor_id, ts, vc, arrived_at, s AS window_start FROM classed WHERE class = 'dropped'
"""

# The watermark each reading met on arrival (3 s bound, minus 1 ms).
WATERMARK_AUDIT_SQL = _SEEN + """
SELECT seq, sensor_id, ts, arrived_at, m - 3001 AS watermark, coalesce(ts <= m - 3001, false) AS is_late
FROM seen
"""

# Per sensor and 5 s window, rows kept under a watermark tolerating no disorder.
TUMBLE_MONOTONIC_WATERMARK_SQL = _SEEN + """
SELECT sensor_id, s AS window_start, s + 5000 AS window_end, count(*) AS rows
FROM seen WHERE m IS NULL OR m < s + 5000 GROUP BY sensor_id, s
"""


def with_seen_max(df: DataFrame) -> DataFrame:
    """Add ``_m``: greatest ts among rows that arrived strictly earlier."""
    return lateness.max_before(df, ARRIVAL, arrival_num(), "ts", "_m", tie="seq")


def classified(spark: SparkSession, folder: str) -> DataFrame:
    df = with_seen_max(readings(spark, folder))
    return df.withColumn("class", lateness.classify(F.col("ts"), F.col("_m"), WINDOW_MS, DELAY_MS, LATENESS_MS)) \
        .withColumn("window_start", sq.bucket_of(F.col("ts"), WINDOW_MS))


def window_versions(judged: DataFrame, path: str) -> DataFrame:
    """Every result that the windows emit, and the rows that come too late for theirs.

    A window fires with its rows so far once the watermark passes its end, and
    again, one row larger, for each late row it still accepts.  Results go to the
    output ``windows``, dropped rows to ``late``; ``seq`` is the row that made the
    result final.
    """
    late, dropped = F.col("class") == "accepted_late", F.col("class") == "dropped"
    window = Window.partitionBy("sensor_id", "window_start", dropped)
    so_far = window.orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    counted = judged.withColumns({"on_time": F.count_if(~late).over(window), "accepted_late": F.count_if(late).over(so_far),
                                  "rows": F.count("*").over(so_far)})
    fires = ~dropped & (late | (F.col("rows") == F.col("on_time")))
    rows = counted.select("seq", "sensor_id", "ts", "vc", "arrived_at", "class", "window_start", (F.col("window_start") + WINDOW_MS).alias("window_end"),
                          "on_time", "accepted_late", "rows")
    return write_outputs(rows, path, {"windows": fires, "late": dropped})


def sensor_window_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per sensor in 5 s event-time windows, 3 s delay, 2 s allowed lateness: each window's last result."""
    emitted = output(window_versions(classified(spark, folder), f"{work_dir(spark, 'window-lateness')}/outputs"), "windows")
    return emitted.groupBy("sensor_id", "window_start", "window_end").agg(
        *[F.max(c).alias(c) for c in ("on_time", "accepted_late", "rows")])


def late_rows_output(spark: SparkSession, folder: str) -> DataFrame:
    """The late-data side output: rows past their window's allowed lateness."""
    c = classified(spark, folder).where(F.col("class") == "dropped")
    return c.select("seq", "sensor_id", "ts", "vc", "arrived_at", "window_start")


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the watermark it met on arrival and whether it was late."""
    df = with_seen_max(readings(spark, folder))
    wm = F.col("_m") - (DELAY_MS + 1)
    return df.select("seq", "sensor_id", "ts", "arrived_at", wm.alias("watermark"),
                     F.coalesce(F.col("ts") <= wm, F.lit(False)).alias("is_late"))


def tumble_monotonic_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per sensor in 5 s windows under a zero-delay watermark."""
    df = with_seen_max(readings(spark, folder)).withColumn("window_start", sq.bucket_of(F.col("ts"), WINDOW_MS))
    kept = df.where(F.col("_m").isNull() | (F.col("_m") < F.col("window_start") + WINDOW_MS))
    return kept.groupBy("sensor_id", "window_start").agg(
        (F.col("window_start") + WINDOW_MS).alias("window_end"), F.count(F.lit(1)).alias("rows"))
