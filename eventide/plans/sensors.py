"""Water-level sensor jobs: running state, windows, timers, routing and control.

Readings are keyed by ``sensor_id`` exactly as stored.  Arrival order is
(``arrived_at``, ``seq``); exact copies share a ``seq`` and are separate,
adjacent steps.  All per-sensor sequences go through the bucketed sequence
primitives, so the one device that sends a large share of all readings is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import udfs
from eventide.operators import alerts as alerts_mod
from eventide.operators import joins, running, windows
from eventide.operators import sequence as sq
from eventide.session import work_dir
from eventide.sinks.outputs import output, write_outputs
from eventide.sources.tables import SENSOR_READINGS, read_table

KEY = ["sensor_id"]
ARRIVAL = ["arrived_at", "seq"]
HOT_SENSOR = "ws_00_00001"


def arrival_num():
    return F.unix_micros(F.col("arrived_at"))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def valued(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a level (failed reads, null ``vc``, left out)."""
    return readings(spark, folder).where(F.col("vc").isNotNull())


# ---------------------------------------------------------------- running state

_ARRIVAL_W = "PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# Running sum of levels per sensor in arrival order.
RUNNING_SUM_SQL = f"""
SELECT seq, sensor_id, ts, vc, CAST(sum(vc) OVER ({_ARRIVAL_W}) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""

# Running maximum level with the ts of the sensor's first reading.
RUNNING_MAX_SQL = f"""
SELECT seq, sensor_id, first_value(ts) OVER ({_ARRIVAL_W}) AS first_ts, max(vc) OVER ({_ARRIVAL_W}) AS max_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

# Running holder of the highest level; the latest such reading wins ties.
RUNNING_MAX_BY_SQL = f"""
WITH h AS (
  SELECT seq, sensor_id,
         max({{'vc': vc, 'arrived_at': arrived_at, 'seq': seq, 'ts': ts}}) OVER ({_ARRIVAL_W}) AS m
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT seq, sensor_id, m.seq AS max_seq, m.ts AS max_ts, m.vc AS max_vc FROM h
"""

# Running reduce: this reading's ts with the running sum of levels.
RUNNING_REDUCE_SQL = f"""
SELECT seq, sensor_id, ts, CAST(sum(vc) OVER ({_ARRIVAL_W}) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""

# Running mean level per sensor.
RUNNING_AVG_SQL = f"""
SELECT seq, sensor_id, avg(vc) OVER ({_ARRIVAL_W}) AS avg_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

# Running three highest levels per sensor, descending, repeats kept.
RUNNING_TOP3_SQL = f"""
SELECT seq, sensor_id,
       list_slice(list_reverse_sort(list(vc) OVER ({_ARRIVAL_W})), 1, 3) AS top_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

# First reading of each distinct level per sensor.
DISTINCT_FIRST_SQL = """
SELECT DISTINCT ON (sensor_id, vc) seq, sensor_id, ts, vc
FROM sensor_readings WHERE vc IS NOT NULL
ORDER BY sensor_id, vc, arrived_at, seq
"""

# Per reading, the distinct levels its sensor has held so far, ascending.
DISTINCT_SNAPSHOTS_SQL = f"""
SELECT seq, sensor_id, list_sort(list_distinct(list(vc) OVER ({_ARRIVAL_W}))) AS held_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""

# Readings whose level differs by more than 10 from the sensor's previous one (0 first).
JUMP_ALERT_SQL = """
WITH p AS (
  SELECT seq, sensor_id, ts, vc,
         coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq), 0) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT seq, sensor_id, ts, vc, prev_vc FROM p WHERE abs(vc - prev_vc) > 10
"""


def _running(df: DataFrame, aggs: dict) -> DataFrame:
    return running.running(df, KEY, ARRIVAL, arrival_num(), aggs)


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of levels per sensor, one row per reading."""
    out = _running(valued(spark, folder), {"vc_sum": ("sum", F.col("vc").cast("long"))})
    return out.select("seq", "sensor_id", "ts", "vc", "vc_sum")


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum level; other fields stay those of the sensor's first reading."""
    out = _running(valued(spark, folder), {"first_ts": ("first", F.col("ts")), "max_vc": ("max", F.col("vc"))})
    return out.select("seq", "sensor_id", "first_ts", "max_vc")


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Running whole reading with the highest level; the latest reading wins ties."""
    holder = F.struct("vc", "arrived_at", "seq", "ts")
    out = _running(valued(spark, folder), {"_m": ("max", holder)})
    return out.select("seq", "sensor_id", F.col("_m.seq").alias("max_seq"), F.col("_m.ts").alias("max_ts"),
                      F.col("_m.vc").alias("max_vc"))


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time with the summed level; a sensor's first reading passes through."""
    out = _running(valued(spark, folder), {"vc_sum": ("sum", F.col("vc").cast("long"))})
    return out.select("seq", "sensor_id", "ts", "vc_sum")


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean level as a double, from a running sum and count."""
    out = _running(valued(spark, folder), {"_s": ("sum", F.col("vc").cast("long")), "_n": ("count", F.col("vc"))})
    return out.select("seq", "sensor_id", (F.col("_s") / F.col("_n")).cast("double").alias("avg_vc"))


def running_top3(spark: SparkSession, folder: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far, descending."""
    return running.top_k_so_far(valued(spark, folder), KEY, ARRIVAL, arrival_num(), "vc", "top_vc", k=3,
                                pass_cols=["seq", "sensor_id"])


def distinct_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first reading of each distinct level per sensor."""
    out = running.first_per_value(valued(spark, folder), KEY, "vc", ARRIVAL, ["seq", "ts"])
    return out.select("seq", "sensor_id", "ts", "vc")


def distinct_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """After every reading, the distinct levels its sensor has held so far."""
    out = running.distinct_so_far(valued(spark, folder), KEY, ARRIVAL, arrival_num(), "vc", "held_vc")
    return out.select("seq", "sensor_id", "held_vc")


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous reading by more than 10."""
    b = sq.bucketed(valued(spark, folder), arrival_num())
    nb = sq.neighbors(b, KEY, ARRIVAL, ["vc"], prev=1)
    prev = F.coalesce(F.col("prev_1.vc"), F.lit(0))
    return (nb.where(F.abs(F.col("vc") - prev) > 10)
            .select("seq", "sensor_id", "ts", "vc", prev.alias("prev_vc")))


# --------------------------------------------------------------- event windows

_EVENT_AGGS = "count(*) AS rows, CAST(sum(vc) AS BIGINT) AS vc_sum"

# 5 s tumbling event-time windows per sensor, bounds in epoch ms.
TUMBLE_EVENT_TIME_SQL = f"""
SELECT sensor_id, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS window_start,
       CAST(floor(ts / 5000) * 5000 + 5000 AS BIGINT) AS window_end, {_EVENT_AGGS}
FROM sensor_readings GROUP BY 1, 2, 3
"""

# 6 s event-time windows sliding every 3 s; each reading lies in two.
SLIDE_EVENT_TIME_SQL = f"""
WITH s AS (
  SELECT sensor_id, vc, CAST(floor(ts / 3000) * 3000 - 3000 * k AS BIGINT) AS window_start
  FROM sensor_readings, range(2) AS t(k)
)
SELECT sensor_id, window_start, window_start + 6000 AS window_end, {_EVENT_AGGS}
FROM s GROUP BY 1, 2
"""

# Event-time sessions closed by more than 4 s without a reading.
SESSION_EVENT_TIME_SQL = f"""
WITH o AS (
  SELECT sensor_id, ts, vc, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS prev_ts
  FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 4000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT sensor_id, min(ts) AS window_start, max(ts) + 4000 AS window_end, {_EVENT_AGGS}
FROM s GROUP BY sensor_id, sid
"""


def _event_window_result(agg: DataFrame) -> DataFrame:
    start, end = windows.window_bounds_ms(F.col("window"))
    return agg.select("sensor_id", start.alias("window_start"), end.alias("window_end"), "rows", "vc_sum")


def _event_aggs():
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum")]


def event_time_readings(df: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Declare event time from ``ts`` in epoch ms, with a bounded-disorder watermark.

    On a batch DataFrame the watermark changes nothing; on a stream it lets
    Spark close windows and drop state.
    """
    return df.withColumn("event_time", windows.event_time_ms("ts")).withWatermark("event_time", delay)


def tumble_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum readings per sensor in 5 s tumbling event-time windows."""
    df = event_time_readings(readings(spark, folder))
    agg = windows.time_windows(df, KEY, F.col("event_time"), "5 seconds", None, _event_aggs(), sparse=True)
    return _event_window_result(agg)


def slide_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum readings per sensor in 6 s event-time windows sliding every 3 s."""
    df = event_time_readings(readings(spark, folder))
    agg = windows.time_windows(df, KEY, F.col("event_time"), "6 seconds", "3 seconds", _event_aggs(), sparse=True)
    return _event_window_result(agg)


def session_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum readings per sensor in event-time sessions with a 4 s gap."""
    out = windows.sessions(readings(spark, folder), KEY, "ts", 4000, _event_aggs())
    return out.select("sensor_id", "window_start", "window_end", "rows", "vc_sum")


# ---------------------------------------------------------- arrival-time windows

# 5 s tumbling processing-time windows on arrival.
TUMBLE_PROCESSING_TIME_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 5 SECOND AS window_end,
       count(*) AS rows
FROM sensor_readings GROUP BY 1, 2, 3
"""

# 6 s processing-time windows sliding every 3 s.
SLIDE_PROCESSING_TIME_SQL = """
WITH s AS (
  SELECT sensor_id,
         time_bucket(INTERVAL 3 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') - INTERVAL 3 SECOND * k AS window_start
  FROM sensor_readings, range(2) AS t(k)
)
SELECT sensor_id, window_start, window_start + INTERVAL 6 SECOND AS window_end, count(*) AS rows
FROM s GROUP BY 1, 2
"""

# Sessions on arrival closed by more than 5 s of silence.
SESSION_PROCESSING_TIME_SQL = """
WITH o AS (
  SELECT sensor_id, arrived_at, lag(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at) AS prev
  FROM sensor_readings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR arrived_at - prev > INTERVAL 5 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT sensor_id, min(arrived_at) AS window_start, max(arrived_at) + INTERVAL 5 SECOND AS window_end,
       count(*) AS rows
FROM s GROUP BY sensor_id, sid
"""

# Arrival sessions where each reading keeps its session open for vc seconds.
SESSION_DYNAMIC_GAP_SQL = """
WITH r AS (
  SELECT sensor_id, arrived_at, arrived_at + to_seconds(vc) AS reach
  FROM sensor_readings WHERE vc IS NOT NULL AND vc > 0
), o AS (
  SELECT *, max(reach) OVER (PARTITION BY sensor_id ORDER BY arrived_at, reach
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach
  FROM r
), s AS (
  SELECT *, sum(CASE WHEN prev_reach IS NULL OR arrived_at > prev_reach THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY arrived_at, reach
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT sensor_id, min(arrived_at) AS window_start, max(reach) AS window_end, count(*) AS rows
FROM s GROUP BY sensor_id, sid
"""

# Per sensor and 5 s arrival window: last-arrived ts and summed level.
WINDOW_REDUCE_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       arg_max(ts, (arrived_at, seq)) AS ts, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2
"""

# Per sensor and 5 s arrival window: summed level.
WINDOW_AGGREGATE_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 5 SECOND AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2, 3
"""

WINDOW_APPLY_SQL = TUMBLE_PROCESSING_TIME_SQL


def _arrival_windows(df: DataFrame, size: str, slide: str | None, aggs) -> DataFrame:
    agg = windows.time_windows(df, KEY, F.col("arrived_at"), size, slide, aggs, sparse=True)
    return agg.select("sensor_id", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *[a for a in agg.columns if a not in ("sensor_id", "window")])


def tumble_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per sensor in 5 s tumbling windows of arrival time."""
    return _arrival_windows(readings(spark, folder), "5 seconds", None, [F.count(F.lit(1)).alias("rows")])


def slide_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per sensor over 6 s arrival windows sliding every 3 s."""
    return _arrival_windows(readings(spark, folder), "6 seconds", "3 seconds", [F.count(F.lit(1)).alias("rows")])


def _micros_to_ts(col):
    return F.timestamp_micros(col)


def session_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per sensor until 5 s of arrival silence."""
    df = readings(spark, folder).withColumn("_t", arrival_num())
    out = windows.sessions(df, KEY, "_t", 5_000_000, [F.count(F.lit(1)).alias("rows")])
    return out.select("sensor_id", _micros_to_ts(F.col("window_start")).alias("window_start"),
                      _micros_to_ts(F.col("window_end")).alias("window_end"), "rows")


def session_dynamic_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival sessions where each reading sets its own gap: its level in seconds."""
    df = valued(spark, folder).where(F.col("vc") > 0).withColumn("_t", arrival_num())
    end = F.col("_t") + F.col("vc").cast("long") * 1_000_000
    out = windows.sessions(df, KEY, "_t", 0, [F.count(F.lit(1)).alias("rows")], end_col=end)
    return out.select("sensor_id", _micros_to_ts(F.col("window_start")).alias("window_start"),
                      _micros_to_ts(F.col("window_end")).alias("window_end"), "rows")


def window_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s arrival window: the last-arrived ts and the summed level."""
    aggs = [F.max_by("ts", F.struct("arrived_at", "seq")).alias("ts"), F.sum(F.col("vc").cast("long")).alias("vc_sum")]
    return _arrival_windows(valued(spark, folder), "5 seconds", None, aggs).drop("window_end")


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s arrival window: the incrementally aggregated sum of levels."""
    return _arrival_windows(valued(spark, folder), "5 seconds", None, [F.sum(F.col("vc").cast("long")).alias("vc_sum")])


WindowFunction = Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[tuple]]


def apply_to_windows(df: DataFrame, size: str, fn: WindowFunction, schema: str) -> DataFrame:
    """Apply ``fn`` to every (sensor, arrival window) and all of its rows.

    ``fn`` gets ``(sensor_id, window_start, window_end)`` and the window's rows in
    arrival order as an iterator of Arrow batches, and yields rows of ``schema``.
    """
    # The bounds follow from the arrival time, so they are added after the shuffle.
    dealt = df.repartition("sensor_id", sq.bucket_of(arrival_num(), windows.window_micros(df.sparkSession, size)))
    bounds = F.window("arrived_at", size)
    rows = dealt.withColumns({"window_start": bounds["start"], "window_end": bounds["end"]})
    return udfs.keyed_process(rows, ["sensor_id", "window_start", "window_end"], ARRIVAL, fn, schema, dealt=True)


def count_rows(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    yield *key, sum(batch.num_rows for batch in batches)


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 5 s arrival window, a function over all its rows; here its key, bounds and count."""
    rows = readings(spark, folder).select("sensor_id", *ARRIVAL)
    return apply_to_windows(rows, "5 seconds", count_rows, "sensor_id string, window_start timestamp, window_end timestamp, rows long")


# --------------------------------------------------------------- count windows

# Sums over tumbling windows of 5 readings in arrival order; full windows only.
TUMBLE_COUNT_SQL = """
WITH n AS (
  SELECT sensor_id, seq, vc,
         row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS n
  FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT sensor_id, arg_min(seq, n) AS first_seq, arg_max(seq, n) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY sensor_id, (n - 1) // 5 HAVING count(*) = 5
"""

# On every second reading, the sum of the last 5 and the ts of the oldest.
SLIDE_COUNT_SQL = """
WITH n AS (
  SELECT sensor_id, seq, ts, vc,
         row_number() OVER w AS n,
         CAST(sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum,
         first_value(ts) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS oldest_ts
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY arrived_at, seq)
)
SELECT seq, sensor_id, oldest_ts AS ts, vc_sum FROM n WHERE n % 2 = 0
"""


def tumble_count(spark: SparkSession, folder: str) -> DataFrame:
    """Sum levels per sensor over tumbling windows of 5 readings; no partial tail."""
    out = windows.count_windows(valued(spark, folder), KEY, ARRIVAL, arrival_num(), 5, "vc")
    return out.select("sensor_id", "first_seq", "last_seq", F.col("value_sum").cast("long").alias("vc_sum"))


def slide_count(spark: SparkSession, folder: str) -> DataFrame:
    """On every second reading of a sensor, sum the levels of its last 5 readings."""
    out = windows.sliding_count_windows(valued(spark, folder), KEY, ARRIVAL, arrival_num(), 5, 2, "vc",
                                        ["seq", "sensor_id", "ts"])
    return out.select("seq", "sensor_id", F.col("oldest.ts").alias("ts"), F.col("value_sum").alias("vc_sum"))


# ---------------------------------------------------------------------- timers

# Distinct event-time timers at ts + 5 s per sensor, with their registrations.
EVENT_TIMER_SQL = """
SELECT sensor_id, ts + 5000 AS fire_ts, count(*) AS registrations FROM sensor_readings GROUP BY 1, 2
"""


def event_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading registers a timer at ts + 5 s; equal (sensor, time) timers fire once."""
    timers = readings(spark, folder).select("sensor_id", (F.col("ts") + 5000).alias("fire_ts"))
    return sq.gathered(timers, ["sensor_id", "fire_ts"]).groupBy("sensor_id", "fire_ts").agg(
        F.count(F.lit(1)).alias("registrations"))


def heartbeats(df: DataFrame, period_ms: int = 200) -> DataFrame:
    """The endless series of ticks that readings start for their sensor.

    A reading's first tick comes ``period_ms`` after its arrival, the next ones every
    ``period_ms``.  The series never ends, so it is returned as a rule, one row for
    each: sensor_id, first_tick, period_ms, started_by (smallest ``seq``), readings.
    Readings of a sensor that arrive in the same millisecond start one series.
    """
    first = F.timestamp_millis(F.unix_millis("arrived_at") + period_ms)
    ticks = df.select("sensor_id", "seq", first.alias("first_tick"))
    return sq.gathered(ticks, ["sensor_id", "first_tick"]).groupBy("sensor_id", "first_tick").agg(
        F.lit(period_ms).cast("long").alias("period_ms"), F.min("seq").alias("started_by"), F.count(F.lit(1)).alias("readings"))


def heartbeat_timer(spark: SparkSession, folder: str) -> DataFrame:
    """The ticks every 200 ms that each reading starts for its sensor, as one row per series."""
    return heartbeats(readings(spark, folder))


# ----------------------------------------------------------- tables and routing

# Total level and reading count per sensor.
SENSOR_TABLE_SUM_SQL = """
SELECT sensor_id, CAST(sum(vc) AS BIGINT) AS vc_sum, count(vc) AS readings
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id
"""

# Readings of one sensor, repeats kept.
SENSOR_FILTER_EXPORT_SQL = """
SELECT sensor_id, ts, vc FROM sensor_readings WHERE sensor_id = 'ws_00_00001'
"""

# Each reading to 'main', and also to 'high' (vc > 10) or 'mid' (5 < vc <= 10).
SENSOR_SIDE_OUTPUTS_SQL = """
SELECT seq, sensor_id, ts, vc, 'main' AS output FROM sensor_readings
UNION ALL SELECT seq, sensor_id, ts, vc, 'high' FROM sensor_readings WHERE vc > 10
UNION ALL SELECT seq, sensor_id, ts, vc, 'mid' FROM sensor_readings WHERE vc > 5 AND vc <= 10
"""

# One row per distinct seq.
SENSOR_DEDUP_SQL = """
SELECT DISTINCT seq, sensor_id, ts, vc, arrived_at FROM sensor_readings
"""

# Latest control switch not after each reading, and the branch it selects.
CONTROL_ASOF_JOIN_SQL = """
SELECT r.seq, r.sensor_id, r.ts, u.switch_value,
       CASE WHEN u.switch_value = '1' THEN 'logic_1' WHEN u.switch_value = '2' THEN 'logic_2'
            ELSE 'default' END AS branch
FROM sensor_readings r
ASOF LEFT JOIN (SELECT ts, switch_value FROM switch_updates
                QUALIFY row_number() OVER (PARTITION BY ts ORDER BY update_id DESC) = 1) u
  ON r.ts >= u.ts
"""


def declare_source_table(spark: SparkSession, name: str, df: DataFrame, event_time: str = "ts",
                         unit: str = "ms", delay: str | None = None) -> str:
    """Register ``df`` as a named source table with a derived event-time column.

    The view carries ``rowtime``, a timestamp computed from ``event_time`` in
    the given epoch ``unit``, and, when ``delay`` is given, a watermark on it.
    """
    conv = {"ms": F.timestamp_millis, "s": F.timestamp_seconds, "us": F.timestamp_micros}[unit]
    t = df.withColumn("rowtime", conv(F.col(event_time)))
    if delay:
        t = t.withWatermark("rowtime", delay)
    t.createOrReplaceTempView(name)
    return name


def sensor_table_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total level and reading count per sensor, via SQL over a declared source table."""
    src = declare_source_table(spark, "sensor_source", readings(spark, folder), "ts", "ms", "3 seconds")
    return spark.sql(f"SELECT sensor_id, sum(vc) AS vc_sum, count(vc) AS readings FROM {src} "
                     "WHERE vc IS NOT NULL GROUP BY sensor_id")


def export_pipe_delimited(df: DataFrame, path: str) -> None:
    """Write rows as headerless '|'-delimited text files (null as an empty field).

    The folder must not exist yet; nothing already there is replaced.
    """
    df.write.mode("errorifexists").option("sep", "|").option("header", "false").option("nullValue", "") \
        .option("emptyValue", "").csv(path)


def read_pipe_delimited(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("sep", "|").option("header", "false").csv(path)


def sensor_filter_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one sensor's readings as pipe-delimited files and read them back."""
    rows = readings(spark, folder).where(F.col("sensor_id") == HOT_SENSOR).select("sensor_id", "ts", "vc")
    path = f"{work_dir(spark, 'sensor_filter_export')}/rows"
    export_pipe_delimited(rows, path)
    schema = SENSOR_READINGS.__class__([SENSOR_READINGS[c] for c in ("sensor_id", "ts", "vc")])
    return read_pipe_delimited(spark, path, schema)


def level_routes() -> dict[str, Column]:
    return {"main": F.lit(True), "high": F.col("vc") > 10, "mid": (F.col("vc") > 5) & (F.col("vc") <= 10)}


def route_outputs(df: DataFrame) -> DataFrame:
    """Tag each reading with every output it reaches: 'main', plus 'high'
    (vc > 10) or 'mid' (5 < vc <= 10).  Null levels reach 'main' only."""
    tags = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in level_routes().items()]))
    return df.select("seq", "sensor_id", "ts", "vc", F.explode(tags).alias("output"))


def sensor_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading in the main output, and high and middle ones in a table of their own as well."""
    rows = readings(spark, folder).select("seq", "sensor_id", "ts", "vc")
    return write_outputs(rows, f"{work_dir(spark, 'side-outputs')}/outputs", level_routes())


def sensor_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct seq (redelivered copies dropped)."""
    return readings(spark, folder).dropDuplicates(["seq"])


def sensor_level_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile level per sensor.

    ``percentile_approx`` keeps a bounded sketch per sensor; ``accuracy``
    10,000 gives a rank error of at most 1/10,000 of the sensor's readings.
    """
    df = valued(spark, folder)
    q = F.percentile_approx("vc", [0.5, 0.95], accuracy)
    return df.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "sensor_id", "readings", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))


def control_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading under the latest control switch: 'logic_1', 'logic_2' or 'default'."""
    data = readings(spark, folder).select("seq", "sensor_id", "ts")
    ctl = read_table(spark, folder, "switch_updates")
    j = joins.control_asof_join(data, ctl, "ts", "update_id", "switch_value")
    branch = (F.when(F.col("switch_value") == "1", F.lit("logic_1"))
              .when(F.col("switch_value") == "2", F.lit("logic_2")).otherwise(F.lit("default")))
    return j.select("seq", "sensor_id", "ts", "switch_value", branch.alias("branch"))


# ---------------------------------------------------------------------- alerts

RISE_DELAY_US = 5_000_000


def rising_alert_outputs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The main output (an 'ok' record per reading) and the alert side output."""
    ok = df.select("seq", "sensor_id", "ts", "vc", F.lit("ok").alias("status"))
    alerts = alerts_mod.rising_alerts(df, KEY, ARRIVAL, arrival_num(), "vc", arrival_num(), RISE_DELAY_US, "seq")
    return ok, alerts.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_at"),
                             F.col("armed_by").alias("armed_seq"))


def write_alerts(df: DataFrame, path: str) -> DataFrame:
    """Both outputs as the tables ``ok`` and ``alerts``."""
    ok, alerts = rising_alert_outputs(df)
    rows = ok.unionByName(alerts.withColumn("status", F.lit("alert")), allowMissingColumns=True)
    return write_outputs(rows, path, {"ok": F.col("status") == "ok", "alerts": F.col("status") == "alert"})


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised when a sensor's level keeps rising for 5 s of arrival time."""
    written = write_alerts(valued(spark, folder), f"{work_dir(spark, 'rising-alert')}/outputs")
    return output(written, "alerts").select("sensor_id", "alert_at", "armed_seq")


# Per sensor and UTC day of event time: readings with a level, min, max, mean
# and the share of high readings (60 or more).
SENSOR_DAILY_LEVELS_SQL = """
SELECT sensor_id, CAST(floor(ts / 86400000) * 86400000 AS BIGINT) AS day_start, count(*) AS readings,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc,
       avg(CASE WHEN vc >= 60 THEN 1.0 ELSE 0.0 END) AS high_share
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2
"""


def sensor_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily level report per sensor: count, min, max, mean and share of high readings."""
    df = valued(spark, folder)
    return df.groupBy("sensor_id", sq.bucket_of(F.col("ts"), 86_400_000).alias("day_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc"), F.avg(F.when(F.col("vc") >= 60, 1.0).otherwise(0.0)).alias("high_share"))
