"""Event-sequence patterns over each sensor's readings.

Readings with a level are ordered per sensor by (ts, arrived_at, seq); exact
copies are separate adjacent rows.  High is ``vc >= 60`` and Low ``vc < 30``.
Every overlapping match is returned, with the seqs of each step's rows.

Each job is a generic pattern shape from ``eventide.operators.patterns`` with
High/Low step conditions.  The shapes compose skew-safe primitives --
positions and next-row lookups, forward "first later match" scans and
time-bounded stretches -- so a sensor with a large share of the readings is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.operators import sequence as sq
from eventide.plans.sensors import valued
from eventide.session import materialize, work_dir
from eventide.sinks.outputs import OUTPUT, write_outputs

KEY = ["sensor_id"]
EVENT_ORDER = ["ts", "arrived_at", "seq"]
HIGH = 60
LOW = 30
STOP = 120
MINUTE_MS = 60_000

_ROWS = """
WITH r AS (
  SELECT seq, sensor_id, ts, vc,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts, arrived_at, seq) AS pos
  FROM sensor_readings WHERE vc IS NOT NULL
), h AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY pos) AS hp FROM r WHERE vc >= 60
)
"""

# Every High reading alone.
PATTERN_SINGLE_SQL = _ROWS + "SELECT sensor_id, [seq] AS a_seqs, ts AS first_ts, ts AS last_ts FROM r WHERE vc >= 60"

# Every reading with (60 <= vc < 90) or vc < 10.
PATTERN_CONDITIONS_SQL = _ROWS + """
SELECT sensor_id, [seq] AS a_seqs, ts AS first_ts, ts AS last_ts FROM r WHERE (vc >= 60 AND vc < 90) OR vc < 10
"""

# A Low reading immediately followed by a High one.
PATTERN_NEXT_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq] AS a_seqs, [b.seq] AS b_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1 WHERE a.vc < 30 AND b.vc >= 60
"""

# A High reading whose next reading exists and is not High.
PATTERN_NOT_NEXT_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq] AS a_seqs, a.ts AS first_ts, a.ts AS last_ts
FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1 WHERE a.vc >= 60 AND b.vc < 60
"""

# A Low reading with the first later High reading.
PATTERN_FOLLOWED_BY_SQL = _ROWS + """
, n AS (
  SELECT *, min(CASE WHEN vc >= 60 THEN pos END)
            OVER (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS hpos
  FROM r
)
SELECT a.sensor_id, [a.seq] AS a_seqs, [b.seq] AS b_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM n a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.hpos WHERE a.vc < 30
"""

# A Low reading with every later High reading less than a minute after it.
PATTERN_FOLLOWED_BY_ANY_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq] AS a_seqs, [b.seq] AS b_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos > a.pos AND b.ts < a.ts + 60000
WHERE a.vc < 30 AND b.vc >= 60
"""

# Two successive High readings, others skipped.
PATTERN_TIMES_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq, b.seq] AS a_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND b.hp = a.hp + 1
"""

# Two to four successive High readings, others skipped.
PATTERN_TIMES_RANGE_SQL = _ROWS + """
, l AS (
  SELECT sensor_id, list(seq) OVER w AS seqs, list(ts) OVER w AS tss
  FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY hp ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT sensor_id, list_slice(seqs, 1, k) AS a_seqs, tss[1] AS first_ts, tss[k] AS last_ts
FROM l, range(2, 5) AS t(k) WHERE len(seqs) >= k
"""

_STRETCH = """
SELECT a.sensor_id,
       (SELECT list(x.seq ORDER BY x.{n}) FROM {t} x
        WHERE x.sensor_id = a.sensor_id AND x.{n} BETWEEN a.{n} AND e.{n}) AS a_seqs,
       a.ts AS first_ts, e.ts AS last_ts
FROM {t} a JOIN {t} e ON a.sensor_id = e.sensor_id AND e.{n} >= a.{n} + {d} AND e.ts - a.ts < 60000 {extra}
"""

# Three or more successive High readings spanning less than a minute.
PATTERN_TIMES_OR_MORE_SQL = _ROWS + _STRETCH.format(t="h", n="hp", d=2, extra="")

# Two adjacent High rows.
PATTERN_CONSECUTIVE_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq, b.seq] AS a_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1 WHERE a.vc >= 60 AND b.vc >= 60
"""

# Every ordered pair of High readings less than a minute apart.
PATTERN_COMBINATIONS_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq, b.seq] AS a_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND b.hp > a.hp AND b.ts - a.ts < 60000
"""

# Two or more High (non-stop) readings within a minute, not crossing a reading of 120 or more.
PATTERN_UNTIL_SQL = _ROWS + """
, s AS (
  SELECT *, sum(CASE WHEN vc >= 120 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM r
), u AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY pos) AS up FROM s WHERE vc >= 60 AND vc < 120
)
""" + _STRETCH.format(t="u", n="up", d=1, extra="AND e.seg = a.seg")

# Greedy loop of two or three High readings followed directly by a multiple of 10.
PATTERN_GREEDY_SQL = _ROWS + """
, ha AS (
  SELECT h.*, n.seq AS n_seq, n.ts AS n_ts, n.vc AS n_vc
  FROM h LEFT JOIN r n ON n.sensor_id = h.sensor_id AND n.pos = h.pos + 1
)
SELECT a.sensor_id, [a.seq, b.seq] AS a_seqs, [b.n_seq] AS b_seqs, a.ts AS first_ts, b.n_ts AS last_ts
FROM ha a JOIN ha b ON a.sensor_id = b.sensor_id AND b.hp = a.hp + 1
WHERE b.n_vc % 10 = 0 AND b.n_vc < 60
UNION ALL
SELECT a.sensor_id, [a.seq, b.seq, c.seq], [c.n_seq], a.ts, c.n_ts
FROM ha a JOIN ha b ON a.sensor_id = b.sensor_id AND b.hp = a.hp + 1
          JOIN ha c ON a.sensor_id = c.sensor_id AND c.hp = a.hp + 2
WHERE c.n_vc % 10 = 0
"""

# Optional two High readings, then directly a Low one; the Low reading alone also matches.
PATTERN_OPTIONAL_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq, b.seq] AS a_seqs, [n.seq] AS b_seqs, a.ts AS first_ts, n.ts AS last_ts
FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND b.hp = a.hp + 1
         JOIN r n ON n.sensor_id = b.sensor_id AND n.pos = b.pos + 1
WHERE n.vc < 30
UNION ALL
SELECT sensor_id, CAST([] AS BIGINT[]), [seq], ts, ts FROM r WHERE vc < 30
"""

# (Low, directly High) twice, the second pair starting at the first Low after the first.
PATTERN_GROUP_SQL = _ROWS + """
, p AS (
  SELECT a.sensor_id, a.pos, a.seq AS l_seq, a.ts AS l_ts, b.seq AS h_seq, b.ts AS h_ts
  FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1 WHERE a.vc < 30 AND b.vc >= 60
), nl AS (
  SELECT sensor_id, pos, min(CASE WHEN vc < 30 THEN pos END)
         OVER (PARTITION BY sensor_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS lpos
  FROM r
)
SELECT p1.sensor_id, [p1.l_seq, p2.l_seq] AS a_seqs, [p1.h_seq, p2.h_seq] AS b_seqs,
       p1.l_ts AS first_ts, p2.h_ts AS last_ts
FROM p p1 JOIN nl ON nl.sensor_id = p1.sensor_id AND nl.pos = p1.pos
          JOIN p p2 ON p2.sensor_id = p1.sensor_id AND p2.pos = nl.lpos
"""

# A Low reading directly followed by a High one less than 2 s later.
PATTERN_WITHIN_SQL = _ROWS + """
SELECT a.sensor_id, [a.seq] AS a_seqs, [b.seq] AS b_seqs, a.ts AS first_ts, b.ts AS last_ts
FROM r a JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1
WHERE a.vc < 30 AND b.vc >= 60 AND b.ts - a.ts < 2000
"""

# Each Low reading judged by its next reading: matched, timeout, or nothing.
PATTERN_TIMEOUTS_SQL = _ROWS + """
SELECT a.sensor_id, a.seq AS a_seq, a.ts AS a_ts,
       CASE WHEN b.vc >= 60 AND b.ts - a.ts < 2000 THEN b.seq END AS b_seq,
       CASE WHEN b.pos IS NULL OR b.ts - a.ts >= 2000 THEN 'timeout' ELSE 'matched' END AS status
FROM r a LEFT JOIN r b ON a.sensor_id = b.sensor_id AND b.pos = a.pos + 1
WHERE a.vc < 30 AND (b.pos IS NULL OR b.ts - a.ts >= 2000 OR b.vc >= 60)
"""


def _high() -> Column:
    return F.col("vc") >= HIGH


def _low() -> Column:
    return F.col("vc") < LOW


COLS = ["seq", "ts"]


def readings_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a level, bucketed by event time for the sequence operators."""
    return sq.bucketed(valued(spark, folder).select("seq", "sensor_id", "ts", "vc", "arrived_at"), F.col("ts"))


def _matches(df: DataFrame, two_steps: bool = True) -> DataFrame:
    """Format pattern output: seqs per step and the times of the first and last row."""
    rows = F.concat("a", "b") if two_steps else F.col("a")
    cols = [F.col("sensor_id"), F.transform("a", lambda x: x["seq"]).alias("a_seqs")]
    if two_steps:
        cols.append(F.transform("b", lambda x: x["seq"]).alias("b_seqs"))
    return df.select(*cols, F.element_at(rows, 1)["ts"].alias("first_ts"),
                     F.element_at(rows, -1)["ts"].alias("last_ts"))


def pattern_single(spark: SparkSession, folder: str) -> DataFrame:
    """Single step: every High reading is a match."""
    return _matches(patterns.single(valued(spark, folder), KEY, _high(), COLS), two_steps=False)


def pattern_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Single step whose condition combines and/or: (60 <= vc < 90) or vc < 10."""
    cond = ((F.col("vc") >= 60) & (F.col("vc") < 90)) | (F.col("vc") < 10)
    return _matches(patterns.single(valued(spark, folder), KEY, cond, COLS), two_steps=False)


def pattern_next(spark: SparkSession, folder: str) -> DataFrame:
    """Strict contiguity: a Low reading immediately followed by a High one."""
    return _matches(patterns.strict_next(readings_by_time(spark, folder), KEY, EVENT_ORDER, _low(), _high(), COLS))


def pattern_not_next(spark: SparkSession, folder: str) -> DataFrame:
    """Negated next: a High reading whose existing next reading is not High."""
    out = patterns.not_next(readings_by_time(spark, folder), KEY, EVENT_ORDER, _high(), _high(), COLS)
    return _matches(out, two_steps=False)


def pattern_followed_by(spark: SparkSession, folder: str) -> DataFrame:
    """Relaxed contiguity: a Low reading and the first later High reading."""
    return _matches(patterns.followed_by(readings_by_time(spark, folder), KEY, EVENT_ORDER, _low(), _high(), COLS))


def pattern_followed_by_any(spark: SparkSession, folder: str) -> DataFrame:
    """Non-deterministic relaxed contiguity: a Low reading with every later High
    reading less than one minute after it."""
    df = materialize(readings_by_time(spark, folder).where(_low() | _high()))
    return _matches(patterns.followed_by_any(df, KEY, EVENT_ORDER, "ts", _low(), _high(), COLS, MINUTE_MS))


def pattern_times(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly two successive High readings, skipping others between them."""
    out = patterns.times(readings_by_time(spark, folder), KEY, EVENT_ORDER, _high(), COLS, 2, 2)
    return _matches(out, two_steps=False)


def pattern_times_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of two to four successive High readings."""
    out = patterns.times(readings_by_time(spark, folder), KEY, EVENT_ORDER, _high(), COLS, 2, 4)
    return _matches(out, two_steps=False)


def pattern_times_or_more(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of at least three successive High readings spanning less than a minute."""
    highs = sq.positions(readings_by_time(spark, folder).where(_high()), KEY, EVENT_ORDER).drop(sq.BUCKET)
    out = patterns.runs_within(highs, KEY, "ts", MINUTE_MS, ["seq"], min_len=3, width=MINUTE_MS)
    return out.select("sensor_id", F.transform("rows", lambda x: x["seq"]).alias("a_seqs"), "first_ts", "last_ts")


def pattern_consecutive(spark: SparkSession, folder: str) -> DataFrame:
    """Two High readings that are adjacent rows."""
    out = patterns.times(readings_by_time(spark, folder), KEY, EVENT_ORDER, _high(), COLS, 2, 2, consecutive=True)
    return _matches(out, two_steps=False)


def pattern_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of High readings of a sensor less than a minute apart."""
    df = materialize(readings_by_time(spark, folder).where(_high()))
    out = patterns.combinations(df, KEY, EVENT_ORDER, "ts", _high(), COLS, MINUTE_MS)
    return _matches(out, two_steps=False)


def pattern_until(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least two High readings within a minute that stop before a reading of 120 or more."""
    out = patterns.until(readings_by_time(spark, folder), KEY, EVENT_ORDER, "ts", _high(), F.col("vc") >= STOP,
                         COLS, 2, MINUTE_MS)
    return _matches(out, two_steps=False)


def high_sequence(spark: SparkSession, folder: str, nxt: int = 0) -> DataFrame:
    """High readings with ``next_j`` High structs; each High row also carries
    ``after``, the reading directly after it in the full sequence.  High rows
    keep their full-sequence order, so exact copies keep the order in which
    ``after`` was taken."""
    s = sq.neighbors(readings_by_time(spark, folder), KEY, EVENT_ORDER, ["seq", "ts", "vc"], nxt=1)
    s = s.withColumnRenamed("_pos", "_fpos").withColumnRenamed("next_1", "after")
    h = s.where(_high()).select("seq", "sensor_id", "ts", "vc", "arrived_at", "_fpos", sq.BUCKET, "after")
    return sq.neighbors(h, KEY, ["_fpos"], ["seq", "ts", "vc", "after"], nxt=nxt)


def pattern_greedy(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy loop of two or three High readings directly followed by a multiple of 10.

    A two-reading loop whose next reading is itself High is dropped: the
    greedy loop takes that reading instead.
    """
    h = high_sequence(spark, folder, nxt=2)

    def round_after(c: Column) -> Column:
        return (c.getField("vc") % 10) == 0

    two_b = F.col("next_1.after")
    two = h.where(F.col("next_1").isNotNull() & round_after(two_b) & (two_b.getField("vc") < HIGH)).select(
        "sensor_id", F.array("seq", "next_1.seq").alias("a_seqs"), F.array(two_b.getField("seq")).alias("b_seqs"),
        F.col("ts").alias("first_ts"), two_b.getField("ts").alias("last_ts"))
    three_b = F.col("next_2.after")
    three = h.where(F.col("next_2").isNotNull() & round_after(three_b)).select(
        "sensor_id", F.array("seq", "next_1.seq", "next_2.seq").alias("a_seqs"),
        F.array(three_b.getField("seq")).alias("b_seqs"), F.col("ts").alias("first_ts"),
        three_b.getField("ts").alias("last_ts"))
    return two.unionByName(three)


def pattern_optional(spark: SparkSession, folder: str) -> DataFrame:
    """Optional two High readings, then directly a Low one; both forms are emitted."""
    out = patterns.optional_then(readings_by_time(spark, folder), KEY, EVENT_ORDER, _high(), 2, _low(), COLS)
    return _matches(out)


def pattern_group(spark: SparkSession, folder: str) -> DataFrame:
    """(Low, directly High) twice: the second pair starts at the first Low after the first pair."""
    return _matches(patterns.pair_twice(readings_by_time(spark, folder), KEY, EVENT_ORDER, _low(), _high(), COLS))


def pattern_within(spark: SparkSession, folder: str) -> DataFrame:
    """A Low reading directly followed by a High one less than 2 s later."""
    out = patterns.strict_next(readings_by_time(spark, folder), KEY, EVENT_ORDER, _low(), _high(), COLS,
                               ts="ts", within=2000)
    return _matches(out)


def pattern_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Low then directly High within 2 s, also reporting attempts that time out."""
    res = patterns.next_outcomes(readings_by_time(spark, folder), KEY, EVENT_ORDER, "ts", _low(), _high(), 2000,
                                 ["seq", "ts"])
    res = res.select("sensor_id", F.col("a.seq").alias("a_seq"), F.col("a.ts").alias("a_ts"), F.col("b.seq").alias("b_seq"), "status")
    routes = {status: F.col("status") == status for status in ("matched", "timeout")}
    return write_outputs(res, f"{work_dir(spark, 'pattern-timeouts')}/outputs", routes).drop(OUTPUT)
