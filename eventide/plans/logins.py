"""Repeated login failures: bursts of adjacent failures within 2 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import patterns
from eventide.operators import sequence as sq
from eventide.sources.tables import read_table

KEY = ["user_id"]
LOGIN_ORDER = ["ts", "event_type", "ip"]
FAIL = "fail"
BURST_SECONDS = 2

# Every stretch of two or more adjacent failures (no success between) spanning less than 2 s.
LOGIN_FAILURE_BURSTS_SQL = """
WITH o AS (
  SELECT user_id, ts, event_type,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, event_type, ip NULLS FIRST) AS pos
  FROM login_events
), r AS (
  SELECT *, sum(CASE WHEN event_type <> 'fail' THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o
), f AS (SELECT * FROM r WHERE event_type = 'fail')
SELECT a.user_id, a.ts AS first_ts, b.ts AS last_ts, CAST(b.pos - a.pos + 1 AS INTEGER) AS fails
FROM f a JOIN f b ON a.user_id = b.user_id AND a.run = b.run AND b.pos > a.pos AND b.ts - a.ts < 2
"""


def failure_bursts(logins: DataFrame, within: int = BURST_SECONDS) -> DataFrame:
    """Per user, every run of two or more adjacent failures spanning less than ``within`` seconds.

    A success breaks a run; overlapping matches are all returned.
    """
    rows = logins.select("user_id", "ip", "event_type", "ts")
    b = sq.positions(sq.bucketed(rows, F.col("ts")), KEY, LOGIN_ORDER)
    runs = sq.scan(b, KEY, ["_pos"], {"_run": ("sum", (F.col("event_type") != FAIL).cast("long"))})
    fails = runs.where(F.col("event_type") == FAIL).drop(sq.BUCKET)
    out = patterns.runs_within(fails, KEY, "ts", within, [], min_len=2, group="_run", width=within)
    return out.select("user_id", "first_ts", "last_ts", F.size("rows").alias("fails"))


def login_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return failure_bursts(read_table(spark, folder, "login_events"))


# Per UTC day: failure bursts and the distinct users who had one.
LOGIN_BURST_USERS_DAILY_SQL = """
WITH b AS (""" + LOGIN_FAILURE_BURSTS_SQL + """)
SELECT CAST(floor(first_ts / 86400) * 86400 AS BIGINT) AS day_start, count(*) AS bursts,
       count(DISTINCT user_id) AS users, max(fails) AS longest
FROM b GROUP BY 1
"""


def login_burst_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: failure bursts, distinct users with one, and the longest burst."""
    bursts = login_failure_bursts(spark, folder)
    return bursts.groupBy((F.col("first_ts") - F.pmod(F.col("first_ts"), F.lit(86400))).alias("day_start")).agg(
        F.count(F.lit(1)).alias("bursts"), F.countDistinct("user_id").alias("users"), F.max("fails").alias("longest"))
