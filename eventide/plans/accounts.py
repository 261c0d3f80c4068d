"""Misused accounts: likely takeovers, and rings that the same people run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import sequence as sq
from eventide.operators.graph import components
from eventide.sources.tables import read_table

FAIL = "fail"
TAKEOVER_SECONDS, TAKEOVER_FAILURES = 300, 3
RING_SECONDS = 3600

# Successes with at least three failures of the same account in the 300 s before, the same second included.
LOGIN_TAKEOVERS_SQL = """
SELECT s.user_id, s.ts, s.ip, f.failures, f.first_fail_ts
FROM (SELECT row_number() OVER () AS n, * FROM login_events WHERE event_type <> 'fail') s
JOIN (SELECT s.n, count(*) AS failures, min(f.ts) AS first_fail_ts
      FROM (SELECT row_number() OVER () AS n, * FROM login_events WHERE event_type <> 'fail') s
      JOIN login_events f ON f.user_id = s.user_id AND f.event_type = 'fail' AND f.ts BETWEEN s.ts - 300 AND s.ts
      GROUP BY s.n HAVING count(*) >= 3) f ON f.n = s.n
"""


def takeovers(logins: DataFrame, within: int = TAKEOVER_SECONDS, failures: int = TAKEOVER_FAILURES) -> DataFrame:
    """Successful logins after at least ``failures`` failed ones of the same user within ``within`` seconds.

    Accounts are worked off by the hour; failures late in an hour are also
    counted for the next one, so no account has to fit in one task.
    """
    hour = lambda ts: F.floor(ts / 3600)
    ts = F.col("ts")
    failed = logins.where(F.col("event_type") == FAIL).groupBy("user_id", "ts").agg(F.count("*").alias("n"))
    failed = failed.select("user_id", "ts", F.lit(None).cast("string").alias("ip"), "n", F.explode(F.array_distinct(F.array(hour(ts), hour(ts + within)))).alias("hour"))
    passed = logins.where(F.col("event_type") != FAIL).select("user_id", "ts", "ip", F.lit(None).cast("long").alias("n"), hour(ts).alias("hour"))
    before = Window.partitionBy("user_id", "hour").orderBy("ts").rangeBetween(-within, 0)
    rows = passed.unionByName(failed).select("user_id", "ts", "ip", "n", F.sum("n").over(before).alias("failures"),
                                             F.min(F.when(F.col("n").isNotNull(), ts)).over(before).alias("first_fail_ts"))
    return rows.where(F.col("n").isNull() & (F.col("failures") >= failures)).drop("n")


def login_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    return takeovers(read_table(spark, folder, "login_events"))


# Accounts with successes from one address at most an hour apart, directly or through others.
ACCOUNT_RINGS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT user_id, ip, ts FROM login_events WHERE event_type <> 'fail'),
o AS (SELECT user_id, ts, lag(user_id) OVER w AS other, lag(ts) OVER w AS before FROM s WHERE ip IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, user_id)),
e AS (SELECT DISTINCT user_id AS a, other AS b FROM o WHERE ts - before <= 3600 UNION SELECT DISTINCT other, user_id FROM o WHERE ts - before <= 3600),
r(a, b) AS (SELECT DISTINCT user_id, user_id FROM s UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS user_id, min(b) AS ring_id FROM r GROUP BY a)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS accounts FROM g
"""


def rings(logins: DataFrame, within: int = RING_SECONDS) -> DataFrame:
    """Each account with a success, its ring and the ring's size.

    In the order of an address's logins, linking each one with the login before
    it connects the same accounts as linking all pairs would.
    """
    passed = logins.where(F.col("event_type") != FAIL).select("user_id", "ip", "ts").distinct()
    ordered = sq.neighbors(sq.bucketed(passed.where("ip is not null"), F.col("ts")), ["ip"], ["ts", "user_id"], ["ts", "user_id"], prev=1)
    links = ordered.where(F.col("ts") - F.col("prev_1.ts") <= within).select("user_id", F.col("prev_1.user_id").alias("other"))
    roots = components(links, "user_id", "other").withColumnRenamed("node", "user_id")
    found = passed.select("user_id").distinct().join(roots, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("ring_id"))
    sizes = found.groupBy("ring_id").agg(F.count("*").alias("accounts"))
    return found.join(sizes, "ring_id").select("user_id", "ring_id", "accounts")


def account_rings(spark: SparkSession, folder: str) -> DataFrame:
    return rings(read_table(spark, folder, "login_events"))
