"""Order and payment jobs: order timeouts and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, patterns
from eventide.session import work_dir
from eventide.sinks.outputs import OUTPUT, write_outputs
from eventide.sources.tables import read_table

ORDER_KEY = ["order_id"]
ORDER_SEQUENCE = ["ts", "event_type", "tx_id"]
PAY_WINDOW_SECONDS = 900

# One row per judged creation: matched when the order's very next event is a
# payment less than 15 minutes later, timeout when there is no next event or it
# comes 15 minutes or more later.
ORDER_TIMEOUTS_SQL = """
WITH ordered AS (
  SELECT order_id, event_type, ts,
         lead(event_type) OVER w AS next_type,
         lead(ts) OVER w AS next_ts
  FROM order_events
  WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_type, tx_id)
)
SELECT order_id, ts AS create_ts,
       CASE WHEN next_type = 'pay' AND next_ts - ts < 900 THEN next_ts END AS pay_ts,
       CASE WHEN next_ts IS NULL OR next_ts - ts >= 900 THEN 'timeout' ELSE 'matched' END AS status
FROM ordered
WHERE event_type = 'create'
  AND (next_ts IS NULL OR next_ts - ts >= 900 OR next_type = 'pay')
"""


def creation_outcomes(orders: DataFrame, within: int = PAY_WINDOW_SECONDS) -> DataFrame:
    """Judge each order creation by the order's next event (see ORDER_TIMEOUTS_SQL)."""
    res = patterns.next_outcomes(
        orders.select("order_id", "event_type", "tx_id", "ts"),
        ORDER_KEY, ORDER_SEQUENCE, "ts",
        start=F.col("event_type") == "create", then=F.col("event_type") == "pay",
        within=within, cols=["ts"])
    return res.select("order_id", F.col("a.ts").alias("create_ts"), F.col("b.ts").alias("pay_ts"), "status")


def write_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Matches to the output ``matched`` and timed-out creations to ``timeout``, in one pass."""
    return write_outputs(outcomes, path, {status: F.col("status") == status for status in ("matched", "timeout")})


def order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched payments and timed-out creations of the order log, one row per creation judged."""
    outcomes = creation_outcomes(read_table(spark, folder, "order_events"))
    return write_outcomes(outcomes, f"{work_dir(spark, 'order-timeouts')}/outputs").drop(OUTPUT)


# Payments matched once with receipts of the same transaction id: per id, in
# (ts, payments first, receipts by channel nulls first) order, a row whose side
# differs from the previous row's is flagged; in each run of flagged rows the
# 1st, 3rd, ... match their predecessor.
PAYMENT_RECONCILIATION_SQL = """
WITH u AS (
  SELECT order_id, tx_id, ts, 0 AS side, CAST(NULL AS VARCHAR) AS pay_channel
  FROM order_events WHERE event_type = 'pay' AND tx_id <> ''
  UNION ALL
  SELECT CAST(NULL AS BIGINT), tx_id, ts, 1, pay_channel FROM receipts WHERE tx_id <> ''
), o AS (
  SELECT *, row_number() OVER w AS pos, lag(side) OVER w AS prev_side, lag(order_id) OVER w AS prev_order,
         lag(ts) OVER w AS prev_ts, lag(pay_channel) OVER w AS prev_channel
  FROM u WINDOW w AS (PARTITION BY tx_id ORDER BY ts, side, order_id, pay_channel NULLS FIRST)
), f AS (
  SELECT *, coalesce(prev_side <> side, false) AS flip FROM o
), z AS (
  SELECT *, max(CASE WHEN NOT flip THEN pos END)
            OVER (PARTITION BY tx_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS zp
  FROM f
)
SELECT CASE WHEN side = 0 THEN order_id ELSE prev_order END AS order_id, tx_id,
       CASE WHEN side = 0 THEN ts ELSE prev_ts END AS pay_ts,
       CASE WHEN side = 1 THEN ts ELSE prev_ts END AS receipt_ts,
       CASE WHEN side = 1 THEN pay_channel ELSE prev_channel END AS pay_channel
FROM z WHERE flip AND (pos - zp) % 2 = 1
"""


def reconcile(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match each payment with a receipt of the same transaction id, each row at most once.

    Empty transaction ids are dropped first: they would all meet in one task
    and can never match.
    """
    pays = orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != "")).select(
        "tx_id", "ts", "order_id")
    recs = receipts.where(F.col("tx_id") != "").select("tx_id", "ts", "pay_channel")
    m = joins.match_once_join(pays, recs, ["tx_id"], ["ts"], ["order_id", "ts"], ["pay_channel", "ts"])
    return m.select(F.col("l.order_id").alias("order_id"), "tx_id", F.col("l.ts").alias("pay_ts"),
                    F.col("r.ts").alias("receipt_ts"), F.col("r.pay_channel").alias("pay_channel"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments reconciled with provider receipts by transaction id."""
    return reconcile(read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts"))


# Hourly payment funnel from the judged creations: creations judged, matched,
# timed out, and seconds from creation to payment among matches.
ORDER_PAYMENT_KPIS_SQL = """
WITH judged AS (""" + ORDER_TIMEOUTS_SQL + """)
SELECT CAST(floor(create_ts / 3600) * 3600 AS BIGINT) AS hour_start,
       count(*) AS judged,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'timeout') AS timed_out,
       avg(pay_ts - create_ts) FILTER (WHERE status = 'matched') AS avg_pay_seconds,
       max(pay_ts - create_ts) FILTER (WHERE status = 'matched') AS max_pay_seconds
FROM judged GROUP BY 1
"""


def order_payment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of order creation: orders judged, paid in time, timed out, and
    the mean and longest time to pay among the paid ones."""
    judged = order_timeouts(spark, folder)
    matched = F.col("status") == "matched"
    wait = F.when(matched, F.col("pay_ts") - F.col("create_ts"))
    return judged.groupBy((F.col("create_ts") - F.pmod(F.col("create_ts"), F.lit(3600))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("judged"), F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timed_out"),
        F.avg(wait).alias("avg_pay_seconds"), F.max(wait).alias("max_pay_seconds"))


# Distinct payments and receipts that aren't the only two with their transaction id, and why.
PAYMENT_EXCEPTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT 'payment' AS source, order_id, tx_id, NULL AS pay_channel, ts FROM order_events WHERE event_type = 'pay'
  UNION ALL SELECT DISTINCT 'receipt', NULL, tx_id, pay_channel, ts FROM receipts
), c AS (
  SELECT *, count(*) FILTER (source = 'payment') OVER w AS payments, count(*) FILTER (source = 'receipt') OVER w AS receipts
  FROM r WINDOW w AS (PARTITION BY tx_id)
)
SELECT source, order_id, tx_id, pay_channel, ts,
       CASE WHEN tx_id = '' THEN 'no_tx_id' WHEN payments = 0 OR receipts = 0 THEN 'no_partner' ELSE 'ambiguous' END AS reason
FROM c WHERE tx_id = '' OR payments <> 1 OR receipts <> 1
"""


def payment_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment and receipt that doesn't settle one to one, with the reason.

    Rows without a transaction id are set aside first; they never meet in a group.
    """
    none = F.lit(None)
    pays = read_table(spark, folder, "order_events").where("event_type = 'pay'").select(
        F.lit("payment").alias("source"), "order_id", "tx_id", none.cast("string").alias("pay_channel"), "ts")
    receipts = read_table(spark, folder, "receipts").select(F.lit("receipt").alias("source"), none.cast("long").alias("order_id"), "tx_id", "pay_channel", "ts")
    rows = pays.unionByName(receipts).distinct()
    named = rows.where("tx_id != ''")
    sides = named.groupBy("tx_id").agg(F.count_if(F.col("source") == "payment").alias("payments"), F.count_if(F.col("source") == "receipt").alias("receipts"))
    reason = F.when((F.col("payments") == 0) | (F.col("receipts") == 0), "no_partner").otherwise("ambiguous")
    open_sides = sides.where("payments != 1 or receipts != 1").select("tx_id", reason.alias("reason"))
    columns = ["source", "order_id", "tx_id", "pay_channel", "ts", "reason"]
    return named.join(open_sides, "tx_id").select(columns).union(rows.where("tx_id = ''").withColumn("reason", F.lit("no_tx_id")).select(columns))
