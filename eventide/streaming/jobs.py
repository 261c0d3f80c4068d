"""Structured Streaming jobs over landing folders of event files.

Each ``start_*`` function reads a folder of Parquet files as a stream, keeps
its state in the checkpoint folder it is given, and writes through an
idempotent ``BatchTable`` -- so a stopped query resumes from its checkpoint
without losing or double-counting input.  ``trigger`` is passed to
``writeStream.trigger`` (for example ``{"availableNow": True}`` to process
what has landed and stop, or ``{"processingTime": "5 seconds"}``).

Stateful jobs use ``applyInPandasWithState`` over hash buckets of their key:
one Python call handles every key of a bucket in a micro-batch, and the
bucket's state holds one entry per key, so the Python cost follows the rows,
not the number of keys.  Rows arrive unsorted and possibly in several chunks,
so each function sorts what it got by key and order before walking it.  Event-time timers need the input to arrive in event-time
order across micro-batches (ties inside one batch), as a log replayed in
time order does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans.text import tokens
from eventide.session import ship_package
from eventide.sources.files import read_line_stream
from eventide.sources.tables import read_stream_table
from eventide.streaming.sinks import BatchTable

DEFAULT_TRIGGER = {"availableNow": True}


def _frames(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    return pd.concat(parts) if parts else pd.DataFrame()


def _start(df: DataFrame, mode: str, checkpoint: str, sink: BatchTable, trigger: dict | None,
           name: str) -> StreamingQuery:
    ship_package(df.sparkSession)
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**(trigger or DEFAULT_TRIGGER)).queryName(name).start())


# ------------------------------------------------------------------ word count

def start_word_count(spark: SparkSession, landing: str, checkpoint: str, table: str,
                     trigger: dict | None = None, max_files: int | None = None, *, text_files: bool = False) -> StreamingQuery:
    """Running word count over arriving text, upserted per batch: Parquet tables of lines, or plain ``text_files``."""
    if text_files:
        lines = read_line_stream(spark, landing, max_files).withColumn("line_id", F.lit(0).cast("long"))
    else:
        lines = read_stream_table(spark, landing, "word_lines", max_files)
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, "update", checkpoint, BatchTable(table), trigger, "word_count")


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read_latest(spark, "word string, count long, batch_id long", ["word"])


# -------------------------------------------------------------- click counts

def start_ad_clicks(spark: SparkSession, landing: str, checkpoint: str, table: str,
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Click counts per (province, ad), each batch upserting the changed counts."""
    clicks = read_stream_table(spark, landing, "ad_clicks", max_files)
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return _start(counts, "update", checkpoint, BatchTable(table), trigger, "ad_clicks_by_province")


def read_ad_clicks(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read_latest(spark, "province string, ad_id long, clicks long, batch_id long",
                                         ["province", "ad_id"])


# ------------------------------------------------------------ unique visitors

def start_unique_visitors(spark: SparkSession, landing: str, checkpoint: str, table: str,
                          trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Distinct page-viewing users: user ids are deduplicated in state, then counted."""
    behavior = read_stream_table(spark, landing, "user_behavior", max_files)
    users = behavior.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    counted = users.groupBy().agg(F.count(F.lit(1)).alias("visitors"))
    return _start(counted, "complete", checkpoint, BatchTable(table), trigger, "unique_visitors")


def read_unique_visitors(spark: SparkSession, table: str) -> DataFrame:
    rows = BatchTable(table).read(spark, "visitors long, batch_id long")
    return rows.orderBy(F.col("batch_id").desc()).limit(1).select("visitors")


# -------------------------------------------------------------- order timeouts

ORDER_OUT = "order_id long, create_ts long, pay_ts long, status string"
ORDER_STATE = "order_ids array<bigint>, pending array<bigint>"
PAY_WINDOW_S = 900
STATE_GROUPS = 256


def state_group(key: str, groups: int):
    """Hash bucket of a key: one Python call per bucket and micro-batch instead
    of one per key.  Each key keeps its own entry in its bucket's state."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(groups))


def _judge_orders(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pending = dict(zip(state.get[0], state.get[1])) if state.exists else {}
    watermark_s = state.getCurrentWatermarkMs() // 1000
    out = []
    if not state.hasTimedOut:
        rows = _frames(chunks)
        if len(rows):
            rows = rows.sort_values(["order_id", "ts", "event_type", "tx_id"], kind="mergesort")
            for order_id, ts, kind in zip(rows["order_id"].tolist(), rows["ts"].tolist(),
                                          rows["event_type"].tolist()):
                created = pending.pop(order_id, None)
                if created is not None:
                    if ts - created >= PAY_WINDOW_S:
                        out.append((order_id, created, None, "timeout"))
                    elif kind == "pay":
                        out.append((order_id, created, ts, "matched"))
                if kind == "create":
                    pending[order_id] = ts
    # Every event before a pending creation's deadline has arrived once the
    # watermark reaches it: that creation timed out.
    for order_id, created in list(pending.items()):
        if created + PAY_WINDOW_S <= watermark_s:
            out.append((order_id, created, None, "timeout"))
            del pending[order_id]
    if pending:
        state.update((list(pending.keys()), list(pending.values())))
        state.setTimeoutTimestamp((min(pending.values()) + PAY_WINDOW_S) * 1000)
    else:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=["order_id", "create_ts", "pay_ts", "status"])


def start_order_timeouts(spark: SparkSession, landing: str, checkpoint: str, table: str,
                         trigger: dict | None = None, max_files: int | None = None,
                         groups: int = STATE_GROUPS) -> StreamingQuery:
    """Order timeouts on the order log as a stream; each pending creation keeps an
    event-time deadline 15 minutes on, and its timeout is emitted once the
    watermark reaches it.  Matches and timeouts land in separate folders of the
    result table (``status=...``)."""
    orders = read_stream_table(spark, landing, "order_events", max_files)
    timed = orders.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "0 seconds")
    judged = timed.withColumn("_g", state_group("order_id", groups)).groupBy("_g").applyInPandasWithState(
        _judge_orders, ORDER_OUT, ORDER_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(judged, "append", checkpoint, BatchTable(table, split_by="status"), trigger, "order_timeouts")


def read_order_timeouts(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read(spark, ORDER_OUT + ", batch_id long").drop("batch_id")


# -------------------------------------------------------- payment reconciliation

PAY_OUT = "order_id long, tx_id string, pay_ts long, receipt_ts long, pay_channel string"
PAY_STATE = ("tx_ids array<string>, sides array<int>, order_ids array<bigint>, ts array<bigint>, "
             "channels array<string>")


def _reconciler(max_wait_s: int | None):
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting = {}
        if state.exists:
            for tx, side, order_id, ts, ch in zip(*state.get):
                waiting[tx] = (side, order_id, ts, ch)
        out = []
        rows = _frames(chunks) if not state.hasTimedOut else pd.DataFrame()
        if len(rows):
            rows = rows.assign(_ch=rows["pay_channel"].fillna(""), _chn=rows["pay_channel"].notna())
            rows = rows.sort_values(["tx_id", "ts", "side", "order_id", "_chn", "_ch"], kind="mergesort",
                                    na_position="first")
            for tx, side, order_id, ts, ch in zip(rows["tx_id"].tolist(), rows["side"].tolist(),
                                                  rows["order_id"].tolist(), rows["ts"].tolist(),
                                                  rows["pay_channel"].tolist()):
                held = waiting.get(tx)
                if held is not None and max_wait_s is not None and ts - held[2] > max_wait_s:
                    held = None
                if held is not None and held[0] != side:
                    pay, rec = (held, (side, order_id, ts, ch)) if side == 1 else ((side, order_id, ts, ch), held)
                    out.append((pay[1], tx, pay[2], rec[2], rec[3]))
                    del waiting[tx]
                else:
                    waiting[tx] = (side, order_id, ts, ch)
        if max_wait_s is not None:
            # Rows that waited longer than the bound can no longer match.
            clock_s = state.getCurrentWatermarkMs() // 1000
            waiting = {tx: w for tx, w in waiting.items() if w[2] + max_wait_s >= clock_s}
        if waiting:
            cols = list(zip(*[(tx,) + tuple(None if isinstance(v, float) and pd.isna(v) else v for v in w)
                              for tx, w in waiting.items()]))
            state.update(tuple(list(c) for c in cols))
            if max_wait_s is not None:
                state.setTimeoutTimestamp((min(w[2] for w in waiting.values()) + max_wait_s + 1) * 1000)
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["order_id", "tx_id", "pay_ts", "receipt_ts", "pay_channel"])
    return run


def start_payment_reconciliation(spark: SparkSession, pay_landing: str, receipt_landing: str, checkpoint: str,
                                 table: str, trigger: dict | None = None, max_files: int | None = None,
                                 groups: int = STATE_GROUPS, max_wait_s: int | None = None) -> StreamingQuery:
    """Reconcile payments and receipts as two live streams; the unmatched row of each
    transaction id waits in keyed state until its partner arrives.

    With ``max_wait_s`` a waiting row only matches a partner at most that many
    seconds later, in either direction (a receipt may precede its payment),
    and is dropped from state once event time has passed that bound; without
    it rows wait forever, as the batch job assumes.
    """
    pays = read_stream_table(spark, pay_landing, "order_events", max_files)
    pays = pays.where((F.col("event_type") == "pay") & (F.col("tx_id") != "")).select(
        "tx_id", F.lit(0).alias("side"), "order_id", "ts", F.lit(None).cast("string").alias("pay_channel"))
    recs = read_stream_table(spark, receipt_landing, "receipts", max_files)
    recs = recs.where(F.col("tx_id") != "").select(
        "tx_id", F.lit(1).alias("side"), F.lit(None).cast("long").alias("order_id"), "ts", "pay_channel")
    both = pays.unionByName(recs).withColumn("_g", state_group("tx_id", groups))
    timeout = GroupStateTimeout.NoTimeout
    if max_wait_s is not None:
        both = both.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "0 seconds")
        timeout = GroupStateTimeout.EventTimeTimeout
    matched = both.groupBy("_g").applyInPandasWithState(_reconciler(max_wait_s), PAY_OUT, PAY_STATE, "append",
                                                        timeout)
    return _start(matched, "append", checkpoint, BatchTable(table), trigger, "payment_reconciliation")


def read_payment_reconciliation(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read(spark, PAY_OUT + ", batch_id long").drop("batch_id")


# --------------------------------------------------------------- login bursts

BURST_OUT = "user_id long, first_ts long, last_ts long, fails int"
BURST_STATE = "user_ids array<bigint>, recent array<array<bigint>>"
BURST_S = 2


def _bursts(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    recent = {u: list(r) for u, r in zip(*state.get)} if state.exists else {}
    out = []
    if not state.hasTimedOut:
        rows = _frames(chunks)
        if len(rows):
            rows = rows.assign(_ipn=rows["ip"].notna(), _ip=rows["ip"].fillna(""))
            rows = rows.sort_values(["user_id", "ts", "event_type", "_ipn", "_ip"], kind="mergesort")
            for user, ts, kind in zip(rows["user_id"].tolist(), rows["ts"].tolist(), rows["event_type"].tolist()):
                if kind != "fail":
                    recent.pop(user, None)
                    continue
                run = [t for t in recent.get(user, []) if ts - t < BURST_S]
                for i, t in enumerate(run):
                    out.append((user, t, ts, len(run) - i + 1))
                run.append(ts)
                recent[user] = run
    # A failure can only join failures less than 2 s before it: once the
    # watermark is 2 s past a user's last failure, that user's run is over.
    watermark_s = state.getCurrentWatermarkMs() // 1000
    recent = {u: r for u, r in recent.items() if r and max(r) + BURST_S > watermark_s}
    if recent:
        state.update((list(recent.keys()), list(recent.values())))
        state.setTimeoutTimestamp((min(max(r) for r in recent.values()) + BURST_S) * 1000)
    else:
        state.remove()
    if out:
        yield pd.DataFrame(out, columns=["user_id", "first_ts", "last_ts", "fails"])


def start_login_bursts(spark: SparkSession, landing: str, checkpoint: str, table: str,
                       trigger: dict | None = None, max_files: int | None = None,
                       groups: int = STATE_GROUPS) -> StreamingQuery:
    """Bursts of two or more adjacent failed logins within 2 s on a live login
    stream.  State keeps only each user's current run of failures of the last
    2 s and is dropped once the watermark passes it."""
    logins = read_stream_table(spark, landing, "login_events", max_files)
    timed = logins.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", "0 seconds")
    bursts = timed.withColumn("_g", state_group("user_id", groups)).groupBy("_g").applyInPandasWithState(
        _bursts, BURST_OUT, BURST_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(bursts, "append", checkpoint, BatchTable(table), trigger, "login_failure_bursts")


def read_login_bursts(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read(spark, BURST_OUT + ", batch_id long").drop("batch_id")


# ------------------------------------------------------------------- dedup

def dedup_stream(readings: DataFrame) -> DataFrame:
    """Drop redelivered readings on a stream, by their ``seq``.

    There is no watermark, since one would also drop readings that come late but
    only once.  The state therefore keeps every ``seq`` seen.
    """
    return readings.dropDuplicates(["seq"])


# ------------------------------------------------------------- event windows

WINDOW_OUT = "sensor_id string, window_start long, window_end long, rows long, vc_sum long"


def start_window_counts(spark: SparkSession, landing: str, checkpoint: str, table: str, *,
                        size: str = "5 seconds", slide: str | None = None, session_gap: str | None = None,
                        delay: str = "3 seconds", trigger: dict | None = None,
                        max_files: int | None = None) -> StreamingQuery:
    """Count and sum readings per sensor in event-time windows on a stream.

    Event time comes from ``ts`` (epoch ms) with a bounded-disorder watermark
    of ``delay``; each window is written once, when the watermark passes its
    end (append mode), and its state is then dropped.  Tumbling by default,
    sliding with ``slide``, session windows with ``session_gap``.  Rows behind
    the watermark are dropped by Spark.
    """
    readings = read_stream_table(spark, landing, "sensor_readings", max_files)
    timed = readings.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    if session_gap:
        window = F.session_window("event_time", session_gap)
    else:
        window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = timed.groupBy("sensor_id", window.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    out = counts.select("sensor_id", F.unix_millis("w.start").alias("window_start"),
                        F.unix_millis("w.end").alias("window_end"), "rows", "vc_sum")
    return _start(out, "append", checkpoint, BatchTable(table), trigger, "window_counts")


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read(spark, WINDOW_OUT + ", batch_id long").drop("batch_id")


def start_dedup(spark: SparkSession, landing: str, checkpoint: str, table: str, trigger: dict | None = None,
                max_files: int | None = None) -> StreamingQuery:
    """Readings with redelivered copies dropped, on a stream (see ``dedup_stream``)."""
    readings = read_stream_table(spark, landing, "sensor_readings", max_files)
    return _start(dedup_stream(readings), "append", checkpoint, BatchTable(table), trigger, "dedup")


def read_dedup(spark: SparkSession, table: str) -> DataFrame:
    schema = "seq long, sensor_id string, ts long, vc int, arrived_at timestamp, batch_id long"
    return BatchTable(table).read(spark, schema).drop("batch_id")


# ------------------------------------------------- per-batch fan-out and joins

def _batch_path(base: str, name: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{name}/batch_id={batch_id}"


def start_side_outputs(spark: SparkSession, landing: str, checkpoint: str, base: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Route each reading to 'main' and, by level, 'high' or 'mid', one table per output.

    Each micro-batch is tagged once, persisted, and written to every output's
    table under its batch id (overwrite), so a replayed batch rewrites rather
    than duplicates its rows.
    """
    from eventide.plans.sensors import route_outputs

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = route_outputs(batch).persist()
        try:
            for name in ("main", "high", "mid"):
                (tagged.where(F.col("output") == name).drop("output").write.mode("overwrite")
                 .parquet(_batch_path(base, name, batch_id)))
        finally:
            tagged.unpersist()

    readings = read_stream_table(spark, landing, "sensor_readings", max_files)
    return (readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or DEFAULT_TRIGGER)).queryName("side_outputs").start())


def start_control_join(spark: SparkSession, landing: str, control_path: str, checkpoint: str, table: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Handle each arriving reading under the latest control switch.

    Every micro-batch re-reads the control table, so updates written there
    apply from their own timestamp on to all readings processed afterwards.
    """
    from eventide.operators.joins import control_asof_join
    from eventide.sources.tables import SWITCH_UPDATES

    def write(batch: DataFrame, batch_id: int) -> None:
        ctl = spark.read.schema(SWITCH_UPDATES).parquet(control_path)
        joined = control_asof_join(batch.select("seq", "sensor_id", "ts"), ctl, "ts", "update_id", "switch_value")
        branch = (F.when(F.col("switch_value") == "1", "logic_1").when(F.col("switch_value") == "2", "logic_2")
                  .otherwise("default"))
        joined.select("seq", "sensor_id", "ts", "switch_value", branch.alias("branch")).write.mode("overwrite") \
            .parquet(_batch_path(table, "rows", batch_id))

    readings = read_stream_table(spark, landing, "sensor_readings", max_files)
    return (readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or DEFAULT_TRIGGER)).queryName("control_join").start())


def start_topic_filter(spark: SparkSession, landing: str, checkpoint: str, out: str, sensor_id: str,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Continuously copy one sensor's valid readings from the CSV topic to an
    output topic as keyless ``id,ts,vc`` messages (an insert-select over a
    declared streaming source)."""
    from eventide.sources.feed import CSV_TOPIC, decode_readings

    msgs = read_stream_table(spark, landing, "feed_messages", max_files)
    decoded = decode_readings(msgs.where(F.col("topic") == CSV_TOPIC))
    kept = decoded.where(F.col("is_valid") & (F.col("sensor_id") == F.lit(sensor_id)))
    records = kept.select(F.lit(None).cast("string").alias("key"),
                          F.concat_ws(",", "sensor_id", F.col("ts").cast("string"),
                                      F.col("vc").cast("string")).alias("value"))
    return (records.writeStream.format("json").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).queryName("topic_filter").start())


# --------------------------------------------------------- exact late data

LATE_WINDOW_MS, LATE_DELAY_MS, LATE_ALLOWED_MS = 5000, 3000, 2000


def start_lateness_split(spark: SparkSession, landing: str, checkpoint: str, base: str,
                         trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Per-event lateness on a stream: window counts of on-time and accepted-late
    readings, and a separate table of dropped readings.

    Spark's own watermark moves only between micro-batches; here each batch
    reads the greatest event time up to the batch before it (one row in
    ``<base>/seen``), applies the per-row rule inside the batch in arrival
    order, and records the greatest time up to its own end.  Batches must be processed in arrival
    order, as a file stream replaying an arrival-ordered log is.
    """
    from eventide.operators import lateness as late
    from eventide.operators import sequence as sq

    seen_path = f"{base.rstrip('/')}/seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        before = f"{seen_path}/batch_id={batch_id - 1}"
        carried = spark.read.schema("max_ts long").parquet(before).first()[0] if _exists(spark, before) else None
        rows = late.max_before(batch, ["arrived_at", "seq"], F.unix_micros("arrived_at"), "ts", "_m", tie="seq")
        m = F.greatest(F.col("_m"), F.lit(carried).cast("long")) if carried is not None else F.col("_m")
        classed = rows.withColumn("class", late.classify(F.col("ts"), m, LATE_WINDOW_MS, LATE_DELAY_MS,
                                                         LATE_ALLOWED_MS)) \
            .withColumn("window_start", sq.bucket_of(F.col("ts"), LATE_WINDOW_MS)).persist()
        try:
            counts = classed.where(F.col("class") != "dropped").groupBy("sensor_id", "window_start").agg(
                F.count(F.when(F.col("class") == "on_time", 1)).alias("on_time"),
                F.count(F.when(F.col("class") == "accepted_late", 1)).alias("accepted_late"))
            counts.write.mode("overwrite").parquet(_batch_path(base, "counts", batch_id))
            classed.where(F.col("class") == "dropped").select("seq", "sensor_id", "ts", "vc", "arrived_at",
                                                              "window_start") \
                .write.mode("overwrite").parquet(_batch_path(base, "late", batch_id))
            top = classed.agg(F.max("ts")).first()[0]
            best = max(x for x in (top, carried) if x is not None) if (top is not None or carried is not None) else None
            spark.createDataFrame([(best,)], "max_ts long").write.mode("overwrite") \
                .parquet(f"{seen_path}/batch_id={batch_id}")
        finally:
            classed.unpersist()

    readings = read_stream_table(spark, landing, "sensor_readings", max_files)
    return (readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or DEFAULT_TRIGGER)).queryName("lateness_split").start())


def read_lateness_counts(spark: SparkSession, base: str) -> DataFrame:
    """Window results summed over batches: on_time, accepted_late and rows per (sensor, window)."""
    counts = spark.read.schema("sensor_id string, window_start long, on_time long, accepted_late long") \
        .parquet(f"{base.rstrip('/')}/counts/batch_id=*")
    return counts.groupBy("sensor_id", "window_start").agg(
        (F.col("window_start") + LATE_WINDOW_MS).alias("window_end"), F.sum("on_time").alias("on_time"),
        F.sum("accepted_late").alias("accepted_late"),
        (F.sum("on_time") + F.sum("accepted_late")).alias("rows"))


def read_late_rows(spark: SparkSession, base: str) -> DataFrame:
    schema = "seq long, sensor_id string, ts long, vc int, arrived_at timestamp, window_start long"
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/late/batch_id=*")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ------------------------------------------------------------ changelog

CHANGE_OUT = "sensor_id string, msg_partition int, msg_offset long, is_add boolean, vc_sum long"
CHANGE_STATE = "sensor_ids array<string>, sums array<bigint>"


def _changes(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = _frames(chunks)
    if not len(rows):
        return
    sums = dict(zip(*state.get)) if state.exists else {}
    rows = rows.sort_values(["sensor_id", "published_at", "msg_partition", "msg_offset"], kind="mergesort")
    out = []
    for sid, part, off, vc in zip(rows["sensor_id"].tolist(), rows["msg_partition"].tolist(),
                                  rows["msg_offset"].tolist(), rows["vc"].tolist()):
        before = sums.get(sid)
        after = (before or 0) + int(vc)
        if before is None:
            out.append((sid, part, off, True, after))
        elif vc != 0:
            out.append((sid, part, off, False, before))
            out.append((sid, part, off, True, after))
        sums[sid] = after
    state.update((list(sums.keys()), list(sums.values())))
    if out:
        yield pd.DataFrame(out, columns=["sensor_id", "msg_partition", "msg_offset", "is_add", "vc_sum"])


def start_json_changelog(spark: SparkSession, landing: str, checkpoint: str, table: str, *,
                         trigger: dict | None = None, max_files: int | None = None,
                         groups: int = STATE_GROUPS) -> StreamingQuery:
    """Running level sum per sensor from the JSON topic as a retract-and-add changelog.

    Redelivered messages are dropped by their position, all of which stay in the
    state; each sensor's running sum lives in keyed state.  Messages must
    arrive in broker-time order across micro-batches.
    """
    from eventide.sources.feed import JSON_TOPIC, MESSAGE_ID, decode_readings

    msgs = read_stream_table(spark, landing, "feed_messages", max_files)
    msgs = msgs.where(F.col("topic") == JSON_TOPIC).dropDuplicates(MESSAGE_ID)
    valid = decode_readings(msgs).where("is_valid").select("sensor_id", "published_at", "msg_partition",
                                                           "msg_offset", "vc")
    changes = valid.withColumn("_g", state_group("sensor_id", groups)).groupBy("_g").applyInPandasWithState(
        _changes, CHANGE_OUT, CHANGE_STATE, "append", GroupStateTimeout.NoTimeout)
    return _start(changes, "append", checkpoint, BatchTable(table), trigger, "json_changelog")


def read_json_changelog(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table).read(spark, CHANGE_OUT + ", batch_id long").drop("batch_id")


# ---------------------------------------------------------------- alerts

ALERT_OUT = "sensor_id string, alert_us long, armed_seq long"
ALERT_STATE = "sensor_ids array<string>, last array<int>, deadline array<bigint>, armed array<bigint>"
RISE_DELAY_US = 5_000_000


def _rising(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    st = {sid: [last, dl, armed] for sid, last, dl, armed in zip(*state.get)} if state.exists else {}
    out = []
    if not state.hasTimedOut:
        rows = _frames(chunks)
        if len(rows):
            t_us = pd.to_datetime(rows["arrived_at"], utc=True).astype("int64") // 1000
            rows = rows.assign(_t=t_us).sort_values(["sensor_id", "_t", "seq"], kind="mergesort")
            for sid, t, seq, vc in zip(rows["sensor_id"].tolist(), rows["_t"].tolist(), rows["seq"].tolist(),
                                       rows["vc"].tolist()):
                s = st.setdefault(sid, [None, None, None])
                if s[1] is not None and s[1] <= t:
                    out.append((sid, s[1], s[2]))
                    s[1] = s[2] = None
                if s[0] is None or vc > s[0]:
                    if s[1] is None:
                        s[1], s[2] = t + RISE_DELAY_US, seq
                else:
                    s[1] = s[2] = None
                s[0] = vc
    # Deadlines the arrival clock has reached fire even without a further row.
    clock_us = state.getCurrentWatermarkMs() * 1000
    for sid, s in st.items():
        if s[1] is not None and s[1] <= clock_us:
            out.append((sid, s[1], s[2]))
            s[1] = s[2] = None
    state.update((list(st.keys()), [s[0] for s in st.values()], [s[1] for s in st.values()],
                  [s[2] for s in st.values()]))
    pending = [s[1] for s in st.values() if s[1] is not None]
    if pending:
        state.setTimeoutTimestamp(-(-min(pending) // 1000))
    if out:
        yield pd.DataFrame(out, columns=["sensor_id", "alert_us", "armed_seq"])


def start_rising_alerts(spark: SparkSession, landing: str, checkpoint: str, table: str, *,
                        trigger: dict | None = None, max_files: int | None = None,
                        groups: int = STATE_GROUPS) -> StreamingQuery:
    """Rising-level alerts on a stream, timed by arrival: a rise arms a 5 s
    deadline unless one is armed, an equal or lower level disarms it, and an
    armed deadline fires once the arrival clock (a zero-delay watermark on
    ``arrived_at``) reaches it, with or without a further reading."""
    readings = read_stream_table(spark, landing, "sensor_readings", max_files).where(F.col("vc").isNotNull())
    timed = readings.withWatermark("arrived_at", "0 seconds")
    alerts = timed.withColumn("_g", state_group("sensor_id", groups)).groupBy("_g").applyInPandasWithState(
        _rising, ALERT_OUT, ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return _start(alerts, "append", checkpoint, BatchTable(table), trigger, "rising_alerts")


def read_rising_alerts(spark: SparkSession, table: str) -> DataFrame:
    rows = BatchTable(table).read(spark, ALERT_OUT + ", batch_id long")
    return rows.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_at"), "armed_seq")
