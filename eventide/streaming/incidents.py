"""High-water incidents of sensors on a live stream, escalated when they stay open too long."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import ship_package
from eventide.sources.tables import read_stream_table
from eventide.streaming.keyed import KeyedLogic, Timers, keyed_process
from eventide.streaming.sinks import BatchTable

HIGH, LOW = 60, 30
PATIENCE_MS = 12 * 3_600_000

INCIDENT = "sensor_id string, opened_seq long, opened_us long, closed_us long, peak_vc int, escalated boolean"


class Incidents(KeyedLogic):
    """A level of ``HIGH`` opens an incident, one below ``LOW`` closes it.

    Puts out an incident when it closes, when its patience runs out, and again
    when it rises further after that; the latest row is the incident as it is.
    """

    #: The last reading's place in arrival order, and the open incident.
    state = "last_us long, last_seq long, opened_seq long, opened_us long, peak int, escalated boolean"
    output = INCIDENT

    def on_rows(self, key: tuple, rows: pd.DataFrame, kept: tuple | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple]]:
        last_us, last_seq, opened, since, peak, escalated = kept or (None, None, None, None, None, None)
        at, seq, vc = (rows[c].to_numpy() for c in ("arrived_us", "seq", "vc"))
        new = (vc >= HIGH) | (vc < LOW)
        if last_us is not None:  # others were delivered before
            new &= (at > last_us) | ((at == last_us) & (seq > last_seq))
        if not new.any():
            return kept, ()
        order = np.lexsort((seq[new], at[new]))
        at, seq, vc = at[new][order], seq[new][order], vc[new][order]
        # Of successive high readings only the first and the peak tell something, of low ones the first.
        starts = np.flatnonzero(np.diff(vc >= HIGH, prepend=vc[0] < HIGH))
        known, timed, out = peak, since if opened is not None and not escalated else None, []
        for start, first, top in zip(at[starts].tolist(), seq[starts].tolist(), np.maximum.reduceat(vc, starts).tolist(), strict=True):
            if top >= HIGH and opened is None:
                opened, since, peak, escalated = first, start, top, False
            elif top >= HIGH:
                peak = max(peak, top)
            elif opened is not None:
                out.append((key[0], opened, since, start, peak, start >= since + PATIENCE_MS * 1000))
                opened = since = peak = escalated = None
        waiting = since if opened is not None and not escalated else None
        if waiting != timed:  # an incident that opens and closes among these rows needs no timer
            if timed is not None:
                timers.cancel(deadline_ms(timed))
            if waiting is not None:
                timers.set(deadline_ms(waiting))
        if opened is not None and escalated and peak > known:
            out.append((key[0], opened, since, None, peak, True))
        return (int(at[-1]), int(seq[-1]), opened, since, peak, escalated), out

    def on_timer(self, key: tuple, at_ms: int, kept: tuple | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple]]:
        if kept is None or kept[2] is None or deadline_ms(kept[3]) != at_ms:
            return kept, ()
        return (*kept[:5], True), [(key[0], kept[2], kept[3], None, kept[4], True)]


def deadline_ms(opened_us: int) -> int:
    """The first whole millisecond at which the patience with an incident has run out."""
    return -(-opened_us // 1000) + PATIENCE_MS


def start_incidents(spark: SparkSession, landing: str, checkpoint: str, table: str,
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Track the incidents of every sensor whose readings land, in arrival order, in ``landing``."""
    readings = read_stream_table(spark, landing, "sensor_readings", max_files).where("vc is not null")
    rows = readings.select("sensor_id", "seq", "vc", "arrived_at", F.unix_micros("arrived_at").alias("arrived_us"))
    found = keyed_process(rows, ["sensor_id"], "arrived_at", Incidents())
    ship_package(spark)
    return (found.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(BatchTable(table))
            .trigger(**(trigger or {"availableNow": True})).queryName("high_water_incidents").start())


def read_incidents(spark: SparkSession, table: str) -> DataFrame:
    """Each incident as it was last put out."""
    rows = BatchTable(table).read_latest(spark, f"{INCIDENT}, batch_id long", ["opened_seq"])
    escalated = F.when(F.col("escalated"), F.timestamp_micros(F.col("opened_us") + PATIENCE_MS * 1000))
    return rows.select("sensor_id", "opened_seq", F.timestamp_micros("opened_us").alias("opened_at"),
                       F.timestamp_micros("closed_us").alias("closed_at"), "peak_vc", escalated.alias("escalated_at"))


# Every reading of 60 or more opens an incident unless one is open; the first later one below 30 closes it.
HIGH_WATER_INCIDENTS_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, vc, arrived_at FROM sensor_readings WHERE vc IS NOT NULL),
c AS (
  SELECT *, count(*) FILTER (vc < 30) OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS lows FROM r
), h AS (
  SELECT sensor_id, lows, min_by(seq, (arrived_at, seq)) AS opened_seq, min(arrived_at) AS opened_at, max(vc) AS peak_vc
  FROM c WHERE vc >= 60 GROUP BY sensor_id, lows
), l AS (SELECT sensor_id, lows, arrived_at AS closed_at FROM c WHERE vc < 30)
SELECT h.sensor_id, opened_seq, opened_at, closed_at, peak_vc,
       CASE WHEN closed_at IS NULL OR closed_at >= opened_at + INTERVAL 12 HOUR THEN opened_at + INTERVAL 12 HOUR END AS escalated_at
FROM h LEFT JOIN l ON h.sensor_id = l.sensor_id AND l.lows = h.lows + 1
"""
