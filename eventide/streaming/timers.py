"""Event-time timers of sensors on a stream, which late readings set off, too."""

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

#: Each sensor's timers are spread over so many keys by their time, so that a busy sensor isn't one task; each key takes time.
SPREAD = 2


class ReadingTimers(KeyedLogic):
    """Counts the readings behind each time, and puts the times out that the clock has passed.

    A Spark timer is kept for the earliest waiting time only; when it fires, all
    times up to the clock are due.
    """

    #: The waiting times, ascending, and their readings, both as 64-bit integers.
    state = "times binary, counts binary"
    output = "sensor_id string, fire_ts long, registrations long"

    def on_rows(self, key: tuple, rows: pd.DataFrame, kept: tuple | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple] | pd.DataFrame]:
        times, counts = np.unique(rows["fire_ts"].to_numpy(), return_counts=True)
        timed = None
        if kept:
            before, many = unpacked(kept)
            timed = int(before[0])
            times, place = np.unique(np.concatenate([before, times]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([many, counts])).astype(np.int64)
        return self.due(key[0], times, counts, timed, timers)

    def on_timer(self, key: tuple, at_ms: int, kept: tuple | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple] | pd.DataFrame]:
        return self.due(key[0], *unpacked(kept), None, timers) if kept else (None, ())

    def due(self, sensor: str, times: np.ndarray, counts: np.ndarray, timed: int | None, timers: Timers) -> tuple[tuple | None, Iterable[tuple] | pd.DataFrame]:
        """What goes on waiting, and the rows that are due; ``timed`` is the time that a Spark timer is already set for."""
        passed = int(np.searchsorted(times, timers.clock_ms, side="right"))
        left = times[passed:]
        if len(left) and left[0] != timed:
            timers.set(int(left[0]))
        out = pd.DataFrame({"sensor_id": sensor, "fire_ts": times[:passed], "registrations": counts[:passed]}) if passed else ()
        return ((left.tobytes(), counts[passed:].tobytes()) if len(left) else None), out


def unpacked(kept: tuple) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(kept[0], np.int64), np.frombuffer(kept[1], np.int64)


def start_event_timers(spark: SparkSession, landing: str, checkpoint: str, table: str, *, delay_ms: int = 5000,
                       trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Every reading sets a timer ``delay_ms`` after its ``ts``; equal times of a sensor are one timer.

    A timer fires once the stream's event time has reached it.  A reading that comes
    only after that sets its timer off at once, however late it is.
    """
    readings = read_stream_table(spark, landing, "sensor_readings", max_files)
    fire = F.col("ts") + delay_ms
    rows = readings.select("sensor_id", F.pmod(F.xxhash64(fire), F.lit(SPREAD)).alias("part"), fire.alias("fire_ts"), F.timestamp_millis("ts").alias("event_time"))
    fired = keyed_process(rows, ["sensor_id", "part"], "event_time", ReadingTimers())
    ship_package(spark)
    return (fired.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(BatchTable(table))
            .trigger(**(trigger or {"availableNow": True})).queryName("event_timers").start())


def read_event_timers(spark: SparkSession, table: str) -> DataFrame:
    """Each timer that has fired, with all its readings, those that came after it included."""
    rows = BatchTable(table).read(spark, f"{ReadingTimers.output}, batch_id long")
    return rows.groupBy("sensor_id", "fire_ts").agg(F.sum("registrations").alias("registrations"))
