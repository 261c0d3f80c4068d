"""Sensor readings delivered to external stores: key-value, search index, user writer.

Each job computes, with Spark, exactly what the store must finally hold and
hands it to per-task clients.  Without a reachable store the jobs write
through ``FolderClient`` under the session's checkpoint folder and return
what was recorded, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir
from eventide.sinks import writers
from eventide.sources.tables import read_table

ARRIVAL = ["arrived_at", "seq"]

# Last reading per sensor in arrival order, as the store finally holds it.
SENSOR_LATEST_KV_SQL = """
SELECT sensor_id, last.seq AS seq, last.ts AS ts, last.vc AS vc,
       to_json({'id': sensor_id, 'ts': last.ts, 'vc': last.vc}) AS value
FROM (SELECT sensor_id, arg_max({'seq': seq, 'ts': ts, 'vc': vc}, (arrived_at, seq)) AS last
      FROM sensor_readings GROUP BY sensor_id)
"""

SENSOR_DOCUMENT_UPSERT_SQL = SENSOR_LATEST_KV_SQL.replace("AS value", "AS doc")

# Every reading, once, as recorded by the writer.
SENSOR_CUSTOM_WRITER_SQL = """
SELECT seq, sensor_id, ts, vc FROM sensor_readings
"""


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per sensor, its last reading in arrival order with the JSON value {id, ts, vc}."""
    last = writers.latest_per_key(readings, "sensor_id", ARRIVAL, ["seq", "ts", "vc"])
    doc = writers.json_doc({"id": F.col("sensor_id"), "ts": F.col("ts"), "vc": F.col("vc")})
    return last.withColumn("value", doc)


def sensor_latest_kv(spark: SparkSession, folder: str, factory: writers.WriterFactory | None = None) -> DataFrame:
    """Keep the latest reading of each sensor in a key-value store (SET id -> JSON)."""
    entries = latest_readings(read_table(spark, folder, "sensor_readings"))
    out = None
    if factory is None:
        out = work_dir(spark, "sensor_latest_kv")
        factory = writers.folder_writer(out)
    writers.upsert_key_values(entries, "sensor_id", "value", factory)
    if out is None:
        return entries
    stored = writers.read_folder(spark, out, "key string, value string")
    return stored.select(F.col("key").alias("sensor_id"), "value").join(
        entries.select("sensor_id", "seq", "ts", "vc"), "sensor_id").select("sensor_id", "seq", "ts", "vc", "value")


def sensor_document_upsert(spark: SparkSession, folder: str,
                           factory: writers.WriterFactory | None = None) -> DataFrame:
    """Index each sensor's latest reading as a JSON document under the sensor id."""
    docs = latest_readings(read_table(spark, folder, "sensor_readings")).withColumnRenamed("value", "doc")
    out = None
    if factory is None:
        out = work_dir(spark, "sensor_document_upsert")
        factory = writers.folder_writer(out)
    writers.bulk_index(docs, "sensor_id", "doc", "sensors", factory)
    if out is None:
        return docs
    indexed = writers.read_folder(spark, out, "_index string, _id string, doc string")
    return indexed.select(F.col("_id").alias("sensor_id"), "doc").join(
        docs.select("sensor_id", "seq", "ts", "vc"), "sensor_id").select("sensor_id", "seq", "ts", "vc", "doc")


def sensor_custom_writer(spark: SparkSession, folder: str,
                         factory: writers.WriterFactory | None = None) -> DataFrame:
    """Hand every reading to a writer opened once per task; returns what it recorded."""
    rows = read_table(spark, folder, "sensor_readings").select("seq", "sensor_id", "ts", "vc")
    out = None
    if factory is None:
        out = work_dir(spark, "sensor_custom_writer")
        factory = writers.folder_writer(out)
    writers.write_rows(rows, factory)
    if out is None:
        return rows
    return writers.read_folder(spark, out, "seq long, sensor_id string, ts long, vc int")
