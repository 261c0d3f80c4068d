"""Declared schemas of the event tables and readers for them.

Schemas are always given to Spark explicitly; nothing is inferred from data.
Readers take the folder as an argument and only select, so Catalyst pushes
column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FEED_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RECEIPTS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

SWITCH_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("switch_value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "feed_messages": FEED_MESSAGES,
    "word_lines": WORD_LINES,
    "user_behavior": USER_BEHAVIOR,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "switch_updates": SWITCH_UPDATES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one event table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
