"""Sensor message-feed jobs: decode, filter and republish, changelog, union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import sequence as sq
from eventide.session import work_dir
from eventide.sinks import messages
from eventide.sinks.outputs import write_outputs
from eventide.sources import feed
from eventide.sources.tables import read_table

HOT_SENSOR = "ws_00_00001"

_DECODED = """
WITH p AS (
  SELECT *, CASE WHEN topic = 'sensor-csv' THEN string_split(msg_value, ',') END AS parts FROM {source}
), v AS (
  SELECT *,
    CASE
      WHEN msg_value IS NULL THEN false
      WHEN topic = 'sensor-csv' THEN coalesce(len(parts) = 3 AND parts[1] <> ''
           AND regexp_full_match(parts[2], '-?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
           AND regexp_full_match(parts[3], '-?[0-9]+') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL, false)
      WHEN topic = 'sensor-json' THEN CASE WHEN NOT json_valid(msg_value) THEN false
           WHEN json_type(msg_value) <> 'OBJECT' THEN false
           ELSE coalesce(json_type(msg_value, '$.id') = 'VARCHAR'
           AND json_type(msg_value, '$.ts') IN ('BIGINT', 'UBIGINT')
           AND json_type(msg_value, '$.vc') IN ('BIGINT', 'UBIGINT')
           AND TRY_CAST(json_extract(msg_value, '$.ts') AS BIGINT) IS NOT NULL
           AND TRY_CAST(json_extract(msg_value, '$.vc') AS INTEGER) IS NOT NULL, false) END
      ELSE false END AS is_valid
  FROM p
), d AS (
  SELECT *,
    CASE WHEN is_valid THEN CASE WHEN topic = 'sensor-csv' THEN parts[1]
         ELSE json_extract_string(msg_value, '$.id') END END AS sensor_id,
    CASE WHEN is_valid THEN CASE WHEN topic = 'sensor-csv' THEN CAST(parts[2] AS BIGINT)
         ELSE CAST(json_extract(msg_value, '$.ts') AS BIGINT) END END AS ts,
    CASE WHEN is_valid THEN CASE WHEN topic = 'sensor-csv' THEN CAST(parts[3] AS INTEGER)
         ELSE CAST(json_extract(msg_value, '$.vc') AS INTEGER) END END AS vc
  FROM v
)
"""

_DISTINCT = "(SELECT DISTINCT * FROM feed_messages)"

# Every message once, validated and decoded by its topic's format.
SENSOR_FEED_PARSE_SQL = _DECODED.format(source=_DISTINCT) + """
SELECT topic, msg_partition, msg_offset, is_valid, sensor_id, ts, vc FROM d
"""

# Valid CSV-topic deliveries of one sensor, re-encoded as id,ts,vc.
SENSOR_TOPIC_FILTER_SQL = _DECODED.format(source="feed_messages") + """
SELECT msg_partition, msg_offset, sensor_id, ts, vc,
       sensor_id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(vc AS VARCHAR) AS msg_value
FROM d WHERE topic = 'sensor-csv' AND is_valid AND sensor_id = 'ws_00_00001'
"""

# Retract-and-add changelog of the running level sum per sensor on the JSON topic.
SENSOR_JSON_CHANGELOG_SQL = _DECODED.format(source=_DISTINCT) + """
, s AS (
  SELECT sensor_id, msg_partition, msg_offset, vc,
         sum(vc) OVER w AS total, row_number() OVER w AS n
  FROM d WHERE topic = 'sensor-json' AND is_valid
  WINDOW w AS (PARTITION BY sensor_id ORDER BY published_at, msg_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, msg_partition, msg_offset, true AS is_add, CAST(total AS BIGINT) AS vc_sum
FROM s WHERE n = 1 OR vc <> 0
UNION ALL
SELECT sensor_id, msg_partition, msg_offset, false, CAST(total - vc AS BIGINT)
FROM s WHERE n > 1 AND vc <> 0
"""

# Device readings and valid queue readings on one schema, duplicates kept.
SENSOR_FEED_UNION_SQL = _DECODED.format(source=_DISTINCT) + """
SELECT sensor_id, ts, vc, 'readings' AS origin FROM sensor_readings
UNION ALL
SELECT sensor_id, ts, vc, topic FROM d WHERE is_valid
"""

# Every reading published as a JSON message and decoded back.
PUBLISHED_READINGS_SQL = """
SELECT sensor_id, ts, vc FROM sensor_readings
"""


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def parse_feed(msgs: DataFrame) -> DataFrame:
    """Each distinct message with is_valid and the decoded reading (null when invalid)."""
    return feed.decode_readings(feed.distinct_messages(msgs))


def write_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Valid messages to the output ``readings`` and invalid ones, with their raw value, to ``quarantine``, in one pass."""
    return write_outputs(parsed, path, {"readings": F.col("is_valid"), "quarantine": ~F.col("is_valid")})


def sensor_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the CSV and JSON sensor topics into typed, validated readings."""
    parsed = parse_feed(feed_messages(spark, folder)).select(*feed.MESSAGE_ID, "is_valid", "sensor_id", "ts", "vc", "msg_key", "msg_value", "published_at")
    written = write_parsed(parsed, f"{work_dir(spark, 'sensor-feed')}/outputs")
    return written.select("topic", "msg_partition", "msg_offset", "is_valid", "sensor_id", "ts", "vc")


def topic_filter(spark: SparkSession, msgs: DataFrame, sensor_id: str = HOT_SENSOR) -> DataFrame:
    """SQL insert-select over a declared CSV source: one sensor's valid readings,
    re-encoded as ``id,ts,vc`` message values."""
    decoded = feed.decode_readings(msgs.where(F.col("topic") == feed.CSV_TOPIC))
    decoded.createOrReplaceTempView("sensor_csv_source")
    return spark.sql(
        "SELECT msg_partition, msg_offset, sensor_id, ts, vc, concat_ws(',', sensor_id, CAST(ts AS STRING), "
        "CAST(vc AS STRING)) AS msg_value FROM sensor_csv_source WHERE is_valid AND sensor_id = :sid",
        args={"sid": sensor_id})


def sensor_topic_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Copy one sensor's readings from the CSV topic to an output topic, published without key."""
    kept = topic_filter(spark, feed_messages(spark, folder))
    out = work_dir(spark, "sensor_topic_filter")
    messages.publish(kept.select(F.lit(None).cast("string").alias("key"), F.col("msg_value").alias("value")),
                     "sensor-filtered", folder=out)
    return kept


def changelog(readings: DataFrame, key: str, order: list[str], value: str, id_cols: list[str],
              width: int | None = None) -> DataFrame:
    """Retract-and-add changes of a running sum per key.

    The key's first row adds its sum; each later row retracts the previous sum
    and adds the new one, unless its value is 0 and the sum is unchanged.
    ``order[0]`` is a timestamp; ``width`` is its bucket width, or the cuts between buckets, in microseconds.
    """
    b = sq.bucketed(readings, F.unix_micros(F.col(order[0])), width=width)
    s = sq.scan(b, [key], order, {"_sum": ("sum", F.col(value).cast("long")), "_n": ("count", F.lit(1))})
    changes = F.when(F.col("_n") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("vc_sum")))) \
        .when(F.col(value) == 0, F.array().cast("array<struct<is_add:boolean,vc_sum:bigint>>")) \
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_sum") - F.col(value)).alias("vc_sum")),
                           F.struct(F.lit(True).alias("is_add"), F.col("_sum").alias("vc_sum"))))
    return s.select(key, *id_cols, F.explode(changes).alias("_c")).select(key, *id_cols, "_c.is_add", "_c.vc_sum")


def sensor_json_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Running level sum per sensor from the JSON topic, as a retract-and-add changelog."""
    raw = feed_messages(spark, folder).where(F.col("topic") == feed.JSON_TOPIC)
    # Cuts from the raw column spare decoding the messages twice; there are
    # fewer decoded rows, so buckets can only come out smaller than the target.
    width = sq.bucket_cuts(raw, F.unix_micros(F.col("published_at")))
    parsed = parse_feed(raw).where("is_valid")
    return changelog(parsed, "sensor_id", ["published_at", "msg_partition", "msg_offset"], "vc",
                     ["msg_partition", "msg_offset"], width=width)


def sensor_feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings plus valid readings of both topics on one schema, duplicates kept."""
    devices = read_table(spark, folder, "sensor_readings").select("sensor_id", "ts", "vc",
                                                                  F.lit("readings").alias("origin"))
    queued = parse_feed(feed_messages(spark, folder)).where("is_valid").select(
        "sensor_id", "ts", "vc", F.col("topic").alias("origin"))
    return devices.unionByName(queued)


def decode_json_messages(published: DataFrame) -> DataFrame:
    """Read back published JSON values: sensor_id, ts, vc and the raw value."""
    v = F.try_parse_json("value")
    return published.select(F.try_variant_get(v, "$.id", "string").alias("sensor_id"),
                            F.try_variant_get(v, "$.ts", "bigint").alias("ts"),
                            F.try_variant_get(v, "$.vc", "int").alias("vc"), F.col("value").alias("msg_value"))


def sensor_json_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every reading as a keyless JSON message and decode what was published."""
    readings = read_table(spark, folder, "sensor_readings")
    msgs = readings.select(F.lit(None).cast("string").alias("key"),
                           messages.json_value(F.col("sensor_id").alias("id"), "ts", "vc").alias("value"))
    out = work_dir(spark, "sensor_json_publish")
    messages.publish(msgs, "sensor-json-out", folder=out)
    return decode_json_messages(messages.read_published(spark, out, "sensor-json-out"))
