"""Decode sensor readings from message-queue values, validating each one.

Two topic formats carry the same reading: ``sensor-csv`` with the text
``id,ts,vc`` and ``sensor-json`` with an object ``{"id":..,"ts":..,"vc":..}``.
Validation is strict and runs in the JVM: CSV fields are checked with a
pattern and a range-checked cast; JSON values are parsed to Spark's VARIANT
type, whose per-field type tells a JSON string from a number, so arrays,
wrong-case keys, non-integer numbers and out-of-range values are rejected
without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_TOPIC = "sensor-csv"
JSON_TOPIC = "sensor-json"
MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]
_INTEGER = r"\A-?[0-9]+\z"  # "$" would also match before a final line break


def _csv_fields(parts: Column) -> tuple[Column, Column, Column, Column]:
    """(is_valid, id, ts, vc) from the ``id,ts,vc`` fields of a split value."""
    sid, ts_s, vc_s = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts, vc = ts_s.try_cast("long"), vc_s.try_cast("int")
    ok = ((F.size(parts) == 3) & (sid != "") & ts_s.rlike(_INTEGER) & vc_s.rlike(_INTEGER)
          & ts.isNotNull() & vc.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return ok, F.when(ok, sid), F.when(ok, ts), F.when(ok, vc)


def _json_fields(value: Column, obj: Column) -> tuple[Column, Column, Column, Column]:
    """(is_valid, id, ts, vc) from the first element of a bracket-wrapped parse."""
    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(obj, path, "variant"))

    ts = F.try_variant_get(obj, "$[0].ts", "bigint")
    vc = F.try_variant_get(obj, "$[0].vc", "int")
    ok = (value.rlike(r"(?s)^\s*\{.*\}\s*$") & F.try_variant_get(obj, "$[1]", "variant").isNull()
          & (kind("$[0].id") == "STRING") & (kind("$[0].ts") == "BIGINT") & (kind("$[0].vc") == "BIGINT")
          & ts.isNotNull() & vc.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return ok, F.when(ok, F.try_variant_get(obj, "$[0].id", "string")), F.when(ok, ts), F.when(ok, vc)


def _wrapped_json(value: Column) -> Column:
    # Parsed wrapped in brackets: a value must be exactly one element, so an
    # object followed by more text is rejected like any malformed value.
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))


def csv_reading(value: Column) -> tuple[Column, Column, Column, Column]:
    """(is_valid, id, ts, vc) of a ``id,ts,vc`` value; fields null when invalid."""
    return _csv_fields(F.split(value, ",", -1))


def json_reading(value: Column) -> tuple[Column, Column, Column, Column]:
    """(is_valid, id, ts, vc) of a JSON object value; fields null when invalid.

    The value must hold exactly one JSON object, and its text must start with
    '{' and end with '}'.
    """
    return _json_fields(value, _wrapped_json(value))


def decode_readings(messages: DataFrame, topic_col: str = "topic", value_col: str = "msg_value") -> DataFrame:
    """Add ``is_valid``, ``sensor_id``, ``ts`` and ``vc`` decoded by each row's topic format.

    The split CSV fields and the parsed JSON are projected once into their own
    columns; every check then reads those instead of parsing again.
    """
    topic, value = F.col(topic_col), F.col(value_col)
    is_csv, is_json = topic == CSV_TOPIC, topic == JSON_TOPIC
    staged = messages.withColumns({
        "_csv": F.when(is_csv & value.isNotNull(), F.split(value, ",", -1)),
        "_json": F.when(is_json & value.isNotNull(), _wrapped_json(value)),
    })
    c_ok, c_id, c_ts, c_vc = _csv_fields(F.col("_csv"))
    j_ok, j_id, j_ts, j_vc = _json_fields(value, F.col("_json"))
    ok = F.when(is_csv, c_ok).when(is_json, j_ok).otherwise(F.lit(False))
    return staged.withColumns({
        "is_valid": ok,
        "sensor_id": F.when(is_csv, c_id).when(is_json, j_id),
        "ts": F.when(is_csv, c_ts).when(is_json, j_ts),
        "vc": F.when(is_csv, c_vc).when(is_json, j_vc),
    }).drop("_csv", "_json")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset); redeliveries collapse."""
    return messages.dropDuplicates(MESSAGE_ID)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str | None = None,
               starting_offsets: str = "latest") -> DataFrame:
    """Read a Kafka topic as a stream of (topic, partition, offset, key, value) text.

    Needs the Spark Kafka connector on the classpath; the caller supplies the
    brokers.  The result has the same columns as the ``feed_messages`` table.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("published_at"))
