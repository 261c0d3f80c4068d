"""Publish rows as message-queue records (key, value text).

``publish`` writes to Kafka when brokers are given (the Spark Kafka
connector must be on the classpath) and otherwise to a folder of JSON-lines
files with the same ``key``/``value`` columns, which is how the jobs run
where no broker is reachable.  Writes are plain appends from every task; no
record passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "key string, value string"


def json_value(*cols: str | Column) -> Column:
    """One JSON object per row with the given columns; null fields are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]),
                     {"ignoreNullFields": "false"})


def csv_value(*cols: str) -> Column:
    """Plain ``a,b,c`` text of the given columns (numbers in decimal, no quoting)."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def publish(messages: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
            folder: str | None = None) -> None:
    """Append ``messages`` (columns ``key`` and ``value``; key may be null) to a topic."""
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if bootstrap_servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    elif folder:
        out.write.mode("append").json(f"{folder.rstrip('/')}/{topic}")
    else:
        raise ValueError("give bootstrap_servers or a folder")


def read_published(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read back the records ``publish`` wrote to a folder topic."""
    return spark.read.schema(MESSAGE_SCHEMA).json(f"{folder.rstrip('/')}/{topic}")
