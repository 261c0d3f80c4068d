"""Idempotent streaming result tables.

``BatchTable`` is a ``foreachBatch`` writer: micro-batch ``n`` is written to
``<path>/batch_id=n`` with overwrite, so a batch that is replayed after a
failure or restart replaces its own earlier output instead of adding to it.
For upserted results (running counts in ``update`` mode) the current table is
the row of the highest batch id per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class BatchTable:
    def __init__(self, path: str, split_by: str | None = None):
        self.path = path.rstrip("/")
        self.split_by = split_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if self.split_by:
            writer = writer.partitionBy(self.split_by)
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row written, with its ``batch_id``."""
        return spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/batch_id=*")

    def read_latest(self, spark: SparkSession, schema: str, keys: Sequence[str]) -> DataFrame:
        """The upserted table: per key, the row of the highest batch id."""
        rows = self.read(spark, schema)
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
