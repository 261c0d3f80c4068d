"""Row-wise transforms, distribution, unions and table views.

Small, composable DataFrame functions; each is a plain Spark expression so
Catalyst can push filters and prune columns through it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column | str, columns: Sequence[str | Column]) -> DataFrame:
    """Filter, then project: the table form of a stream's where/select."""
    return df.where(condition).select(*columns)


def partition_by_key(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Put equal keys in the same partition (hash partitioning)."""
    cols = [F.col(k) for k in keys]
    return df.repartition(partitions, *cols) if partitions else df.repartition(*cols)


def partition_random(df: DataFrame, partitions: int, row_id: str, seed: int = 42) -> DataFrame:
    """Spread rows pseudo-randomly by a hash of a row id and a seed.

    The assignment depends only on the row, so a retried task sends every row
    to the same partition as before, unlike ``rand()``.
    """
    return df.repartition(partitions, F.xxhash64(F.col(row_id), F.lit(seed)))


def partition_balanced(df: DataFrame, partitions: int) -> DataFrame:
    """Even partitions: round-robin shuffle to grow, ``coalesce`` to shrink without one."""
    if partitions < df.rdd.getNumPartitions():
        return df.coalesce(partitions)
    return df.repartition(partitions)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge tables of one schema by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def co_map_union(left: DataFrame, right: DataFrame, left_map: Mapping[str, Column],
                 right_map: Mapping[str, Column]) -> DataFrame:
    """Map two differently shaped tables onto one schema and merge them.

    ``left_map`` and ``right_map`` give the output columns, in the same order,
    as expressions over each side.
    """
    if list(left_map) != list(right_map):
        raise ValueError("both sides must produce the same columns")
    return left.select(*[c.alias(n) for n, c in left_map.items()]).unionByName(
        right.select(*[c.alias(n) for n, c in right_map.items()]))


def with_processing_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Add the clock time as a column (one value per query or micro-batch)."""
    return df.withColumn(name, F.current_timestamp())


def with_event_time(df: DataFrame, epoch_col: str, unit: str = "ms", name: str = "event_time",
                    delay: str | None = None) -> DataFrame:
    """Declare event time from an epoch column, with an optional watermark.

    ``delay`` "0 seconds" tolerates no disorder; a positive delay bounds the
    disorder.  On a batch DataFrame the watermark has no effect.
    """
    conv = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    out = df.withColumn(name, conv(F.col(epoch_col)))
    return out.withWatermark(name, delay) if delay is not None else out


def show_labeled(df: DataFrame, rows: int, label: str | None = None) -> None:
    """Print the first ``rows`` rows to the console, each prefixed with a label column when given."""
    (df.select(F.lit(label).alias("label"), "*") if label else df).show(rows, truncate=False)


def console_stream(df: DataFrame, label: str | None = None, checkpoint: str | None = None):
    """Start a streaming query that prints each micro-batch to the console."""
    out = df.select(F.lit(label).alias("label"), "*") if label else df
    writer = out.writeStream.format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames referenced by name as ``{name}`` in the query.

    The DataFrames are bound for this query only (no session-wide views), and
    the result is planned by Catalyst like any DataFrame program.
    """
    return spark.sql(query, **views)
