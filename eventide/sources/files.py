"""File sources: text lines, delimited records, literal rows; batch and stream.

Schemas are always declared; nothing is inferred from data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files, one row per line: ``line_id``, ``source_file`` and ``line``.

    ``line_id`` follows the order of files by path and of lines within them.
    Large files are read in splits, each by a task that doesn't know how many
    lines come before it.  So the lines of every split are counted first, and
    each line's number is its place in its split after those of earlier ones.
    """
    files, at = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.text(path).select(files.alias("source_file"), at.alias("_split"), F.col("value").alias("line"),
                                         F.monotonically_increasing_id().alias("_row"))
    splits = lines.groupBy("source_file", "_split").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("source_file", "_split").rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    starts = splits.select("source_file", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return lines.join(starts, ["source_file", "_split"]).select((F.col("_start") + F.col("_row") - F.col("_first")).alias("line_id"), "source_file", "line")


def read_line_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Text files arriving in a landing folder, read as a stream of lines."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(landing).select(F.col("_metadata.file_path").alias("source_file"),
                                       F.col("value").alias("line"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, *, sep: str = ",",
                   line_sep: str | None = None, stream: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Headerless delimited files with a declared schema, batch or stream.

    ``mode`` FAILFAST makes a malformed row fail the job, as unguarded number
    parsing would; PERMISSIVE turns bad fields into nulls instead.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schema).option("sep", sep).option("header", "false").option("mode", mode)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def values(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A table from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def parse_delimited(lines: DataFrame, line_col: str, schema: T.StructType, sep: str = ",", *,
                    strict: bool = True) -> DataFrame:
    """Split each text line on ``sep`` into the typed fields of ``schema``.

    With ``strict`` a line with the wrong number of fields or a field that does
    not convert fails the job (``cast`` raises under ANSI mode); otherwise such
    fields become null via ``try_cast``.
    """
    parts = F.split(F.col(line_col), _regex_literal(sep), -1)
    n = len(schema.fields)
    fields = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        val = raw if isinstance(f.dataType, T.StringType) else (
            raw.cast(f.dataType) if strict else raw.try_cast(f.dataType))
        if strict:
            val = F.when(F.size(parts) == n, val).otherwise(
                F.raise_error(F.lit(f"expected {n} fields")).cast(f.dataType))
        fields.append(val.alias(f.name))
    return lines.select(*fields)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def epoch_time(col: str | Column, unit: str) -> Column:
    """Epoch number in ``unit`` ('s', 'ms' or 'us') as a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit](c)
