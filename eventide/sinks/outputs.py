"""Several output tables from one pass over the rows.

A row goes to every output whose condition it meets.  All outputs are written by
one Spark job and appear together when it commits, each in a folder of its own
below the given path; a failed job leaves none of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

OUTPUT = "output"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_outputs(rows: DataFrame, path: str, routes: Mapping[str, Column]) -> DataFrame:
    """Write ``rows`` to the outputs named in ``routes`` under the new folder ``path``, and read them back.

    The result has a column ``output``; see :func:`output` for one of them.
    """
    names = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in routes.items()]))
    conf = rows.sparkSession.conf
    before = conf.get(WRITERS, None)
    # With a file open for each output, a task needn't sort its rows by output first.
    conf.set(WRITERS, str(len(routes)))
    try:
        rows.withColumn(OUTPUT, F.explode(names)).write.partitionBy(OUTPUT).parquet(path, mode="errorifexists")
    finally:
        conf.unset(WRITERS) if before is None else conf.set(WRITERS, before)
    schema = StructType([*rows.schema.fields]).add(OUTPUT, StringType())
    return rows.sparkSession.read.schema(schema).parquet(path)


def output(written: DataFrame, name: str) -> DataFrame:
    """One of the tables that ``write_outputs`` wrote."""
    return written.where(F.col(OUTPUT) == name).drop(OUTPUT)
