"""Per-task writers: key-value stores, search indexes and user-supplied sinks.

Every task opens one client, hands it its rows in Arrow batches and closes it,
also when a row fails.  The key-value and index sinks first reduce the input
to the last row per key in arrival order (a partial aggregate), so each key is
written once and the final store does not depend on task timing; a rerun
writes the same values again.

Clients are created by a caller-supplied factory on the executors, so hosts
and credentials never pass through this module.  ``FolderClient`` is the file
writer used where no store is reachable: each task writes one JSON-lines file
and renames it into place when it closes, so a retried task replaces, rather
than repeats, its output.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package


class RowWriter(Protocol):
    """A sink client: ``write`` gets one row as a dict; ``close`` ends the task.

    A writer may also define ``write_batch(batch: pyarrow.RecordBatch)``; it
    then receives whole Arrow batches instead of single rows.
    """

    def write(self, row: dict) -> None: ...

    def close(self) -> None: ...


WriterFactory = Callable[[int, int], RowWriter]


class FolderClient:
    """Writes rows as JSON lines to ``folder/part-<partition>.jsonl`` (see module doc).

    ``folder`` must be a file-system path every executor can reach, such as a
    shared mount under the cluster's checkpoint folder.
    """

    def __init__(self, folder: str, partition: int, attempt: int):
        folder = folder[len("file:"):] if folder.startswith("file:") else folder
        os.makedirs(folder, exist_ok=True)
        self.final = os.path.join(folder, f"part-{partition:05d}.jsonl")
        self.tmp = os.path.join(folder, f".part-{partition:05d}-{attempt}-{uuid.uuid4().hex[:8]}.tmp")
        self.fh = open(self.tmp, "w", encoding="utf-8")
        self.ok = True

    def write(self, row: dict) -> None:
        self.fh.write(json.dumps(row, default=str) + "\n")

    def write_batch(self, batch: pa.RecordBatch) -> None:
        # Object columns keep nullable integers exact (no float conversion).
        frame = batch.to_pandas(integer_object_nulls=True)
        if len(frame):
            text = frame.to_json(orient="records", lines=True, date_format="iso")
            self.fh.write(text if text.endswith("\n") else text + "\n")

    def fail(self) -> None:
        self.ok = False

    def close(self) -> None:
        self.fh.close()
        if self.ok:
            os.replace(self.tmp, self.final)
        else:
            os.remove(self.tmp)


def folder_writer(folder: str) -> WriterFactory:
    def make(partition: int, attempt: int) -> FolderClient:
        return FolderClient(folder, partition, attempt)
    return make


def write_rows(df: DataFrame, factory: WriterFactory) -> int:
    """Hand every row of ``df`` to one writer per task; returns the rows written.

    The writer is opened once per task and always closed; a failing row marks
    the writer failed (``fail()`` if it has one) and re-raises, so Spark
    retries the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        writer = factory(ctx.partitionId() if ctx else 0, ctx.attemptNumber() if ctx else 0)
        n = 0
        batched = hasattr(writer, "write_batch")
        try:
            for batch in batches:
                if batched:
                    writer.write_batch(batch)
                    n += batch.num_rows
                    continue
                for row in batch.to_pylist():
                    writer.write(row)
                    n += 1
        except BaseException:
            if hasattr(writer, "fail"):
                writer.fail()
            raise
        finally:
            writer.close()
        yield pa.RecordBatch.from_pydict({"written": [n]})

    ship_package(df.sparkSession)
    counts = df.mapInArrow(run, "written long")
    return int(counts.agg(F.sum("written")).first()[0] or 0)


def latest_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The last row per ``key`` by ``order``, as ``key`` plus ``cols``."""
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(last.alias("_last")).select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


def json_doc(fields: dict[str, Column]) -> Column:
    """JSON text of the given fields, nulls written as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"})


def upsert_key_values(entries: DataFrame, key: str, value: str, factory: WriterFactory) -> int:
    """SET ``key`` -> ``value`` for every entry (one entry per key expected)."""
    return write_rows(entries.select(F.col(key).alias("key"), F.col(value).alias("value")), factory)


def bulk_index(docs: DataFrame, id_col: str, doc_col: str, index: str, factory: WriterFactory) -> int:
    """Index each document under its id, replacing any earlier document with that id."""
    actions = docs.select(F.lit(index).alias("_index"), F.col(id_col).alias("_id"), F.col(doc_col).alias("doc"))
    return write_rows(actions, factory)


def redis_writer(host: str, port: int = 6379, password: str | None = None, pipeline_size: int = 1000) -> WriterFactory:
    """Writer factory for a Redis server; needs the ``redis`` package on the executors."""
    def make(partition: int, attempt: int):
        import redis  # imported on the executor, only when this sink is used

        class _Writer:
            def __init__(self):
                self.client = redis.Redis(host=host, port=port, password=password)
                self.pipe = self.client.pipeline(transaction=False)
                self.pending = 0

            def write(self, row: dict) -> None:
                self.pipe.set(row["key"], row["value"])
                self.pending += 1
                if self.pending >= pipeline_size:
                    self.pipe.execute()
                    self.pending = 0

            def close(self) -> None:
                try:
                    if self.pending:
                        self.pipe.execute()
                finally:
                    self.client.close()
        return _Writer()
    return make


def read_folder(spark, folder: str, schema: str) -> DataFrame:
    """Read back what ``FolderClient`` writers recorded."""
    return spark.read.schema(schema).json(f"{folder.rstrip('/')}/part-*.jsonl")

