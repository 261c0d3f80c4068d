"""Tokenized corpora as blocks of concatenated ids with Elias-Fano document boundaries.

A training job reads ids by position, so the files hold one long array of ids
in ``doc_id`` order.  Where each document ends is a rising sequence of numbers;
Elias-Fano coding keeps it in about two bits more than the low bits of each
number, and still finds any one boundary directly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import table, tokenizer_file
from eventide.llm.tokens import encode_texts
from eventide.llm.words import slices
from eventide.session import work_dir

END_ID = 2
BLOCKS = "shard int, first long, n_ids long, doc_ids array<bigint>, ids binary, ends binary"
STEP = 256


class RisingNumbers:
    """A rising sequence of non-negative integers below 2**32 in Elias-Fano form.

    The low bits of each number are stored as they are.  The rest is stored in
    unary in a bit array: number i sets bit ``(number >> low_bits) + i``.
    ``hints`` has the place of every 256th set bit, between which ``select``
    looks for the one it needs.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, hints: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.hints = count, low_bits, low, high, hints

    @classmethod
    def of(cls, values: np.ndarray) -> RisingNumbers:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        places = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1, bitorder="little")
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), places[::STEP].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low), len(self.high)], "<u4")
        return b"".join(x.tobytes() for x in (head, self.low, self.high, self.hints))

    @classmethod
    def from_bytes(cls, data: bytes) -> RisingNumbers:
        count, low_bits, n_low, n_high = np.frombuffer(data, "<u4", 4).tolist()
        body = np.frombuffer(data, np.uint8, offset=16)
        hints = np.frombuffer(body[n_low + n_high :].tobytes(), "<u4")
        return cls(count, low_bits, body[:n_low], body[n_low : n_low + n_high], hints)

    def _set_bits(self, start: int, stop: int | None = None) -> np.ndarray:
        """The places of the set bits in bytes ``start`` to ``stop``."""
        return np.flatnonzero(np.unpackbits(self.high[start:stop], bitorder="little")) + 8 * start

    def select(self, i: int) -> int:
        """Number ``i``, without decoding the whole sequence."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        k = i // STEP
        hint = int(self.hints[k])
        stop = int(self.hints[k + 1]) // 8 + 1 if k + 1 < len(self.hints) else None
        places = self._set_bits(hint // 8, stop)
        place = int(places[np.searchsorted(places, hint) + i % STEP])
        bits = i * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bits >> 3] >> (bits & 7) & 1).astype(np.int64)
        return ((place - i) << self.low_bits) | int((low << np.arange(self.low_bits)).sum())

    def all(self) -> np.ndarray:
        """The whole sequence."""
        low = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        high = self._set_bits(0) - np.arange(self.count)
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write blocks of ids, in ascending ``doc_id``, to ``path``.

    Documents are dealt out by ranges of ``doc_id``, so each task writes one
    shard of the long id array; a shard is a run of blocks of a few million
    ids.  Ids take two bytes each where they all fit.  Null texts count as
    empty and hold the end id alone; rows with an equal or null ``doc_id`` are
    kept, ordered by text, nulls first; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, bounds = encode_texts(batch.column("text"), tokenizer, end_id)
            small = ids.astype("<u2") if len(ids) and ids.max() < 1 << 16 else ids
            row = [shard, first, len(ids), batch.column("doc_id").to_pylist(), small.tobytes(), RisingNumbers.of(bounds[1:]).to_bytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names=names)
            first += len(ids)

    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    names = ["shard", "first", "n_ids", "doc_ids", "ids", "ends"]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: where its ids start in the whole corpus, their number and checksum."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per writing task, so this order and broadcast stay small at any corpus size.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ends = RisingNumbers.from_bytes(row["ends"].as_py()).all()
                starts = np.concatenate([[0], ends[:-1]])
                data = row["ids"].as_buffer()
                ids = memoryview(np.frombuffer(data, f"<u{data.size // row['n_ids'].as_py()}").astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(starts + row["before"].as_py() + row["first"].as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("before", "first", "n_ids", "doc_ids", "ids", "ends").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of the ``documents`` table and return what they hold for each document."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    write_tokens(table(spark, folder, "documents"), path, tokenizer_file())
    return read_tokens(spark, path)
