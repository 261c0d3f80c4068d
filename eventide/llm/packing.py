"""Packing documents into training sequences of fixed capacity.

How documents fit together depends on their lengths only.  The packing is
therefore planned on the number of pieces of each length, which is a table of at
most ``capacity`` rows whatever the corpus size, and then carried out on all
documents in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import saved, table, tokenizer_file
from eventide.llm.tokens import encode_texts, word_ids
from eventide.llm.words import SMALL_SLICE, slices

CAPACITY = 4096
END_ID = 1


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, first sequence, offset), sorted.

    Pieces of one length are numbered from 0.  Those from ``first rank`` up to
    the next row's go to successive sequences from ``first sequence``, each at
    ``offset``.

    Pieces above a third of the capacity fit at most twice in a sequence, so
    they are matched first: the longest left goes with the longest that still
    fits beside it.  Shorter pieces follow, longest first, each into the
    smallest gap that holds it.  Sequences with equal gaps are handled as one
    run, so the time depends on the number of different lengths only.
    """
    rows, made = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, how many)
    sizes: list[int] = []  # gaps in use, ascending
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)

    def put(length: int, first: int, many: int, used: int) -> None:
        rows.append((length, placed[length], first, used))
        placed[length] += many

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        k = bisect_left(large, capacity - a + 1) - 1
        b = large[k] if k >= 0 else 0
        many = left[a] // 2 if a == b else min(left[a], left[b]) if b else left[a]
        if not many:  # one piece without a partner of its own length
            b = large[k - 1] if k else 0
            many = 1
        put(a, made, many, 0)
        if b:
            put(b, made, many, a)
        leave(capacity - a - b, made, many)
        made += many
        for n in (a, b):
            if n:
                left[n] -= many
                if not left[n]:
                    large.remove(n)

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        while todo:
            k = bisect_left(sizes, length)
            if k == len(sizes):
                new = -(-todo // (capacity // length))
                leave(capacity, made, new)
                made += new
                continue
            gap = sizes[k]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                sizes.pop(k)
            now = min(todo, many)
            put(length, first, now, capacity - gap)
            leave(gap, first + now, many - now)
            leave(gap - length, first, now)
            todo -= now
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids in pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32, shard, nth.

    ``nth`` numbers the pieces of one length within the task that made them, ``shard``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, most=SMALL_SLICE):
            ids, bounds = encode_texts(batch.column("text"), tokenizer, end_id)
            total = np.diff(bounds)
            n = -(-total // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(total[doc] - start, capacity)
            data, at = memoryview(ids).cast("B"), 4 * (bounds[:-1][doc] + start)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(np.full(len(doc), shard, np.int32)), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"])
        word_ids(tokenizer).known.clear()  # the next task of this worker may need the memory

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, nth long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into as few sequences of ``capacity`` tokens as the plan finds.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  Only documents longer than a sequence are cut.  Null
    and empty texts are packed as the end id alone.  Repeated rows are packed
    each; an empty table gives an empty result; other columns are ignored.
    """
    pieces = saved(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    by_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = by_shard.select("length", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row per length up to the capacity.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 << 45
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            row = plan[np.searchsorted(keys, batch.column("length").to_numpy() * span + rank, side="right") - 1]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(shards, ["length", "shard"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack(table(spark, folder, "documents"), tokenizer_file())
