"""Nearest neighbours by inner product, through low-dimensional projections in kd-trees.

All vectors are projected on a few random directions.  The upper levels of one
kd-tree over the projections cut the table into cells, and each cell's task builds
the levels below.  A query is compared with the vectors in the leaves nearest to its
own projection first, then with those further out.  Projected squared distances
follow a chi-square law, which tells how likely a leaf further out still holds a
closer vector; the search ends where that is improbable.

A query first searches the cell nearest to it, and takes the distance reached there
along to the others.  Cells that fail the same test aren't visited.  Each vector is
sent to one task only, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.storage import saved, table

DIRECTIONS = 8
LEAF = 128
#: Vectors in one tree, and queries answered at a time.
SHARD_ROWS, QUERY_ROWS = 16_000, 500
#: The most levels of the shared tree; its cells are divided further by hash if they are too large.
LEVELS = 12
#: About how many vectors the shared tree's cuts are drawn from.
SAMPLE = 20_000
SEED = 11
#: A leaf is skipped if a closer vector would be projected that far out with less than this chance.
MISS = 0.005


def chi_square_tail(x: np.ndarray, degrees: int = DIRECTIONS) -> np.ndarray:
    """The chance that a chi-square variable with an even number of ``degrees`` exceeds ``x``."""
    half = np.minimum(np.asarray(x, float) / 2, 700)
    term, total = np.ones_like(half), np.ones_like(half)
    for k in range(1, degrees // 2):
        term = term * half / k
        total = total + term
    return np.exp(-half) * total


def project(vectors: np.ndarray, length: float) -> np.ndarray:
    """Projections of ``vectors``, each lifted to ``length`` by one more coordinate."""
    lift = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, lift]) @ np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, DIRECTIONS))


def outside(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of the projections ``at`` to boxes, one column for each box."""
    return sum(np.maximum(np.maximum(low[:, i] - at[:, i, None], at[:, i, None] - high[:, i]), 0) ** 2 for i in range(DIRECTIONS))


def hopeful(away: np.ndarray, edge: np.ndarray, length: float) -> np.ndarray:
    """Whether boxes as far out as ``away`` may well hold a vector whose inner product exceeds the query's ``edge``."""
    reach = np.maximum(2 * length**2 - 2 * edge, 1e-12)
    return chi_square_tail(away / reach[:, None]) >= MISS


class Tree:
    """Vectors in the leaf order of a kd-tree over their projections.

    Inner products become distances by one more coordinate that lifts every
    vector to ``length``, that of the longest: the vectors nearest to a query of
    that length are those with the largest inner products.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        self.length = length
        projected = project(vectors, length)
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = int(np.ptp(projected[rows], axis=0).argmax())
            rows = rows[np.argsort(projected[rows, axis], kind="stable")]
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order].astype(float)
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in leaves])])
        self.low, self.high = (np.stack([f(projected[x], axis=0) for x in leaves]) for f in (np.min, np.max))

    def nearest(self, queries: np.ndarray, but: np.ndarray, k: int, known: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and inner products of the ``k`` best found, without the vector ``but``; ties go to smaller ids.

        Vectors below ``known``, the inner product of a query's ``k``-th best so far, are left out.
        """
        scale = self.length / np.sqrt((queries**2).sum(axis=1))
        units, edge = queries * scale[:, None], known * scale
        away = outside(project(units, self.length), self.low, self.high)
        turn = away.argsort(axis=1).argsort(axis=1)
        own = np.nonzero(self.ids == but[:, None])
        rough = np.full((len(queries), len(self.ids)), -np.inf)
        seen, k_most = np.zeros(away.shape, bool), min(k, len(self.ids))
        for depth in (4, 32, away.shape[1]):
            now = (turn < depth) & ~seen & hopeful(away, edge, self.length)
            for leaf in np.flatnonzero(now.any(axis=0)):
                asking, rows = np.flatnonzero(now[:, leaf]), slice(self.starts[leaf], self.starts[leaf + 1])
                rough[asking, rows] = units[asking] @ self.vectors[rows].T
            seen |= now
            rough[own] = -np.inf
            if k_most == k:
                edge = np.maximum(edge, np.partition(rough, -k, axis=1)[:, -k])
        found = []
        for query, row, least in zip(queries, rough, edge - 1e-9 * self.length**2):
            rows = np.flatnonzero((row >= least) & (row > -np.inf))
            # Summed row by row, so equal vectors get equal scores wherever they lie.
            scores = (self.vectors[rows] * query).sum(axis=1)
            top = np.lexsort((self.ids[rows], -scores))[:k]
            found.append((self.ids[rows][top], scores[top]))
        return found


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``v`` and its size ``n`` of the rows that can be compared: finite and not zero."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(key).cast("long").alias("id"), v.alias("v"), F.size(v).alias("n")).where(F.col("id").isNotNull() & fine)


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one size as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for n in pc.unique(batch.column("n")).to_pylist():
        yield n, batch.filter(pc.equal(batch.column("n"), n))


def cuts(projected: np.ndarray, levels: int) -> list[tuple[int, float]]:
    """Axis and value of each cut in a kd-tree of so many levels, level by level."""
    found, parts = [], [projected]
    for _ in range(levels):
        below = []
        for part in parts:
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            found.append((axis, value))
            below += [part[part[:, axis] <= value], part[part[:, axis] > value]]
        parts = below
    return found


def in_cells(rows: DataFrame, length: float, usual: int, tree: list[tuple[int, float]]) -> DataFrame:
    """``rows`` with their projection ``p`` and ``cell``; vectors of another than the usual size are all in cell 0."""
    axes, values = np.array([a for a, _ in tree], int), np.array([v for _, v in tree])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in (x for b in batches for x in by_size(b)):
            at = project(matrix(batch.column("v")), length)
            node = np.zeros(len(at), int)
            while n == usual and node[0] < len(tree):
                node = 2 * node + 1 + (at[np.arange(len(at)), axes[node]] > values[node])
            cell = node - len(tree) if n == usual else node
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "v", "n")), pa.array(cell), pa.array(list(at))], names=["id", "v", "n", "cell", "p"])

    return rows.mapInArrow(run, "id long, v array<double>, n int, cell long, p array<double>")


@dataclass
class Cells:
    """The cells of vectors of one size: the first of their shards, how many each has, and their boxes."""

    first: np.ndarray
    shards: np.ndarray
    low: np.ndarray
    high: np.ndarray


def routed(asked: DataFrame, cells: dict[int, Cells], length: float, home: bool) -> DataFrame:
    """``asked`` (ask, id, v, n, known) once for each shard to search: in its nearest cell, or in all others that may hold better ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in (x for b in batches for i in range(0, b.num_rows, QUERY_ROWS) for x in by_size(b.slice(i, QUERY_ROWS))):
            if n not in cells:
                continue
            at, v = cells[n], matrix(batch.column("v"))
            scale = length / np.sqrt((v**2).sum(axis=1))
            away = outside(project(v * scale[:, None], length), at.low, at.high)
            nearest = away.argmin(axis=1)[:, None] == np.arange(len(at.first))
            there = nearest if home else ~nearest & hopeful(away, batch.column("known").to_numpy() * scale, length)
            for cell in np.flatnonzero(there.any(axis=0)):
                part = batch.filter(pa.array(there[:, cell]))
                for shard in range(at.first[cell], at.first[cell] + at.shards[cell]):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(part.num_rows, shard)), *(part.column(c) for c in ("ask", "id", "v", "known"))],
                                                     names=["shard", "ask", "id", "v", "known"])

    return asked.select("ask", "id", "v", "n", "known").mapInArrow(run, "shard long, ask long, id long, v array<double>, known double")


def answers(index: DataFrame, questions: DataFrame, length: float, k: int) -> DataFrame:
    """The best vectors of each shard for the questions sent to it: ask, query_id, vec_id, score.

    A shard's vectors come first, then its questions, which are answered as they
    pass; a task holds one tree and a batch of questions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, tree = None, [], None
        for batch in batches:
            shard, asks = batch.column("shard").to_numpy(), batch.column("ask").to_numpy()
            turns = np.flatnonzero((shard[1:] != shard[:-1]) | ((asks[1:] < 0) != (asks[:-1] < 0))) + 1
            for start, stop in pairwise([0, *turns.tolist(), len(shard)]):
                if shard[start] != at:
                    at, held, tree = shard[start], [], None
                part = batch.slice(start, stop - start)
                if asks[start] < 0:
                    held.append((part.column("id").to_numpy(), matrix(part.column("v"))))
                    continue
                tree = tree or Tree(*(np.concatenate(x) for x in zip(*held)), length)
                for i in range(0, part.num_rows, QUERY_ROWS):
                    some = part.slice(i, QUERY_ROWS)
                    found = tree.nearest(matrix(some.column("v")), some.column("id").to_numpy(), k, some.column("known").to_numpy())
                    many = [len(x) for x, _ in found]
                    yield pa.RecordBatch.from_arrays([*(pa.array(np.repeat(some.column(c).to_numpy(), many)) for c in ("ask", "id")),
                                                      *(pa.array(np.concatenate([f[j] for f in found])) for j in (0, 1))], names=["ask", "query_id", "vec_id", "score"])

    vectors = index.select("shard", F.lit(-1).cast("long").alias("ask"), "id", "v", F.lit(0.0).alias("known"))
    ordered = vectors.union(questions).repartition("shard").sortWithinPartitions("shard", "ask")
    return ordered.mapInArrow(run, "ask long, query_id long, vec_id long, score double")


def best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def search(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, itself left out: query_id, rank, vec_id, score.

    Vectors that are null, zero, or hold null or non-finite numbers take no part,
    nor do rows without an id; vectors are compared with those of their own size.
    Each row that repeats an id is one more vector, or one more query with ranks of
    its own, and a query leaves out all vectors with its id.  An empty side gives an
    empty result.  Trees hold about ``shard_rows`` vectors.
    """
    rows = usable(vectors, key, vector)
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy("n").agg(F.count("*").alias("many"), F.max(square).alias("square")).orderBy(F.desc("many"), "n").collect()
    usual, many = (sizes[0]["n"], sizes[0]["many"]) if sizes else (0, 0)
    length = max((r["square"] for r in sizes), default=0.0) ** 0.5
    levels = min(LEVELS, max(0, -(-many // shard_rows) - 1).bit_length())
    sample = rows.where((F.col("n") == usual) & (F.pmod(F.xxhash64("id"), F.lit(-(-many // SAMPLE))) == 0)).select("v").toArrow() if levels else None
    tree = cuts(project(matrix(sample.column("v").combine_chunks()), length), levels) if levels else []
    placed = saved(in_cells(rows, length, usual, tree), "vectors")

    edges = [f(F.col("p")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIRECTIONS)]
    known = placed.groupBy("n", "cell").agg(F.count("*").alias("many"), *edges).orderBy("n", "cell").toPandas()
    known["shards"] = -(-known["many"] // shard_rows)
    known["first"] = known["shards"].cumsum() - known["shards"]
    box = lambda part, name: part[[f"{name}{i}" for i in range(DIRECTIONS)]].to_numpy(float)
    cells = {int(n): Cells(part["first"].to_numpy(int), part["shards"].to_numpy(int), box(part, "low"), box(part, "high")) for n, part in known.groupby("n")}
    names = vectors.sparkSession.createDataFrame(list(known[["n", "cell", "first", "shards"]].itertuples(index=False, name=None)), "n int, cell long, first long, shards long")
    index = placed.join(F.broadcast(names), ["n", "cell"]).select((F.col("first") + F.pmod(F.xxhash64("id"), "shards")).alias("shard"), "id", "v")

    asked = saved(usable(queries, key, vector).withColumn("ask", F.monotonically_increasing_id()), "queries")
    first = saved(answers(index, routed(asked.withColumn("known", F.lit(float("-inf"))), cells, length, True), length, k), "nearest-cell")
    reached = best(first, k).where(F.col("rank") == k).select("ask", F.col("score").alias("known"))
    further = asked.join(reached, "ask", "left").withColumn("known", F.coalesce("known", F.lit(float("-inf"))))
    found = first.union(answers(index, routed(further, cells, length, False), length, k))
    return best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector of ``embeddings`` whose id is divisible by 20, among all others."""
    vectors = table(spark, folder, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
