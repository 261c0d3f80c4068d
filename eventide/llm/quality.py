"""A quality score for documents from simple statistics of their text.

Random Fourier features turn a Gaussian-kernel classifier into a linear one, so
training needs only sums over the labelled rows, which every partition adds up by
itself.  An isotonic fit then turns the linear scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import saved, table
from eventide.llm.words import SMALL_SLICE, slices, split_words

WAVES = 256
RIDGE = 1.0
WIDTH = 3.0
THRESHOLD = 0.3
STEPS = 100
#: Byte classes, in the order of their features: letters, capitals, digits, spaces, line ends, common punctuation, other ASCII.
CLASSES = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    texts = pc.fill_null(texts, "")
    offsets, codes, words = split_words(texts)
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    kinds = np.full(256, len(CLASSES), np.uint8)
    for k, members in enumerate(CLASSES):
        kinds[list(members)] = k
    doc = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(doc * 8 + kinds[data], minlength=8 * len(sizes)).reshape(-1, 8) / np.maximum(sizes, 1)[:, None]

    n = np.diff(offsets)
    of = np.repeat(np.arange(len(n)), n)
    total = np.maximum(n, 1)
    count = lambda found: np.bincount(of[found], minlength=len(n)) / total
    repeated = np.concatenate([[False], (codes[1:] == codes[:-1]) & (of[1:] == of[:-1])])[: len(codes)]
    distinct = np.bincount(np.unique(of * np.int64(len(words) + 1) + codes) // (len(words) + 1), minlength=len(n)) / total
    lengths = np.fromiter(map(len, words), np.int64, len(words))[codes]
    return np.column_stack([np.log1p(sizes), np.log1p(n), shares, count(repeated), distinct, np.log1p(sizes / total), count(lengths == 1), count(lengths > 20)]).astype(np.float32)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's statistics as an array column, ``x``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SMALL_SLICE):
            x = statistics(batch.column("text"))
            rows = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], names=["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, x array<float>")


def rising_fit(scores: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of labels on scores: knots to interpolate between.

    Rows are first averaged in ``steps`` groups of neighbouring scores.  Each
    group counts half a row of either label besides its own, which keeps the
    probabilities inside 0 and 1.
    """
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for group in np.array_split(order, max(1, min(steps, len(order) // 5))):
        blocks.append([float(scores[group].mean()), (labels[group].sum() + 0.5) / (len(group) + 1), len(group)])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (s, y, n), (t, z, m) = blocks[-2:]
            blocks[-2:] = [[(s * n + t * m) / (n + m), (y * n + z * m) / (n + m), n + m]]
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


class KernelScore:
    """Ridge regression on random Fourier features of standardized statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-6, spread, 1)
        self.waves, self.phases = rng.normal(0, 1 / WIDTH, (len(mean), WAVES)), rng.uniform(0, 2 * np.pi, WAVES)
        self.weights, self.knots = np.zeros(WAVES + 1), (np.zeros(1), np.full(1, 0.5))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(z @ self.waves + self.phases) * np.sqrt(2 / WAVES), np.ones(len(z))])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if not self.weights.any():
            return np.full(len(x), 0.5)
        return np.interp(self.features(x) @ self.weights, *self.knots)


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def fit(labelled: DataFrame) -> KernelScore:
    """Learn from rows of statistics ``x`` and a 0/1 ``label``; without rows every score is 0.5.

    Four fifths of the rows, told by ``doc_id``, give the weights; the calibration
    uses up to 50,000 of the others.
    """
    width = labelled.select(F.max(F.size("x"))).first()[0]
    if not width:
        return KernelScore(np.zeros(1), np.ones(1))
    moments = labelled.select(*[f(F.col("x")[i]).alias(f"{n}{i}") for n, f in (("mean", F.avg), ("spread", F.stddev_pop)) for i in range(width)]).first()
    model = KernelScore(np.array(moments[:width]), np.array(moments[width:]))
    folded = labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            z = model.features(rows_of(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(WAVES + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    def add(rows: pa.Table) -> pa.Table:
        whole = np.sum(rows.column("row").to_pylist(), axis=0)
        return pa.table({"i": rows.column("i").slice(0, 1), "row": pa.array([whole], pa.list_(pa.float64()))})

    parts = folded.where("fold > 0").select("x", F.col("label").cast("double")).mapInArrow(sums, "i int, row array<double>")
    equations = np.array([r["row"] for r in sorted(parts.groupBy("i").applyInArrow(add, "i int, row array<double>").collect())])
    if len(equations):
        model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(WAVES + 1), equations[:, -1])
    held = folded.where("fold = 0").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(50_000).select("x", "label").toPandas()
    if len(held):
        model.knots = rising_fit(model.features(np.stack(held["x"])) @ model.weights, held["label"].to_numpy(float))
    return model


def held_out(key: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def score(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Score all ``docs``: doc_id, held_out, score (the chance of label 1), predicted.

    Learns from ``labels`` (``doc_id`` and a 0/1 column ``label``) outside the
    held-out fifth.  Null and empty texts are scored from zero statistics;
    repeated rows are scored each; null labels are ignored, as are other columns.
    """
    known = saved(described(docs), "statistics")
    learn = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    model = fit(known.join(learn, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model(rows_of(batch.column("x"))) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found)], names=["doc_id", "held_out", "score"])

    scored = known.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "x").mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """The rows of ``docs`` that :func:`score` would predict as 1, with all their columns."""
    learn = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    model = fit(saved(described(docs.join(learn, "doc_id", "left_semi")), "statistics").join(learn, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SMALL_SLICE):
            yield batch.filter(pa.array(model(statistics(batch.column("text")).astype(float)) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table with what its ``labels`` teach."""
    return score(table(spark, folder, "documents"), table(spark, folder, "labels"))
