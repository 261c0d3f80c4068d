"""Toxicity scores from a small recurrent network over all overlapping windows of a text.

A word enters the network as the sum of two learned vectors: one of the word
itself and one of its groups of letters, so that unseen forms of an insult are
recognized by their stems.  A gated recurrent layer reads each window in both
directions, attention weighs its words, and the highest window is the text's
score: a single toxic passage marks its document, and clean ones never add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.quality import held_out
from eventide.llm.storage import table
from eventide.llm.words import slices, split_words

WINDOW, STRIDE = 16, 8
SLOTS, SIZE, HIDDEN = 1 << 15, 8, 8
GROUPS = (3, 5)
#: Training takes up to so many labelled documents of each class, of any length, until they have so many characters.
EXAMPLES, SAMPLE = 1500, 8_000_000
#: A step reads texts of each class until they have so many characters.
PART = 250_000
STEPS, BATCH, RATE = 500, 24, 0.02
THRESHOLD = 0.5
#: Bytes of text that a task scores at once; its memory follows them.
SCORED = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Lexicon:
    """Distinct words as slots of the two tables of vectors."""

    def __init__(self, words: list[str]):
        marked = [f"  <{w.lower().strip('.,;:!?()')}>".encode() for w in words]
        size = np.fromiter(map(len, marked), np.int64, len(marked))
        data = np.frombuffer(b"".join(marked) + bytes(8), np.uint8).astype(np.uint64)
        of, start = np.repeat(np.arange(len(words)), size), np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(start, size)
        mixed = np.uint64(0x9E3779B97F4A7C15)
        powers = np.array([pow(1_000_003, k, 1 << 64) for k in range(64)], np.uint64)
        whole = np.add.reduceat((data[: len(of)] + np.uint64(1)) * powers[place % 64], start)
        self.word = self.slot(whole * mixed)
        slots, owners = [], []
        for n in GROUPS:
            inside = np.flatnonzero((place >= 2) & (place + n <= size[of]))
            code = sum(data[inside + k] << np.uint64(8 * k) for k in range(n)) + np.uint64(n)
            slots.append(self.slot(code * mixed))
            owners.append(of[inside])
        self.groups, self.owner = np.concatenate(slots), np.concatenate(owners)
        self.count = np.maximum(np.bincount(self.owner, minlength=len(words)), 1)[:, None].astype(np.float32)

    @staticmethod
    def slot(code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(49)).astype(np.int64)

    def vectors(self, by_word: np.ndarray, by_group: np.ndarray) -> np.ndarray:
        total = np.column_stack([np.bincount(self.owner, by_group[self.groups, k], minlength=len(self.word)) for k in range(SIZE)])
        return by_word[self.word] + (total / np.sqrt(self.count)).astype(np.float32)

    def spread(self, slope: np.ndarray, by_word: np.ndarray, by_group: np.ndarray) -> None:
        """Add the slope for each word's vector to those of the table rows it came from."""
        np.add.at(by_word, self.word, slope)
        np.add.at(by_group, self.groups, (slope / np.sqrt(self.count))[self.owner])


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows: word places (``WINDOW`` per row, -1 after the text's end) and their text."""
    n = np.diff(offsets)
    many = np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1
    doc = np.repeat(np.arange(len(n)), many)
    first = (np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    inside = first[:, None] + np.arange(WINDOW)
    return np.where(inside < n[doc][:, None], offsets[:-1][doc][:, None] + inside, -1), doc


class Network:
    """A bidirectional gated recurrent network with attention pooling; one logit per window."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"by_word": draw(SLOTS, SIZE, scale=0.05), "by_group": draw(SLOTS, SIZE, scale=0.05), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -3, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": draw(SIZE, 3 * HIDDEN), f"shift_{way}": np.zeros(3 * HIDDEN, np.float32), f"back_{way}": draw(HIDDEN, 3 * HIDDEN)}

    def read(self, x: np.ndarray, back: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The hidden states for projected inputs ``x`` (time, window, 3 x HIDDEN)."""
        h, states = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            a = h @ back
            gates = sigmoid(x[t, :, : 2 * HIDDEN] + a[:, : 2 * HIDDEN])
            reset, hold = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[t, :, 2 * HIDDEN :] + reset * a[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, a[:, 2 * HIDDEN :], reset, hold, new))
            h = states[t] = new + hold * (h - new)
        return states

    def projected(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """The words' inputs to either direction's gates; the last row stands for no word."""
        return {way: np.vstack([vectors @ self.p[f"in_{way}"] + self.p[f"shift_{way}"], self.p[f"shift_{way}"]]) for way in "fb"}

    def forward(self, inputs: dict[str, np.ndarray], codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Window logits; ``codes`` are rows of ``inputs``, -1 for none."""
        at, there, states = codes.T, codes.T >= 0, []
        for way in "fb":
            x, steps = inputs[way][at if way == "f" else at[::-1]], None if keep is None else []
            h = self.read(x, self.p[f"back_{way}"], steps)
            states.append(h if way == "f" else h[::-1])
            if keep is not None:
                keep[way] = steps
        h = np.concatenate(states, axis=2)
        e = np.where(there, h @ self.p["attend"], -30)
        e = np.exp(e - e.max(axis=0))
        share = e / e.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, h)
        if keep is not None:
            keep |= {"h": h, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def slopes(self, lexicon: Lexicon, vectors: np.ndarray, codes: np.ndarray, keep: dict, d: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its slope ``d`` for each window's logit."""
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        h, share, pooled = keep["h"], keep["share"], keep["pooled"]
        g["out"], g["bias"][0] = d @ pooled, d.sum()
        d_pooled = d[:, None] * p["out"]
        d_e = share * (np.einsum("bh,tbh->tb", d_pooled, h) - (d_pooled * pooled).sum(axis=1))
        g["attend"] = np.einsum("tb,tbh->h", d_e, h)
        d_h = share[..., None] * d_pooled + d_e[..., None] * p["attend"]
        d_vectors = np.zeros((len(vectors) + 1, SIZE), np.float32)
        for way, part in (("f", d_h[..., :HIDDEN]), ("b", d_h[::-1, :, HIDDEN:])):
            at, back = codes.T if way == "f" else codes.T[::-1], p[f"back_{way}"]
            d_x, carry = np.empty((*part.shape[:2], 3 * HIDDEN), np.float32), 0
            for t in range(len(part) - 1, -1, -1):
                before, inner, reset, hold, new = keep[way][t]
                d_t = part[t] + carry
                d_new = d_t * (1 - hold) * (1 - new * new)
                d_reset = d_new * inner * reset * (1 - reset)
                d_hold = d_t * (before - new) * hold * (1 - hold)
                d_x[t] = np.concatenate([d_reset, d_hold, d_new], axis=1)
                d_a = np.concatenate([d_reset, d_hold, d_new * reset], axis=1)
                g[f"back_{way}"] += before.T @ d_a
                carry = d_t * hold + d_a @ back.T
            flat = d_x.reshape(-1, 3 * HIDDEN)
            g[f"shift_{way}"] = flat.sum(axis=0)
            by_code = np.zeros((len(vectors) + 1, 3 * HIDDEN), np.float32)
            np.add.at(by_code, at.ravel(), flat)
            g[f"in_{way}"] = vectors.T @ by_code[:-1]
            d_vectors += by_code @ p[f"in_{way}"].T
        lexicon.spread(d_vectors[:-1], g["by_word"], g["by_group"])
        return g

    def logits(self, inputs: dict[str, np.ndarray], codes: np.ndarray, most: int = 2048) -> np.ndarray:
        """What :meth:`forward` returns, for ``most`` windows at a time."""
        return np.concatenate([self.forward(inputs, part) for part in np.array_split(codes, -(-len(codes) // most))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The logit of each text: that of its highest window."""
        offsets, codes, words = split_words(texts)
        if not len(codes):
            return np.full(len(texts), float(self.p["bias"][0]))
        inputs = self.projected(Lexicon(words).vectors(self.p["by_word"], self.p["by_group"]))
        places, doc = windows(offsets)
        return pooled_logits(self.logits(inputs, np.where(places >= 0, codes[places], -1)), doc)[0]


def pooled_logits(logits: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest logit of each text's windows, and each window's share in it: 1 for the first highest, else 0."""
    top = np.maximum.reduceat(logits, np.flatnonzero(np.diff(doc, prepend=-1)))
    highest = np.flatnonzero(logits == top[doc])
    share = np.zeros_like(logits)
    share[highest[np.diff(doc[highest], prepend=-1) > 0]] = 1
    return top, share


def until(sizes: np.ndarray, most: int) -> np.ndarray:
    """Which items to take in turn until their sizes reach ``most``; the first one always."""
    return np.cumsum(sizes) - sizes < most


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> Network | None:
    """Fit a network to whole texts with 0/1 labels, in a fixed number of steps; none without texts of both labels."""
    net, rng = Network(), np.random.default_rng(seed)
    sides = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(map(len, sides)):
        return None
    sizes = np.array([len(t) for t in texts])
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        drawn = [rng.choice(side, BATCH // 2) for side in sides]
        drawn = [d[until(sizes[d], PART)] for d in drawn]
        chosen, weight = np.concatenate(drawn), np.concatenate([np.full(len(d), 0.5 / len(d)) for d in drawn])
        offsets, codes, words = split_words(pa.array([texts[i] for i in chosen]))
        lexicon, keep = Lexicon(words), {}
        vectors = lexicon.vectors(net.p["by_word"], net.p["by_group"])
        places, doc = windows(offsets)
        inside, inputs = np.where(places >= 0, codes[places], -1), net.projected(vectors)
        total, share = pooled_logits(net.logits(inputs, inside), doc)
        # Only the highest windows have a slope.
        inside = inside[share > 0]
        net.forward(inputs, inside, keep)
        slope = (sigmoid(total) - labels[chosen]) * weight
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for k, g in net.slopes(lexicon, vectors, inside, keep, slope.astype(np.float32)).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return net


def examples(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[str], np.ndarray]:
    """A bounded sample of the labelled documents of each class, the same ones on every run."""
    sizes = docs.where("text is not null").select("doc_id", F.length("text").alias("size"))
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label")).join(sizes, "doc_id")
    chosen = []
    for k in (0, 1):
        rows = known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES).collect()
        taken = until(np.array([r["size"] for r in rows], int), SAMPLE)
        chosen += [r for r, t in zip(rows, taken) if t]
    # At most twice EXAMPLES ids.
    ids = docs.sparkSession.createDataFrame(chosen, known.schema).select("doc_id", "label")
    found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").select("text", "label").limit(2 * EXAMPLES).collect()
    return [r["text"] for r in found], np.array([r["label"] for r in found], int)


def score(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """Score all ``docs``: doc_id, held_out, score (the chance of label 1), predicted.

    Learns from a bounded sample of ``labels`` (``doc_id`` and a 0/1 column
    ``label``) outside the held-out fifth.  Null and empty texts have one empty
    window; repeated rows are scored each; null labels and other columns are
    ignored.  Without examples of both classes nothing can be learned, and score
    and predicted are null.
    """
    net = docs.sparkSession.sparkContext.broadcast(train(*examples(docs, labels, label)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SCORED):
            found = pa.nulls(batch.num_rows, pa.float64()) if net.value is None else pa.array(sigmoid(net.value.scores(batch.column("text")).astype(float)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), found], names=["doc_id", "held_out", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text").mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_clean(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """The rows of ``docs`` that :func:`score` would not call toxic, with all their columns.

    Without examples of both classes every row stays.
    """
    learned = train(*examples(docs, labels, label))
    if learned is None:
        return docs
    net = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SCORED):
            yield batch.filter(pa.array(sigmoid(net.value.scores(batch.column("text")).astype(float)) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table with what its ``labels`` teach."""
    return score(table(spark, folder, "documents"), table(spark, folder, "labels"))
