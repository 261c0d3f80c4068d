"""The language of whole texts, by their nearest centroid.

A text is the normalised TF-IDF vector of its groups of one to three
characters, hashed to a fixed number of places.  Case, and what kind of
character other than a letter stands between letters, don't matter.  Each
language has several centroids, found by clustering a sample of its texts, so
that different kinds of text don't blur into one.  The language of the centroid
with the highest cosine wins, and a text that lies farther from it than any it
was learned from is marked as unlike all known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import table
from eventide.llm.words import slices
from eventide.session import ship_package

PLACES = 4096
#: Multipliers that spread the characters of a group over the places.
SPREAD = (2654435761, 2246822519, 3266489917)
PIECE = 1 << 19
ROWS = 256
SAMPLE = 1000
CENTROIDS = 4
UNKNOWN = "und"


@lru_cache(1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in lower case as (rows, strings) of about ``PIECE`` characters; long ones are counted piece by piece."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(pc.utf8_lower(texts).to_pylist()):
        for start in range(0, len(text or ""), PIECE):
            rows.append(row)
            parts.append(text[start : start + PIECE] + "  ")
            size += len(parts[-1])
            if size > PIECE:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def group_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each group of characters, and its number of letters."""
    counts, n_letters = np.zeros(len(texts) * PLACES, np.float32), np.zeros(len(texts), np.int64)
    for rows, parts in pieces(texts):
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters()[codes]
        row = np.repeat(np.array(rows), [len(p) for p in parts])
        n_letters += np.bincount(row, letter, len(texts)).astype(np.int64)
        codes = np.where(letter, codes, 32).astype(np.uint64)
        hashes = codes * np.uint64(SPREAD[0])
        for n in range(3):
            if n:
                hashes = hashes[:-1] * np.uint64(SPREAD[n]) + codes[n:]
            place = (hashes * np.uint64(SPREAD[2]) >> np.uint64(20)).astype(np.int64) % PLACES
            first = rows[0]  # the rows of these parts are neighbours
            found = np.bincount((row[: len(place)] - first) * PLACES + place)
            counts[first * PLACES : first * PLACES + len(found)] += found
    return counts.reshape(-1, PLACES), n_letters


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, most=1 << 20):
        for start in range(0, part.num_rows, ROWS):
            yield part.slice(start, ROWS)


def unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1; zero where no group has a weight."""
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every place over all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES + 1, np.int64)
        for part in batches_of(batches):
            counts, _ = group_counts(part.column("text"))
            total[:-1] += np.count_nonzero(counts, axis=0)
            total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(range(PLACES + 1), pa.int32()), pa.array(total)], ["place", "n"])
    sums = docs.select("text").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = dict(sums.collect())  # one number for each place
    n = np.array([found.get(i, 0) for i in range(PLACES + 1)], float)
    return np.log((1 + n[-1]) / (1 + n[:-1])).astype(np.float32)


def sampled(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` different texts of each language (all, if it has fewer), drawn by a hash of the text."""
    drawn = docs.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("draw"))
    share = F.lit(float(size)) / F.approx_count_distinct("draw", 0.02)
    limits = drawn.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("limit"))
    return drawn.join(F.broadcast(limits), "lang").where("cast(draw as double) <= limit").dropDuplicates(["lang", "draw"]).select("lang", "text")


def clusters(vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` centroids of unit vectors, started from mutually distant ones, and the least cosine in each one's cluster."""
    chosen = vectors[[int(np.argmax(vectors @ vectors.mean(axis=0)))]]
    while len(chosen) < min(most, len(vectors)):
        chosen = np.vstack([chosen, vectors[np.argmin((vectors @ chosen.T).max(axis=1))]])
    for _ in range(20):
        own = np.argmax(vectors @ chosen.T, axis=1)
        chosen = np.vstack([vectors[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(chosen)])
        chosen /= np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ chosen.T
    own = np.argmax(cosines, axis=1)
    return chosen, np.array([cosines[own == i, i].min(initial=1) for i in range(len(chosen))])


def learn(docs: DataFrame, *, sample: int = SAMPLE, centroids: int = CENTROIDS) -> tuple[np.ndarray, list]:
    """Learn from ``docs`` (text, lang): the weight of every place, and (language, centroid, least cosine) of all clusters.

    The weights count all documents.  Centroids come from about ``sample``
    different texts of each language.
    """
    weights = rarity(docs)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches_of(batches):
            counts, n_letters = group_counts(part.column("text"))
            found = unit(counts, weights)[n_letters > 0]
            flat = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), PLACES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([part.column("lang").filter(pa.array(n_letters > 0)), flat], ["lang", "vector"])

    def fit(group: pa.Table) -> pa.Table:
        found = pc.list_flatten(group["vector"]).to_numpy().reshape(-1, PLACES)
        chosen, least = clusters(found, centroids)
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(chosen)), "centroid": pa.array(list(chosen), pa.list_(pa.float32())),
                         "least": least.astype(float)})
    ship_package(docs.sparkSession)
    texts = sampled(docs, sample).select("lang", "text").mapInArrow(vectors, "lang string, vector array<float>")
    found = texts.groupBy("lang").applyInArrow(fit, "lang string, centroid array<float>, least double").collect()
    return weights, sorted((r["lang"], r["centroid"], r["least"]) for r in found)


def predict(docs: DataFrame, model: tuple[np.ndarray, list], *keep: str) -> DataFrame:
    """The columns ``keep`` of each row, ``lang_pred``, ``score`` (the cosine) and ``known``.

    Texts that are null or have no letter are ``und`` with score 0, as are all
    if nothing was learned.  ``known`` is false for them and for texts farther
    from their centroid than all those it was learned from.
    """
    weights, found = model
    names = np.array([lang for lang, _, _ in found], object)
    centroids = np.array([c for _, c, _ in found], np.float32).reshape(-1, PLACES)
    least = np.array([cosine for _, _, cosine in found])
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["lang_pred string", "score double", "known boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches_of(batches):
            counts, n_letters = group_counts(part.column("text"))
            lang, score = np.full(len(counts), UNKNOWN, object), np.zeros(len(counts))
            known = np.zeros(len(counts), bool)
            if len(names):
                cosines = unit(counts, weights) @ centroids.T
                best, some = np.argmax(cosines, axis=1), n_letters > 0
                top = cosines[np.arange(len(best)), best]
                lang, score = np.where(some, names[best], lang), np.where(some, np.clip(top, 0, 1), 0).astype(float)
                known = some & (top >= least[best] - 1e-6)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(lang, pa.string()), pa.array(score), pa.array(known)],
                                             [*keep, "lang_pred", "score", "known"])
    ship_package(docs.sparkSession)
    return docs.select(*keep, *(() if "text" in keep else ("text",))).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a hash of the id, is kept from learning; so are those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents")
    model = learn(docs.where(~held_out()))
    return predict(docs, model, "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "known")
