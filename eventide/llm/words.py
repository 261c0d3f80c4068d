"""Columnar helpers for the words of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
#: For work that holds many arrays for each word: a task's memory is some fifty times its slice.
SMALL_SLICE = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their texts, so that memory follows ``most`` or the longest text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts as codes of their distinct words: (offset of each text's words, codes, words).

    Words are separated by ASCII white space; null counts as empty.  Leading and
    trailing white space can leave empty words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of every pair, joined."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class WordCache:
    """Remembers what ``encode`` returned for words met before, up to a number of words.

    Natural text repeats its words, so most are looked up rather than encoded
    again.  When the cache is full it starts afresh; results don't depend on it.
    """

    def __init__(self, encode: Callable[[list[str]], list], most: int = 1_000_000):
        self.encode, self.most, self.known = encode, most, {}

    def __call__(self, words: list[str]) -> list:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known, new = {}, words
        self.known.update(zip(new, self.encode(new), strict=True))
        found = [self.known[w] for w in words]
        for w in new:
            if len(w) > 100:
                self.known.pop(w, None)
        return found
