"""Byte-pair encoding of many words at once, sharing the work on their common prefixes.

The last token of a prefix's encoding follows from the last tokens of shorter
prefixes alone: it is the one token that ends there and may stand next to the
last token of what comes before it.  Walking the distinct words in sorted order
is a depth-first traversal of their trie, so each shared prefix gets its last
token once, and a word's ids are read off by stepping back from its end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import table, tokenizer_file
from eventide.llm.tokens import Pieces
from eventide.llm.words import WordCache, slices, split_words

BASE = -1


class TrieEncoder:
    """The merges of a tokenizer file whose words end in a marked letter."""

    def __init__(self, path: str):
        self.pieces = Pieces(path)
        model = self.pieces.file["model"]
        vocab, mark = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.pieces.special.items()}
        #: Tokens inside a word, and those that end one, by their letters.
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(mark)}
        self.final = {t[: -len(mark)]: i for t, i in vocab.items() if t.endswith(mark)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.rank, self.made, self.parts = {}, dict.fromkeys(vocab.values(), BASE), {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.rank[pair], self.made[whole], self.parts[whole] = rank, rank, pair
        self.known: dict[tuple[int, int], bool] = {}

    def adjacent(self, a: int, b: int) -> bool:
        """Whether merging the letters of ``a`` and ``b`` together leaves exactly these two tokens.

        Undoes the merges at the border from the last to the first.  If the two
        tokens that met there at some time could merge before either merged with
        its other neighbour, the border would have vanished.  Of equal merges the
        left one comes first.
        """
        key, found = (a, b), None
        left_until = right_until = len(self.rank)
        while found is None:
            rank, made_a, made_b = self.rank.get((a, b)), self.made[a], self.made[b]
            if rank is not None and rank < left_until and rank <= right_until:
                found = False
            elif made_a == made_b == BASE:
                found = True
            elif made_b >= made_a:
                right_until, b = made_b, self.parts[b][0]
            else:
                left_until, a = made_a, self.parts[a][1]
        if len(self.known) > 1_000_000:
            self.known.clear()
        self.known[key] = found
        return found

    def last(self, word: str, end: int, tokens: dict[str, int], path: list[tuple[int, int]]) -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts; ``path`` has the same for every shorter prefix."""
        get, known = tokens.get, self.known.get
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = get(word[start:end])
            if token is not None:
                if not start:
                    return token, 0
                before = path[start][0]
                fits = known((before, token))
                if fits or fits is None and self.adjacent(before, token):
                    return token, start
        raise ValueError(f"no token for {word[end - 1]!r}")

    def encode(self, words: list[str]) -> dict[str, list[int]]:
        """The ids of distinct non-empty ``words``, given in byte letters."""
        out, path, before = {}, [(BASE, 0)], ""
        for word in sorted(words):
            del path[len(commonprefix((before, word))) + 1 :]
            for end in range(len(path), len(word)):
                path.append(self.last(word, end, self.inner, path))
            token, start = self.last(word, len(word), self.final, path)
            ids = [token]
            while start:
                token, start = path[start]
                ids.append(token)
            out[word] = ids[::-1]
            before = word[:-1]
        return out

    def words(self, words: list[str]) -> list[tuple[str, str]]:
        """Of each word: its ids in decimal, and its decoded tokens, joined by one space."""
        parts = [self.pieces(w) for w in words]
        ids = self.encode({p for ps in parts for p in ps if p not in self.pieces.special})
        ids |= {p: [i] for p, i in self.pieces.special.items()}
        flat = [[i for p in ps for i in ids[p]] for ps in parts]
        return [(" ".join(map(str, x)), " ".join([self.names[i] for i in x])) for x in flat]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordCache:
    return WordCache(TrieEncoder(path).words)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, and SHA-256 of the ids and of the decoded text.

    Null and empty texts have no tokens.  Every row gives a row; other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            offsets, codes, words = split_words(batch.column("text"))
            found = encoder(tokenizer)(words)
            n = np.array([ids.count(" ") + 1 if ids else 0 for ids, _ in found], np.int64)[codes]
            # Words without tokens would leave double spaces.
            codes, offsets = codes[n > 0], np.concatenate([[0], np.cumsum(n > 0)])[offsets]
            totals = np.diff(np.concatenate([[0], np.cumsum(n[n > 0])])[offsets])
            sums = []
            for side in (0, 1):
                text = [x[side] for x in found]
                all_words = [text[c] for c in codes.tolist()]
                sums.append([hashlib.sha256(" ".join(all_words[a:b]).encode()).hexdigest() for a, b in zip(offsets.tolist(), offsets[1:].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals), *map(pa.array, sums)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table."""
    return round_trips(table(spark, folder, "documents"), tokenizer_file())
