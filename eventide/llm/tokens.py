"""Token ids of whole documents, computed word by word.

For tokenizers that drop white space and mark the ends of words (the kind of
``word_bpe_49k.json``).  They never join characters across white space, so a
text's ids are those of its words one after the other, and each distinct word
needs encoding only once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from eventide.llm.words import WordCache, gather, split_words


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if it is printable in Latin-1, else the next from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class Pieces:
    """Splits words as the tokenizer file's normalizer and pre-tokenizer do, up to its byte-pair merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.file = json.load(f)
        pattern = self.file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # In Python, \s also covers separators that aren't white space in Unicode.
        self.find = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in self.file["added_tokens"]}
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = byte_letters()

    def __call__(self, word: str) -> list[str]:
        """The parts of ``word`` that are merged on their own, written in byte letters; special tokens stay whole."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if "<|" in word:
            return [p for i, part in enumerate(self.find_special(word)) for p in ([part] if i % 2 else self.plain(part))]
        return self.plain(word)

    def plain(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return self.find(text.lower())
        # Character by character: lower() on a whole word treats a final sigma differently.
        text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return [p.encode().decode("latin-1").translate(self.letters) for p in self.find(text)]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordCache:
    """A cache from words to their ids as little-endian 32-bit bytes, kept by each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    pieces, merge = Pieces(path), Tokenizer.from_file(path).model.tokenize

    def encode(words: list[str]) -> list[bytes]:
        ids = [[i for p in pieces(w) for i in ([pieces.special[p]] if p in pieces.special else [t.id for t in merge(p)])] for w in words]
        ends = (4 * np.cumsum([len(x) for x in ids], dtype=np.int64)).tolist()
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    return WordCache(encode)


def encode_texts(texts: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in one array, and the offsets at which each text's ids start and end.

    ``end_id`` is appended to every text.  Null counts as empty.
    """
    offsets, codes, words = split_words(texts)
    ids = word_ids(path)(words)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), "<u4")
    starts = np.cumsum(lengths) - lengths
    n = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(n)])[offsets]
    out = gather(flat, starts[codes], n)
    if end_id is None:
        return out, ends
    return np.insert(out, ends[1:], end_id).astype("<u4", copy=False), ends + np.arange(len(ends))
