import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import packing, token_files, trie_bpe
from eventide.llm.storage import tokenizer_file
from eventide.llm.tokens import encode_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
PARTS = [*"abcXYZ 's'tldΣσςİÉé́̈가\x85\xa0 \x1c\x0b\t\n09½²!?<|>", "<|endoftext|>", "<|startoftext|>", " ", "the", "THE", "haha"]
DOCS = "doc_id long, text string, piece string, shard int"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def made_up_texts(n):
    """Random mixtures of letters, marks and white space, made up for the test."""
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " ", "word " * 9000, "word " * 4095, *made_up_texts(60), "same text", "same text"]
    return spark.createDataFrame([(7 * i % 1009, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_word_by_word_ids_equal_the_tokenizers(tokenizer):
    texts = made_up_texts(3000)
    ids, bounds = encode_texts(pa.array(texts), tokenizer_file())
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_trie_encodes_and_decodes_as_the_tokenizer(docs, tokenizer):
    found = {r["doc_id"]: r for r in trie_bpe.round_trips(docs, tokenizer_file()).collect()}
    for row in docs.collect():
        ids, got = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, found[row["doc_id"]]
        assert got["n_tokens"] == len(ids)
        assert got["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got["decoded_sha256"] == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_trie_handles_repeated_letters(tokenizer):
    words = ["a" * k for k in range(1, 40)] + ["ha" * k for k in range(1, 40)] + ["!" * k for k in range(1, 40)]
    for word, (ids, _) in zip(words, trie_bpe.TrieEncoder(tokenizer_file()).words(words)):
        assert ids == " ".join(map(str, tokenizer.encode(word, add_special_tokens=False).ids))


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 2000])
def test_rising_numbers_round_trip(n):
    values = np.cumsum(np.random.default_rng(n).integers(0, 90, n))
    kept = token_files.RisingNumbers.from_bytes(token_files.RisingNumbers.of(values).to_bytes())
    assert kept.all().tolist() == values.tolist() == [kept.select(i) for i in range(n)]


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "ids"), tokenizer_file())
    found = {r["doc_id"]: r for r in token_files.read_tokens(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids, got = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], found[row["doc_id"]]
        assert (got["start"], got["n_tokens"], got["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_keeps_every_token_and_leaves_no_gap(docs, tokenizer):
    pieces = sorted(packing.pack(docs, tokenizer_file()).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends, total = {}, 0
    for r in pieces:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        total += r["length"]
    assert max(ends.values()) <= 4096
    assert total == sum(len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert len(ends) == -(-total // 4096)


def test_plan_places_each_piece_once():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(np.minimum(4096, rng.lognormal(6.5, 1.2, 5000).astype(int) + 1), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())))
    used = {}
    for i, (length, rank, first, offset) in enumerate(plan.tolist()):
        after = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else dict(zip(lengths, counts))[length]
        for s in range(first, first + after - rank):
            used.setdefault(s, []).append((offset, length))
    for parts in used.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(n for _, n in parts) <= 4096
    assert sum(map(len, used.values())) == counts.sum()
    assert len(used) <= 1.02 * (lengths * counts).sum() / 4096 + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert packing.pack(none, tokenizer_file()).count() == 0
    assert trie_bpe.round_trips(none, tokenizer_file()).count() == 0
