"""The manifest against a plain recursion over lists.  The rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import merkle

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, part int, place int, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, source, lang, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The top of ``nodes``, and for each one the hashes beside its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            way.append((nodes[i - i % 16 : i], nodes[i + 1 : i - i % 16 + 16]))
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], ways


def expected(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[2], {}).setdefault(row[0], []).append(leaf(*row[:5]))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    leaves = [[min(parts[s][i]) for i in sorted(parts[s], key=lambda i: (i is not None, i or 0))] for s in names]
    tops = [climb(nodes) for nodes in leaves]
    root, upper = climb([top for top, _ in tops])
    proofs = {}
    for name, nodes, (top, ways), above in zip(names, leaves, tops, upper, strict=True):
        for node, way in zip(nodes, ways, strict=True):
            proofs[node] = name, top, root, digest(*(h for left, right in way + above for h in left + right))
    return proofs


@pytest.mark.parametrize("n_sources", [1, 40])
def test_manifest_equals_the_plain_recursion(spark, n_sources):
    rng = random.Random(n_sources)
    ids = [None, -(1 << 63), (1 << 63) - 1, -5, *range(300), *rng.sample(range(1 << 40), 300)]
    source = {i: rng.choice([None, "", "É", *"abcdefghijklmnopqrstuvwxyz"] + [f"s{j}" for j in range(n_sources)]) if n_sources > 1 else "one" for i in ids}
    rows = [(i, rng.choice([None, "", "Text é", f"Text {i}"]), source[i], rng.choice(["en", None]), rng.choice([3, None]), 1, 1, "x") for i in ids]
    rows += rows[7:12] + [(50, "another text", source[50], "en", 1, 1, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    wanted, manifest = expected(rows), merkle.build(docs)
    found = merkle.check(docs, manifest).withColumn("proof", merkle.proof_digest()).collect()
    assert len(found) == len(rows) and {r["leaf"] for r in found} == set(wanted)
    assert all((r["subroot"], r["root"], r["proof"]) == wanted[r["leaf"]][1:] for r in found)
    assert sum(not r["verified"] for r in found) == 1  # one of the two texts with id 50
    altered = merkle.check(docs.where("doc_id between 10 and 20").withColumn("lang", F.lit("xx")), manifest).collect()
    assert len(altered) == 11 and not any(r["verified"] or r["folded_root"] == r["root"] for r in altered)


def test_unknown_rows_and_an_empty_table(spark):
    one = spark.createDataFrame([(1, "Text", "a", "en", 4, 1, 1, "x")], SCHEMA)
    none = one.where("doc_id > 1")
    only = merkle.check(one, merkle.build(one)).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] == leaf(1, "Text", "a", "en", 4)
    assert merkle.check(none, merkle.build(none)).collect() == []
    assert not merkle.check(one, merkle.build(none)).first()["verified"]
    assert not merkle.check(one.withColumn("doc_id", F.lit(9)), merkle.build(one)).first()["verified"]
