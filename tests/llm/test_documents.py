import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import jaccard_join, neighbours, pseudonyms, quality, secret_scan, simhash, toxicity

DOCS = "doc_id long, text string, source string, lang string, class int, n int"
#: Made-up credentials for the test.
KEY, HEX = "AKIA" + "Q7ZX" * 4, "0123456789abcdef" * 2


def frame(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, f"s{i}", "en", 1, 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def near_copies():
    """Made-up word sequences with more and more words replaced."""
    rng, word = random.Random(9), lambda: "".join(rng.choices("abcdef", k=5))
    base, common, texts = [word() for _ in range(150)], " ".join(word() for _ in range(12)), [None, "", " \t", "one two", "ONE two", "one two three four five"]
    for edits in range(14):
        copy = list(base)
        for i in rng.sample(range(150), edits):
            copy[i] = word()
        texts += [" ".join(copy)] * (1 + edits % 2)
    return texts + [f"{common} {' '.join(word() for _ in range(rng.randint(1, 60)))}" for _ in range(90)]


def test_join_equals_brute_force(spark):
    texts, sets = near_copies(), []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.join(frame(spark, texts)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert {r["doc_id"] for r in jaccard_join.keep_one(frame(spark, texts)).collect()} == set(root)


def test_join_of_a_large_group_of_loosely_similar_texts(spark):
    rng, words = random.Random(11), [f"w{i}" for i in range(150)]
    texts = []
    for i in range(220):  # made-up copies of one text with up to six words changed
        copy = list(words)
        for at in rng.sample(range(150), rng.randrange(7)):
            copy[at] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    sets = [set(jaccard_join.shingle_sets(pa.array([t]))[0].tolist()) for t in texts]
    root = list(range(len(texts)))
    near = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    for _ in texts:
        root = [min(root[j] for j in js) for js in near]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.join(frame(spark, texts)).collect()}
    assert found == dict(enumerate(root))
    assert 1 < len(set(root)) < len(texts)


def test_marks_differ_in_no_more_bits_than_sets_in_members():
    rng = np.random.default_rng(4)
    for size in (0, 1, 40, 400):
        a, b = (np.unique(rng.integers(0, 900, size).astype(np.uint64)) for _ in range(2))
        changed = jaccard_join.marks(a) ^ jaccard_join.marks(b)
        assert np.bitwise_count(changed.view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_join_of_nothing(spark):
    assert jaccard_join.join(frame(spark, [])).count() == 0


def test_secrets_are_found_weighed_and_redacted(spark):
    texts = [f"é password = {HEX} x", f"token: token: abcdef {KEY}", None, "", "passwd=short", *[f"copied {KEY[:-1]}A"] * 9]
    docs = frame(spark, texts)
    spans = secret_scan.scan(docs)
    rows = {r["doc_id"]: r for r in secret_scan.by_document(docs, spans).collect()}
    assert rows[0]["spans"] == f"assign:2:{13 + len(HEX)},hex:13:{13 + len(HEX)}" and rows[0]["n_live"] == 2
    assert (rows[1]["n_assign"], rows[1]["n_access"]) == (0, 1) and len(rows) == len(texts)
    assert rows[4]["spans"] == "" or rows[4]["n_assign"] == 0
    assert rows[5]["n_access"] == 1 and rows[5]["n_live"] == 0
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, spans).collect()}
    assert clean[0] == "é [SECRET] x" and clean[2] is None and clean[5] == texts[5]


def test_fingerprints(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = frame(spark, [text, text, text + " more", "something else entirely", None, ""])
    prints = simhash.fingerprints(docs, "doc_id", "text")
    found = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert found[0] == found[1] and found[4] == found[5] == "0" * 32
    apart = lambda a, b: (int(found[a], 16) ^ int(found[b], 16)).bit_count()
    near = {(r["query"], r["doc_id"]) for r in simhash.within(prints, prints, "doc_id", 7).collect()}
    assert near == {(a, b) for a in found for b in found if apart(a, b) <= 7}
    following = {r["doc_id"]: r["next_key"] for r in simhash.with_next(docs).collect()}
    assert following == {i: (i - 1) % 6 for i in range(6)}


@pytest.mark.parametrize("shard_rows", [16_000, 400])
def test_neighbours_recall(spark, shard_rows):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table, table.where("vec_id % 100 = 0"), k=10, shard_rows=shard_rows).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    hits = 0
    for q, got in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:10]
        hits += len({*best} & {*got.values()})
    assert len(found) == 30 and hits >= 0.9 * 300


def test_neighbours_of_clustered_vectors_are_found_in_few_cells(spark):
    """Vectors in tight clusters, one of which holds a third of them, and some of another size."""
    rng = np.random.default_rng(4)
    of = np.where(np.arange(3000) % 3 == 0, 0, rng.integers(1, 30, 3000))
    vectors = rng.normal(size=(30, 16))[of] + 0.01 * rng.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000 + i, [1.0, float(i)]) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table, table.where("vec_id % 50 = 0"), k=5, shard_rows=200).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    assert [v for _, v in sorted(found.pop(3000))] == [3001, 3002, 3003]
    hits = sum(len({*np.argsort(-np.where(np.arange(3000) == q, -np.inf, vectors @ vectors[q]))[:5]} & {v for _, v in got}) for q, got in found.items())
    assert len(found) == 60 and hits >= 0.9 * 300


def test_neighbours_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    some = spark.createDataFrame([(1, [1.0]), (1, [2.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert neighbours.search(empty, some).isEmpty() and neighbours.search(some, empty).isEmpty()
    assert [tuple(r)[:3] for r in neighbours.search(some, some.where("vec_id = 1")).collect()] == [(1, 1, 2)] * 2


def test_pseudonyms_keep_format_link_and_can_be_undone(spark):
    """All numbers and addresses are made up."""
    text = "card 4111 1111 1111 1111, 4111111111111111; born 1987-02-28 not 1987-02-31; IBAN DE89 3704 0044 0532 0130 00; ip 10.0.0.999; call +1 (555) 010-9999; ann.b@example.com"
    new, n = pseudonyms.Pseudonyms(b"key").replace(text)
    assert n == 6 and pseudonyms.Pseudonyms(b"key", undo=True).replace(new)[0] == text
    cards = new[5 : new.index(";")].split(", ")
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111" and pseudonyms.luhn(cards[1]) % 10 == 0
    assert "1987-02-31" in new and "10.0.0.999" in new and "ann.b" not in new
    rows = pseudonyms.pseudonymize(frame(spark, [None, "", "plain text 42", text]), b"key").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in rows] == [0, 0, 0, 6] and rows[0]["text"] is None and rows[2]["text"] == "plain text 42"


@pytest.mark.parametrize("size", [1, 2, 10, 1000])
def test_permutation_is_one_to_one(size):
    p = pseudonyms.Permutation(b"key")
    assert sorted(p(i, size, "x") for i in range(size)) == list(range(size))
    assert all(p(p(i, size, "x"), size, "x", undo=True) == i for i in range(size))


@pytest.mark.parametrize(("module", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy(spark, data_root, module, label):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = module.score(docs, labels)
    assert scored.count() == docs.count()
    held = scored.join(labels, "doc_id").where("held_out").toPandas()
    assert (held["predicted"] == held[label]).mean() > 0.95


def test_recurrent_network_slopes():
    """Compares gradients with small steps of each largest weight; the sentences are made up."""
    net = toxicity.Network()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    offsets, codes, words = toxicity.split_words(toxicity.pa.array(["you awful thing " * 8, "a nice day"]))
    lexicon, labels, keep = toxicity.Lexicon(words), np.array([1, 0]), {}
    places, doc = toxicity.windows(offsets)
    inside = np.where(places >= 0, codes[places], -1)

    def forward(keep=None):
        vectors = lexicon.vectors(net.p["by_word"], net.p["by_group"])
        return vectors, *toxicity.pooled_logits(net.forward(net.projected(vectors), inside, keep), doc)

    vectors, total, share = forward(keep)
    slopes = net.slopes(lexicon, vectors, inside, keep, (toxicity.sigmoid(total) - labels)[doc] * share)
    for name, slope in slopes.items():
        i, losses = np.unravel_index(np.abs(slope).argmax(), slope.shape), []
        kept = net.p[name][i]
        for step in (0.01, -0.01):
            net.p[name][i] = kept + step
            total = forward()[1]
            losses.append(float(np.sum(np.log1p(np.exp(total)) - labels * total)))
        net.p[name][i] = kept
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slope[i], rel=0.02, abs=1e-3)


def test_scores_of_odd_texts(spark):
    docs, none = frame(spark, [None, "", "x" * 100_000, "a b c"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score(docs, none).count() == toxicity.score(docs, none).count() == 4
    assert quality.score(frame(spark, []), none).count() == 0


def test_no_text_is_toxic_without_examples_of_both_classes(spark):
    docs = frame(spark, [f"a calm report on river {i} " * 60 for i in range(12)])
    for known in ([], [(i, 0) for i in range(12)], [(i, 1) for i in range(12)]):
        labels = spark.createDataFrame(known, "doc_id long, toxic int")
        assert toxicity.keep_clean(docs, labels).count() == 12
        assert toxicity.score(docs, labels).where("predicted = 1").count() == 0


def test_toxicity_learns_from_long_texts(spark):
    """The sentences are made up."""
    calm, rude = "the river was calm and the boats came home ", "you stupid worthless idiot "
    docs = frame(spark, [calm * 150 + (rude * 3 if i % 2 else "") + calm * 150 for i in range(40)] + [calm * 4000])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    assert {r["doc_id"] for r in toxicity.keep_clean(docs, labels).collect()} == {*range(0, 41, 2)}


def test_toxicity_does_not_rise_with_repetition():
    once = " ".join(f"word{i}" for i in range(16)) + " "
    few, many = toxicity.Network().scores(pa.array([once * 3, once * 5000]))
    assert many == pytest.approx(few, abs=1e-4)


def test_paths_and_identifiers_are_no_secrets(spark):
    """The random values are made up."""
    names = ["src/main/java/app/Utf8Decoder", "Convolutional2DTransposeLayer", "GetUserById2FromDbApi", "docs/Release-2024/HTTP_ERROR_404_NotFound"]
    values = ["x9Kq2LmZ7vTb4RwN8sYd", "k_live_7tQ2mZx9LbVw4KpR8sNd3FhJ", "Zq8/vT3+Lm5Kx0RbW7yNc2Hd9PfGs4Ju"]
    docs = frame(spark, [f"see {x} there" for x in names + values])
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, secret_scan.scan(docs)).collect()}
    assert [clean[i] for i in range(7)] == [f"see {x} there" for x in names] + ["see [SECRET] there"] * 3


def test_pseudonyms_of_international_numbers_and_month_first_dates():
    """All numbers and dates are made up."""
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", undo=True)
    digits = lambda text: re.sub(r"\D", "", text)
    for code, after, same in (("1", " 12", ["+15550109999", "+1 (555) 010-9999", "+1 555.010.9999"]), ("44", " 12", ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"]),
                              ("33", " 12", ["+33 1 23 45 67 89", "+33123456789"]), ("49", ", 12", ["+49 30 1234567", "+49 (30) 123-4567"]), ("353", ", 12", ["+353 1 234 5678", "+35312345678"])):
        new = [names.replace(x + after)[0] for x in same]
        assert all(n.endswith(after) and n != x + after and back.replace(n)[0] == x + after for x, n in zip(same, new))
        linked = {digits(n.removesuffix(after).replace("(0)", "")) for n in new}
        assert len(linked) == 1 and linked.pop().startswith(code)
    for year in range(1950, 2000):
        texts = [f"12/25/{year}", f"25/12/{year}", f"{year}-12-25"]
        (m, d, y), other, iso = (re.split("[/-]", names.replace(t)[0]) for t in texts)
        assert other == [d, m, y] and iso == [y, m, d] != [str(year), "12", "25"]
        assert [back.replace(names.replace(t)[0])[0] for t in texts] == texts
