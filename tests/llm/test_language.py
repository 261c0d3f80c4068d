"""Language identification on texts of made-up languages."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm import language_id

SCHEMA = "doc_id long, text string, lang string, known string, score string, draw int, vector int"
SYLLABLES = {"aa": "ba bo bi ta to", "bb": "kri kro stra spre", "cc": "ñu ñé lú ló ría", "dd": "мо ти ра ко ле"}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(words))


def rows(seed, n):
    rng = random.Random(seed)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(n)]
    return [(i, text(rng, lang, rng.randint(3, 200)), lang, "x", "x", 1, 1) for i, lang in enumerate(langs)]


def test_held_out_accuracy_and_odd_texts(spark):
    model = language_id.learn(spark.createDataFrame(rows(1, 400) + [(1, None, "aa", "x", "x", 1, 1), (2, "ba", None, "x", "x", 1, 1), (3, "12", "bb", "x", "x", 1, 1)], SCHEMA),
                              sample=50, centroids=3)
    assert {lang for lang, _, _ in model[1]} == set(SYLLABLES)
    fresh = language_id.predict(spark.createDataFrame(rows(2, 300), SCHEMA).repartition(4), model, "doc_id", "lang").collect()
    assert len(fresh) == 300 and sum(r["lang"] == r["lang_pred"] for r in fresh) >= 297
    rng = random.Random(3)
    odd = [None, "", " 12 %", "BA TO BITA " * 9, text(rng, "bb", 200_000), text(rng, "cc", 50).upper(), "宇宙" * 50]
    found = language_id.predict(spark.createDataFrame([(i, t, None, "x", "x", 1, 1) for i, t in enumerate(odd)], SCHEMA), model, "doc_id").orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:-1]] == ["und", "und", "und", "aa", "bb", "cc"]
    assert [r["score"] for r in found[:3]] == [0, 0, 0] and not found[-1]["known"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(rows(4, 5), SCHEMA)
    found = language_id.predict(docs, language_id.learn(docs.where(F.lit(False))), "doc_id").collect()
    assert len(found) == 5 and {(r["lang_pred"], r["score"], r["known"]) for r in found} == {("und", 0.0, False)}


def test_long_texts_count_like_their_pieces():
    short = text(random.Random(5), "aa", 50) + " "
    once, letters = language_id.group_counts(pa.array([short]))
    many, more = language_id.group_counts(pa.array(["x", short * 9000, "y"]))
    assert more[1] == 9000 * letters[0]
    assert once[0] @ many[1] > 0.999 * np.linalg.norm(once[0]) * np.linalg.norm(many[1])
