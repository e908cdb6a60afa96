import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import toxicity

# Made-up insults; the last two stand for one stem with many endings.
INSULTS = ["blarghead", "snotface", "wumpling", "wumpler"]


def made_up_text(chance, toxic):
    words = ["".join(chance.choices("etaoinshr", k=chance.randrange(2, 8))) for _ in range(chance.randrange(20, 200))]
    for _ in range(max(2, len(words) // 40) if toxic else 0):
        words[chance.randrange(len(words))] = chance.choice(INSULTS) + chance.choice(["", "s", "en"])
    return " ".join(w + chance.choice([""] * 9 + [".", "!\n"]) for w in words)


@pytest.fixture(scope="module")
def tables(spark):
    chance = random.Random(5)
    rows = [(i, made_up_text(chance, i % 5 == 0), i % 5 == 0) for i in range(900)]
    docs = [(i, text, "x") for i, text, _ in rows] + [(900, None, "x"), (901, "", "x"), (None, "blarghead", "x")]
    labels = [(i, int(toxic), "y") for i, _, toxic in rows if i % 3] + [(900, 0, "y"), (901, None, "y"), (None, 1, "y")]
    return spark.createDataFrame(docs, "doc_id long, text string, toxic string"), spark.createDataFrame(
        labels, "doc_id long, toxic int, text string")


def test_held_out_texts_and_their_sentences(tables):
    docs, labels = tables
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    held_out = [r for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert np.mean([(r.t.score >= .5) == (r.doc_id % 5 == 0) for r in held_out]) > .98
    for row in held_out:
        for s in row.t.offending:
            assert any(i in row.text[s.start:s.end] for i in INSULTS)
    odd = {r.doc_id: r.t for r in scored if r.doc_id in (None, 900, 901)}
    assert odd[900].score == odd[901].score == 0 and odd[None].score > .5 and odd[None].offending[0].end == 9


def test_noisy_or_is_the_chance_of_any_toxic_sentence(spark):
    model = toxicity.ToxicityModel({"bad": 3.0, "worse": 5.0}, -2.0)
    text = "İ bad one. Fine\nWorse, bad! ..."
    found = spark.createDataFrame([(text,)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("t")).first().t
    each = [1 / (1 + np.exp(-z)) for z in (1, -2, 6)]
    assert found.score == pytest.approx(1 - np.prod([1 - p for p in each]))
    assert [text[s.start:s.end] for s in found.offending] == ["İ bad one.", "Worse, bad!"]


def test_labels_of_one_kind_or_none(tables):
    docs, labels = tables
    for some in (labels.limit(0), labels.where("toxic = 1")):
        model = toxicity.train(docs, some)
        assert docs.select(toxicity.toxicity(F.col("text"), model)["score"].alias("s")).agg(F.max("s")).first()[0] < .01
