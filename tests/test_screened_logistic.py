"""The logistic model of the promising terms against MLlib's own of all terms, over made-up texts."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from sentiflow.plans import screened_logistic, training


@pytest.mark.parametrize("first", [0.8, 4.0])  # with 4.0 terms are missing at first
def test_few_terms_give_the_model_of_all(spark, monkeypatch, first):
    chance, rows = random.Random(3), []
    for i in range(3000):
        moods = [f"good{i % 3}", f"bad{i % 4}"]
        mood = moods[(i % 2) != (chance.random() < .2)]
        rows.append((float(i % 2), [mood, *(f"w{chance.randrange(150)}" for _ in range(4))]))
    train = spark.createDataFrame(rows, "label double, words array<string>").persist()
    vectorizer = training.fit_vectorizer(train, "words", training.LOGISTIC)
    whole = training.logistic_regression(0, 0.05).fit(vectorizer.transform(train))

    sizes, fit = [], LogisticRegression._fit
    monkeypatch.setattr(screened_logistic, "_FIRST", first)
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, table: sizes.append(len(table.first().features)) or fit(self, table))
    model = training.fit_classifier(training.logistic_regression(0, 0.05), vectorizer, train)
    assert max(sizes) < len(vectorizer.vocabulary) / 4 and len(sizes) >= (2 if first > 1 else 1)
    assert model.numFeatures == len(vectorizer.vocabulary) == 157
    assert np.allclose(model.coefficients.toArray(), whole.coefficients.toArray(), atol=5e-3)
    assert abs(model.intercept - whole.intercept) < 5e-3
    train.unpersist()
