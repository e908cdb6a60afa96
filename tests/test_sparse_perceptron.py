"""The perceptron on term counts against MLlib's own trainer, over made-up texts."""

import random

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from sentiflow.plans import sparse_perceptron
from sentiflow.plans.sparse_perceptron import SparsePerceptronClassifier


def counts(spark, n=203, terms=30):
    chance = random.Random(5)
    rows = []
    for i in range(n):
        own = sorted(chance.sample(range(terms), i % 6))  # some texts have none of the terms
        label = float(sum(own) % 3 == 0) if chance.random() < .9 else float(i % 2)
        rows.append((label, Vectors.sparse(terms, own, [float(chance.randint(1, 3)) for _ in own])))
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), ["label", "features"])


def test_weights_equal_those_of_mllib(spark):
    table = counts(spark).persist()
    settings = dict(layers=[30, 8, 5, 2], blockSize=16, maxIter=10, tol=1e-6, seed=42)
    dense, sparse = (kind(**settings).fit(table) for kind in (MultilayerPerceptronClassifier, SparsePerceptronClassifier))
    assert np.allclose(dense.weights.toArray(), sparse.weights.toArray(), atol=1e-6)
    assert sparse.getMaxIter() == 10 and not sparse.isSet(sparse.initialWeights)
    columns = ["rawPrediction", "probability", "prediction"]
    for a, b in zip(dense.transform(table).select(columns).collect(), sparse.transform(table).select(columns).collect()):
        assert np.allclose([*a[0], *a[1], a[2]], [*b[0], *b[1], b[2]], atol=1e-5)
    table.unpersist()


def test_rows_are_multiplied_with_their_own_terms_only(spark, monkeypatch):
    """A text of a huge vocabulary takes no more room than its own terms."""
    seen = []
    zeros = np.zeros
    monkeypatch.setattr(sparse_perceptron.np, "zeros", lambda shape: seen.append(shape) or zeros(shape))
    sizes = [100_000, 2, 2]
    batch = sparse_perceptron.pa.RecordBatch.from_pydict({
        "label": [0, 1], "terms": [[5, 99_999], [5]], "counts": [[1.0, 2.0], [3.0]], "share": [0.5, 0.5]})
    weights, slopes = zeros(200_008), zeros(200_008)
    loss = sparse_perceptron.add_gradient(
        batch, sparse_perceptron._by_layer(weights, sizes), sparse_perceptron._by_layer(slopes, sizes))
    assert seen == [(2, 2)] and abs(loss - np.log(2)) < 1e-12


def test_rows_share_few_terms(spark):
    """Of texts with 15 terms of their own, none is multiplied with more than 1,000."""
    terms = sparse_perceptron.pa.array(np.arange(15 * 200).reshape(200, 15).tolist()).slice(0, sparse_perceptron._ROWS_AT_ONCE)
    counts = sparse_perceptron.pa.array(np.ones((len(terms), 15)).tolist())
    network = sparse_perceptron._by_layer(np.zeros(3000 * 2 + 8), [3000, 2, 2])
    assert len(sparse_perceptron.forward(terms, counts, network)[0]) <= 1000
