"""MLlib's perceptron for term counts, trained without writing each text out as a dense row.

MLlib's trainer keeps one number for every term of the vocabulary in every row, though a text
has only a few of the terms.  Here tasks multiply just the terms that their texts have, also to
score them.  Start weights, loss and optimizer (L-BFGS) are those of MLlib, and the result is
saved and loaded as an MLlib model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows multiplied at once: few, as each is multiplied with the terms of all of them.
_ROWS_AT_ONCE = 64
# Numbers of a gradient that are added up together.
_PIECE = 4096
# Steps that L-BFGS remembers, and the tries of its line search.
_MEMORY = 10
_TRIES = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def vector_entries(features: str) -> tuple[Column, Column]:
    """Places and values of the entries of a vector column."""
    vector = F.unwrap_udt(F.col(features))
    return F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)), vector["values"]


class SparsePerceptronModel(MultilayerPerceptronClassificationModel):
    """``MultilayerPerceptronClassificationModel`` that reads only the terms a text has."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = _by_layer(self.weights.toArray(), self.getLayers())

        def score(terms: pa.Array, counts: pa.Array) -> pa.Array:
            parts = [forward(terms.slice(at, _ROWS_AT_ONCE), counts.slice(at, _ROWS_AT_ONCE), network)[-1]
                     for at in range(0, len(terms), _ROWS_AT_ONCE)]
            return pa.array([row for part in parts for row in part.tolist()], pa.list_(pa.float64()))

        raw = F.col("_raw")
        chances = F.transform(raw, lambda r: F.exp(r - F.array_max(raw)))
        chances = F.transform(chances, lambda c: c / F.aggregate(chances, F.lit(0.0), lambda total, v: total + v))
        return (dataset.withColumn("_raw", F.arrow_udf(score, "array<double>")(*vector_entries(self.getFeaturesCol())))
                .withColumn(self.getRawPredictionCol(), array_to_vector(raw))
                .withColumn(self.getProbabilityCol(), array_to_vector(chances))
                .withColumn(self.getPredictionCol(), (F.array_position(raw, F.array_max(raw)) - 1).cast("double"))
                .drop("_raw"))


class SparsePerceptronClassifier(MultilayerPerceptronClassifier):
    """``MultilayerPerceptronClassifier`` whose training time grows with the terms in the texts."""

    def _create_model(self, java_model) -> SparsePerceptronModel:
        return SparsePerceptronModel(java_model)

    def _fit(self, dataset: DataFrame) -> SparsePerceptronModel:
        one = dataset.limit(1)
        weights = super(SparsePerceptronClassifier, self.copy({self.maxIter: 0}))._fit(one).weights.toArray()
        terms, counts = vector_entries(self.getFeaturesCol())
        rows = (dataset.select(F.col(self.getLabelCol()).cast("int").alias("label"), terms.alias("terms"), counts.alias("counts"))
                .mapInArrow(_with_shares(self.getBlockSize()), "label int, terms array<int>, counts array<double>, share double")
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            weights = minimize(lambda w: loss_and_gradient(rows, self.getLayers(), w), weights, self.getMaxIter(), self.getTol())
        finally:
            rows.unpersist()
        fitted = self.copy({self.maxIter: 0, self.initialWeights: Vectors.dense(weights)})
        model = super(SparsePerceptronClassifier, fitted)._fit(one)
        model.clear(model.initialWeights)
        return self._copyValues(model)


def _with_shares(block_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``share``, each row's part in the mean of its block; the last block of a task may be short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            table = pa.Table.from_batches([*rest, batch])
            whole = table.num_rows - table.num_rows % block_size
            yield from shared(table.slice(0, whole), block_size)
            rest = table.slice(whole).combine_chunks().to_batches()
        for batch in rest:
            yield from shared(pa.Table.from_batches([batch]), batch.num_rows)

    def shared(table: pa.Table, size: int) -> list[pa.RecordBatch]:
        return table.append_column("share", pa.array(np.full(table.num_rows, 1 / max(1, size)))).to_batches()

    return run


def _by_layer(numbers: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the weights (inputs x outputs) and offsets of every layer, in MLlib's order."""
    layers, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        layers.append((numbers[at:end].reshape(n_in, n_out), numbers[end:end + n_out]))
        at = end + n_out
    return layers


def forward(terms: pa.Array, counts: pa.Array, network: list) -> tuple[np.ndarray, np.ndarray, list, np.ndarray]:
    """The different terms of some rows, their counts (rows x terms), and what each layer makes of them."""
    found, place = np.unique(terms.flatten().to_numpy(), return_inverse=True)
    table = np.zeros((len(terms), len(found)))
    table[np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy()), place] = counts.flatten().to_numpy()
    (first, offsets), *others = network
    sums, outputs = table @ first[found] + offsets, []
    for weights, offsets in others:
        with np.errstate(over="ignore"):
            outputs.append(1 / (1 + np.exp(-sums)))
        sums = outputs[-1] @ weights + offsets
    return found, table, outputs, sums


def add_gradient(batch: pa.RecordBatch, network: list, gradient: list) -> float:
    """The loss of some rows; their gradient is added to ``gradient``."""
    rows, label, share = np.arange(batch.num_rows), batch["label"].to_numpy(), batch["share"].to_numpy()
    terms, counts, outputs, sums = forward(batch["terms"], batch["counts"], network)
    sums -= sums.max(axis=1, keepdims=True)
    log_chance = sums - np.log(np.exp(sums).sum(axis=1, keepdims=True))
    delta = np.exp(log_chance)
    delta[rows, label] -= 1
    delta *= share[:, None]
    for (weights, _), (slopes, offsets), output in zip(network[:0:-1], gradient[:0:-1], outputs[::-1]):
        slopes += output.T @ delta
        offsets += delta.sum(axis=0)
        delta = (delta @ weights.T) * output * (1 - output)
    slopes, offsets = gradient[0]
    slopes[terms] += counts.T @ delta
    offsets += delta.sum(axis=0)
    return -float(share @ log_chance[rows, label])


def loss_and_gradient(rows: DataFrame, sizes: list[int], weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss over the blocks of ``rows`` and its gradient, added up piece by piece on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 2)
        network, gradient = _by_layer(weights, sizes), _by_layer(sums, sizes)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                sums[-2] += add_gradient(batch.slice(start, _ROWS_AT_ONCE), network, gradient)
            sums[-1] += batch["share"].to_numpy().sum()
        pieces = [sums[at:at + _PIECE].tobytes() for at in range(0, len(sums), _PIECE)]
        yield pa.RecordBatch.from_pydict({"piece": pa.array(range(len(pieces)), pa.int32()), "sums": pieces})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(sums.as_buffer()) for sums in table["sums"])
        return pa.table({"piece": table["piece"][:1], "sums": [total.tobytes()]})

    schema = "piece int, sums binary"
    pieces = rows.mapInArrow(run, schema).groupBy("piece").applyInArrow(add, schema).collect()
    sums = np.concatenate([np.frombuffer(p.sums) for p in sorted(pieces, key=lambda p: p.piece)])
    return sums[-2] / sums[-1], sums[:-2] / sums[-1]


def minimize(objective: Objective, x: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """L-BFGS from ``x``: at most ``max_iter`` steps, fewer if value or gradient no longer change by ``tol``."""
    value, slope = objective(x)
    values, steps, failed = [value], deque(maxlen=_MEMORY), False
    while len(values) <= max_iter and np.linalg.norm(slope) > max(tol * abs(value), 1e-8):
        direction = _direction(slope, steps)
        first = 1.0 if len(values) > 1 else 1 / np.linalg.norm(direction)
        found = _line_search(objective, x, value, slope, direction, first)
        if found is None:
            if failed:
                break
            failed = True
            steps.clear()
            continue
        failed = False
        new_x, value, new_slope = found
        steps.append((new_x - x, new_slope - slope))
        x, slope = new_x, new_slope
        values.append(value)
        if max(values) - value <= tol * values[0]:
            break
    return x


def _direction(slope: np.ndarray, steps: deque) -> np.ndarray:
    """Where to go: the gradient corrected by the curvature that the last steps met."""
    direction, parts = slope.copy(), []
    for step, change in reversed(steps):
        parts.append((step @ direction) / (step @ change))
        direction -= parts[-1] * change
    if steps:
        step, change = steps[-1]
        direction *= (step @ change) / (change @ change)
    for step, change in steps:
        direction += (parts.pop() - (change @ direction) / (step @ change)) * step
    return -direction


def _line_search(objective: Objective, x: np.ndarray, value: float, slope: np.ndarray, direction: np.ndarray,
                 t: float) -> tuple[np.ndarray, float, np.ndarray] | None:
    """The point, value and gradient of a step that meets the strong Wolfe conditions; None if none is found."""
    start = slope @ direction
    if not start < 0:
        return None

    def at(t: float) -> tuple:
        point = x + t * direction
        f, g = objective(point)
        return t, f, g @ direction, (point, f, g)

    def between(a: tuple, b: tuple) -> float:
        """The lowest place of the cubic through both ends, not too near to either."""
        (t0, f0, d0, _), (t1, f1, d1, _) = sorted((a, b), key=lambda end: end[0])
        p = d0 + d1 - 3 * (f0 - f1) / (t0 - t1)
        q = np.sqrt(max(0.0, p * p - d0 * d1))
        t = t1 - (t1 - t0) * (d1 + q - p) / (d1 - d0 + 2 * q)
        return min(max(t, t0 + 0.1 * (t1 - t0)), t0 + 0.9 * (t1 - t0))

    low, high = (0.0, value, start, None), None
    for i in range(_TRIES):
        new = at(t)
        if not np.isfinite(new[1]):
            t /= 2
            continue
        if new[1] > value + 1e-4 * t * start or (i and new[1] >= low[1]):
            high = new
            break
        if abs(new[2]) <= 0.9 * abs(start):
            return new[3]
        if new[2] >= 0:
            low, high = new, low
            break
        low, t = new, t * 1.5
    for _ in range(_TRIES if high else 0):
        new = at(between(low, high))
        if new[1] > value + 1e-4 * new[0] * start or new[1] >= low[1]:
            high = new
            continue
        if abs(new[2]) <= 0.9 * abs(start):
            return new[3]
        if new[2] * (high[0] - low[0]) >= 0:
            high = low
        low = new
    return None
