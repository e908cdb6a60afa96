"""Toxic texts, found by multiple-instance learning from the labels of whole documents.

A label says that a text is toxic, not where.  So a text is taken as a bag of sentences:
each has a score from its words, and the text is toxic unless every sentence is clean
(noisy-or).  Trained on the labels of texts, the sentence scores learn by themselves which
sentences give offence, and can point them out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.arrow_text import text_struct

# Labelled texts that a model is fitted on, at most; of more, those whose ids have the smallest hashes.
MAX_TRAINING_TEXTS = 20_000
# A word is used if chance would hardly (once in 10 million words) tie it so closely to toxic
# texts, and if it is so many times as common there as in others.
MIN_EVIDENCE = 28.4
MIN_LIFT = 3
MAX_FEATURES = 2000
STEM_LETTERS = 5
OFFENSIVE = 0.5

_SENTENCE = re.compile(r"[^.!?\n]*[^.!?\s][^.!?\n]*[.!?]*")
_WORD = re.compile(r"[^\W\d_]{3,}")


def word_features(word: str) -> tuple[str, ...]:
    """A lower-case word and its stem, for languages that inflect."""
    return (word, word[:STEM_LETTERS] + "-") if len(word) > STEM_LETTERS else (word,)


def text_features(text: str) -> list[str]:
    """The different features of a text."""
    return list({f for word in set(_WORD.findall(text.lower())) for f in word_features(word)})


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word features in a sentence's score, and the score of other sentences (log-odds)."""

    weights: dict[str, float]
    bias: float


class _Reader:
    """Finds a model's features in sentences; words seen before are looked up."""

    def __init__(self, features):
        self._features, self._seen = features, {}

    def found(self, sentence: str) -> set[str]:
        if len(self._seen) > 1_000_000:
            self._seen.clear()
        out = set()
        for word in _WORD.findall(sentence):
            known = self._seen.get(word)
            if known is None:
                known = self._seen[word] = tuple(f for f in word_features(word) if f in self._features)
            out.update(known)
        return out

    def sentences(self, text: str) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and features of every sentence."""
        lower = text.lower()
        same = len(lower) == len(text)  # a few capitals become two characters
        for match in _SENTENCE.finditer(lower if same else text):
            yield match.start(), match.end(), self.found(match[0] if same else match[0].lower())


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))


def fit_noisy_or(bags: list[list[list[int]]], plain: list[int], labels: list[int], features: int,
                 steps: int = 600, rate: float = 0.05, spread: float = 3.0) -> tuple[np.ndarray, float]:
    """Weights and bias that make the labels most likely, by gradient ascent (Adam).

    A text has a bag of sentences, each a list of feature numbers, and ``plain`` sentences
    without any.  Weights have a normal prior of width ``spread``, the bias one around -5.
    """
    y, plain = np.array(labels, float), np.array(plain, float)
    owner = np.array([i for i, bag in enumerate(bags) for _ in bag], np.int64)
    sentences = [s for bag in bags for s in bag]
    inside = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences]).astype(np.int64)
    feature = np.array([f for s in sentences for f in s], np.int64)
    theta = np.append(np.zeros(features), -5.0)
    prior = theta.copy()
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, bias = theta[:-1], theta[-1]
        z = bias + np.bincount(inside, weights[feature], len(sentences))
        clean = -np.bincount(owner, _softplus(z), len(y)) - plain * _softplus(bias)
        # Slope of a text's log-likelihood by the log-probability that all its sentences are clean.
        slope = np.where(y > 0, -1 / np.maximum(np.expm1(-clean), 1e-9), 1.0)
        by_z = -slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, by_z[inside], features),
                             by_z.sum() - (slope * plain).sum() / (1 + np.exp(-bias))) - (theta - prior) / spread**2
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _telling_features(texts: DataFrame) -> list[str]:
    """Features much more common in toxic texts than in others, most telling first.

    The measure is the log-likelihood ratio of a feature's counts in both kinds of texts.
    """
    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return []
    found = F.explode(text_struct(F.col("text"), "f array<string>", lambda: lambda t: (text_features(t.decode()),))["f"])
    counts = (texts.select("toxic", found.alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    have, n = F.col("a") + F.col("b"), toxic + clean

    def cell(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (cell(F.col("a"), have * toxic / n) + cell(F.col("b"), have * clean / n)
                    + cell(toxic - F.col("a"), (n - have) * toxic / n) + cell(clean - F.col("b"), (n - have) * clean / n))
    telling = (counts.where(F.col("a") * clean >= MIN_LIFT * F.col("b") * toxic).withColumn("evidence", evidence)
               .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES))
    return [r.feature for r in telling.collect()]


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Fit a model on the ``docs`` that have a label of 0 or 1 in ``labels``, at most ``max_texts`` of them.

    Only their text and label are used.  Null texts count as empty, other labels and null
    ids as missing.  Without texts of both kinds no sentence is offensive.
    """
    # No more rows than max_texts, so they are small enough to send to every task.
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_texts))
    texts = (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("toxic", "text").persist())
    try:
        features = _telling_features(texts)
        number = {f: i for i, f in enumerate(features)}

        def start():
            reader = _Reader(number)

            def bag(text: bytes) -> tuple:
                found = [sorted(number[f] for f in own) for _, _, own in reader.sentences(text.decode())]
                return [own for own in found if own], sum(not own for own in found)
            return bag

        rows = texts.select("toxic", text_struct(F.col("text"), "bag array<array<int>>, plain int", start).alias("t")).collect()
    finally:
        texts.unpersist()
    if not features:
        return ToxicityModel({}, -20.0)
    weights, bias = fit_noisy_or([r.t.bag for r in rows], [r.t.plain for r in rows], [r.toxic for r in rows], len(features))
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def toxicity(text: Column, model: ToxicityModel, offensive: float = OFFENSIVE) -> Column:
    """A struct of ``score`` (0 to 1) and ``offending``, the sentences that give offence.

    The score is the chance that at least one sentence is toxic; texts without sentences,
    null ones included, score 0.  ``offending`` has ``start``, ``end`` (in characters) and
    ``score`` of every sentence that reaches ``offensive`` by itself; if none does though the text
    as a whole does, it has the worst one.
    """
    def start():
        reader = _Reader(model.weights)
        clean = float(_softplus(np.array(model.bias)))

        def judge(data: bytes) -> tuple:
            total, suspects = 0.0, []
            for begin, end, found in reader.sentences(data.decode()):
                if found:
                    z = model.bias + sum(sorted(map(model.weights.__getitem__, found)))
                    total += float(_softplus(np.array(z)))
                    suspects.append({"start": begin, "end": end, "score": float(1 / (1 + np.exp(-z)))})
                else:
                    total += clean
            score = -float(np.expm1(-total))
            worst = max((s["score"] for s in suspects), default=0.0)
            limit = offensive if worst >= offensive else worst if score >= offensive else 2.0
            return score, [s for s in suspects if s["score"] >= limit]
        return judge

    return text_struct(text, "score double, offending array<struct<start:int,end:int,score:double>>", start)
