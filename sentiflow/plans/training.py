"""Classifier presets, fitting, evaluation, saving, loading and scoring.

A fitted model is one MLlib ``PipelineModel``: a trim stage, the feature stages
(tokenizer and optional stop-word, bigram or normalizing stages), the term
vectorizer with its vocabulary, and the classifier.  Saved together, it scores
raw text with no other input, on a table or on a stream.

The vocabulary is built with DataFrame aggregations (``operators.vocabulary``)
rather than ``CountVectorizer.fit`` so that ties are broken by term and the
result never depends on partitioning; it is then frozen into a
``CountVectorizerModel``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Callable

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizerModel, HashingTF, NGram, SQLTransformer,
                                StopWordsRemover, Tokenizer)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.split import TEST, TRAIN, with_hash_split
from sentiflow.operators.vocabulary import DEFAULT_VOCAB_SIZE, build_vocabulary
from sentiflow.plans.screened_logistic import fit_screened, vectorizer_of
from sentiflow.plans.sparse_perceptron import SparsePerceptronClassifier
from sentiflow.plans.sparse_tree import SparseTreeClassifier

PREDICTION = "prediction"
FEATURES = "features"

# Fits that run at the same time: one fit alone waits much for its many short steps.
PARALLEL_FITS = 4

# Feature kinds a preset can be trained on.
TOKENS = "tokens"
NORMALIZED = "normalized"
BIGRAMS = "bigrams"
HASHED = "hashed"
LEMMAS = "lemmas"


def at_once(spark: SparkSession, tasks: list[Callable[[], object]]) -> list:
    """Results of all ``tasks``, which run Spark jobs side by side."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(t)) for t in tasks]]


def logistic_regression(n_terms: int, reg_param: float = 0.001) -> Estimator:
    """Elastic-net logistic regression, the application's main classifier."""
    return LogisticRegression(regParam=reg_param, elasticNetParam=0.8, maxIter=10000, tol=1e-6,
                              fitIntercept=True, standardization=True, threshold=0.5)


def decision_tree(n_terms: int) -> Estimator:
    """A single gini decision tree of depth at most 5."""
    return SparseTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, minInfoGain=0.0,
                                minInstancesPerNode=1, seed=42)


def perceptron(n_terms: int) -> Estimator:
    """A feed-forward network with two hidden layers; the input layer fits the vocabulary."""
    return SparsePerceptronClassifier(layers=[n_terms, 200, 40, 2], blockSize=16,
                                      maxIter=10, tol=1e-6, seed=42)


@dataclass(frozen=True)
class Preset:
    """Split, vocabulary and classifier settings of one trainer."""

    name: str
    train_below: int  # hash buckets below this train, the rest test
    min_df: int
    vocab_size: int | None  # None: every term with min_df rows
    make_classifier: Callable[[int], Estimator]


LOGISTIC = Preset("logistic", 80, 10, DEFAULT_VOCAB_SIZE, logistic_regression)
TREE = Preset("tree", 80, 30, DEFAULT_VOCAB_SIZE, decision_tree)
PERCEPTRON = Preset("perceptron", 70, 1, 3000, perceptron)
# With every term in enough rows.  MLlib ships the vocabulary and one weight for each term to all
# tasks: about 100 bytes a term in the driver and in each executor.
LOGISTIC_ALL_TERMS = replace(LOGISTIC, vocab_size=None)
TREE_ALL_TERMS = replace(TREE, vocab_size=None)
PRESETS = {p.name: p for p in (LOGISTIC, TREE, PERCEPTRON)}


def feature_stages(kind: str) -> tuple[list[Transformer], str]:
    """The stages turning a raw ``text`` column into terms, and the terms column.

    Every kind starts by stripping outer spaces, so a saved model treats raw
    stream lines exactly as the trimmed training text.
    """
    trim = SQLTransformer(statement="SELECT *, btrim(text, ' ') AS clean_text FROM __THIS__")
    if kind == TOKENS:
        return [trim, Tokenizer(inputCol="clean_text", outputCol="words")], "words"
    if kind == HASHED:
        return [trim, Tokenizer(inputCol="clean_text", outputCol="words")], "words"
    if kind == NORMALIZED:
        norm = SQLTransformer(statement="SELECT *, regexp_replace(lower(clean_text), "
                                        "'[^a-z0-9 ]', '') AS norm_text FROM __THIS__")
        return [trim, norm, Tokenizer(inputCol="norm_text", outputCol="words")], "words"
    if kind == BIGRAMS:
        return [trim, Tokenizer(inputCol="clean_text", outputCol="words"),
                StopWordsRemover(inputCol="words", outputCol="filtered"),
                NGram(n=2, inputCol="filtered", outputCol="ngrams")], "ngrams"
    if kind == LEMMAS:
        # Lemmas need the lexicon, a table; callers add a ``lemmas`` column first.
        return [], "lemmas"
    raise ValueError(f"unknown feature kind: {kind}")


@dataclass
class FitResult:
    model: PipelineModel
    n_train: int
    n_test: int
    n_terms: int | None
    accuracy: float
    test_scored: DataFrame  # the held-out rows with their prediction (cached)

    def release(self) -> None:
        self.test_scored.unpersist()


def fit_vectorizer(train: DataFrame, terms_col: str, preset: Preset) -> CountVectorizerModel:
    """Counts of the terms that ``train`` has often enough; an empty vocabulary is an error."""
    vocabulary = build_vocabulary(train, terms_col, preset.min_df, preset.vocab_size)
    if vocabulary.isEmpty():
        raise ValueError(f"empty vocabulary: no term in at least {preset.min_df} training rows")
    return vectorizer_of(vocabulary.orderBy("term_index").select("term")).setInputCol(terms_col).setOutputCol(FEATURES)


def fit_classifier(classifier: Estimator, vectorizer: Transformer, train: DataFrame) -> Transformer:
    classifier = classifier.setLabelCol("label").setFeaturesCol(FEATURES).setPredictionCol(PREDICTION)
    if isinstance(classifier, LogisticRegression) and isinstance(vectorizer, CountVectorizerModel):
        return fit_screened(classifier, vectorizer, train)
    return classifier.fit(vectorizer.transform(train).select("label", FEATURES))


def fit_and_evaluate(rows: DataFrame, preset: Preset, kind: str = TOKENS) -> FitResult:
    """Split ``rows`` (label, text, ...) by the hash of the text, fit on the training side only,
    and measure accuracy on the test side.

    ``rows`` that already have a ``side`` column keep it and need no text.

    Raises ``ValueError`` on an empty training side or an empty vocabulary.
    """
    stages, terms_col = feature_stages(kind)
    prep = PipelineModel(stages=stages)
    if "side" not in rows.columns:
        rows = with_hash_split(rows, "text", preset.train_below)
    # Cached for the passes of the fit: only what they read, not the texts and tokens on the way.
    prepared = prep.transform(rows).select("label", "side", terms_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = prepared.where(F.col("side") == TRAIN)
        test = prepared.where(F.col("side") == TEST)
        n_train = train.count()
        if n_train == 0:
            raise ValueError("the training side is empty")
        if kind == HASHED:
            vectorizer: Transformer = HashingTF(inputCol=terms_col, outputCol=FEATURES,
                                                numFeatures=1 << 18)
            n_terms = None
        else:
            vectorizer = fit_vectorizer(train, terms_col, preset)
            n_terms = len(vectorizer.vocabulary)
        fitted = fit_classifier(preset.make_classifier(n_terms or 0), vectorizer, train)
        head = PipelineModel(stages=[vectorizer, fitted])
        scored = (head.transform(test).drop(FEATURES, "rawPrediction", "probability")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        n_test, accuracy = accuracy_of(scored)
        model = PipelineModel(stages=[*stages, vectorizer, fitted])
        return FitResult(model, n_train, n_test, n_terms, accuracy, scored)
    finally:
        prepared.unpersist()


def accuracy_of(scored: DataFrame) -> tuple[int, float]:
    """(rows, share of rows whose prediction equals the label) in one pass."""
    hit = (F.col("label") == F.col(PREDICTION)).cast("double")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("acc")).first()
    return int(row["n"]), (float(row["acc"]) if row["acc"] is not None else float("nan"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole pipeline (trim, tokenizer, vocabulary, classifier), replacing ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_text(model: PipelineModel, df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """keep..., prediction: score the raw ``text_col`` of ``df`` with a saved pipeline."""
    scored = model.transform(df.withColumn("text", F.col(text_col)))
    return scored.select(*keep, F.col(PREDICTION).alias("prediction"))
