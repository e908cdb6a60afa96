"""MLlib's elastic-net logistic regression, fitted on those terms only that can get a weight.

The penalty leaves most terms of a large vocabulary with the weight zero, yet MLlib sends the slope
of every term to the driver in each of its many steps.  Here it gets the terms that promise a weight.
Then the slopes of all terms are checked on the executors: one that is steeper than the penalty is
added and the fit repeated, so the model is that of the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.plans.sparse_perceptron import vector_entries

# Shares of the penalty that a slope must pass: to be in the first fit, and to be added after a fit,
# which is only as exact as its tolerance.
_FIRST, _ADDED = 0.8, 1.02
# Share of the terms from which on all of them are fitted at once: few texts let most terms promise a weight.
_MANY = 0.25


def vectorizer_of(terms: DataFrame) -> CountVectorizerModel:
    """Counts of the ``terms`` (one column), in their order."""
    # The terms stay in the JVM: Python would hand them over one by one.
    jvm = terms.sparkSession._jvm.org.apache.spark
    return CountVectorizerModel(jvm.ml.feature.CountVectorizerModel(getattr(terms._jdf, "as")(jvm.sql.Encoders.STRING()).collect()))


def steep_terms(rows: DataFrame, features: str, residual: Column, n_rows: int, least: float) -> set[int]:
    """Terms whose weight would lower the loss by more than ``least`` for each standard deviation of their counts."""
    terms, counts = vector_entries(features)
    entries = (rows.select(residual.alias("residual"), F.explode(F.arrays_zip(terms.alias("term"), counts.alias("n"))).alias("e"))
               .select("residual", "e.term", "e.n"))
    sums = entries.groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                                       F.sum(F.col("residual") * F.col("n")).alias("slope"))
    variance = (F.col("squares") - F.col("n") * F.col("n") / n_rows) / max(1, n_rows - 1)
    steep = (variance > 0) & (F.abs("slope") / n_rows > least * F.sqrt(variance))
    return set(sums.where(steep).select("term").toPandas()["term"].tolist())


def fit_screened(classifier: LogisticRegression, vectorizer: CountVectorizerModel, train: DataFrame) -> LogisticRegressionModel:
    """``classifier`` fitted to ``train`` (a label and the terms that ``vectorizer`` counts)."""
    spark, label, features = train.sparkSession, F.col(classifier.getLabelCol()), classifier.getFeaturesCol()
    rows, vocabulary = vectorizer.transform(train), vectorizer.vocabulary
    penalty = classifier.getRegParam() * classifier.getElasticNetParam()
    n_rows, mean = train.agg(F.count("*"), F.avg(label)).first()
    chosen = {0} | steep_terms(rows, features, mean - label, n_rows, _FIRST * penalty)
    while len(chosen) <= _MANY * len(vocabulary):
        places = sorted(chosen)
        few = vectorizer_of(spark.createDataFrame([(vocabulary[i],) for i in places], "term string"))
        few = few.setInputCol(vectorizer.getInputCol()).setOutputCol(features)
        fitted = classifier.fit(few.transform(train).select(classifier.getLabelCol(), features))
        weights = np.zeros(len(vocabulary))
        weights[places] = fitted.coefficients.toArray()
        model = classifier._copyValues(LogisticRegressionModel(spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
            classifier.uid, _py2java(spark.sparkContext, Vectors.dense(weights)), fitted.intercept)))
        chance = vector_to_array(model.getProbabilityCol())[1]
        missed = steep_terms(model.transform(rows), features, chance - label, n_rows, _ADDED * penalty) - chosen
        if not missed:
            return model
        chosen |= missed
    return classifier.fit(rows.select(classifier.getLabelCol(), features))
