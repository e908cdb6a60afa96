"""Choosing and renewing the logistic model, and judging its training rows by models that never saw them.

Folds are made of the hash buckets that also split training from test rows, so copies of a
text share a fold.  Vocabulary and classifier are fitted anew for every fold.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import cleaning, split
from sentiflow.plans import training
from sentiflow.plans.model_store import publish_model
from sentiflow.plans.training_jobs import parsed_csv_rows, saved_logistic_model, training_rows
from sentiflow.session import fresh_path, input_key, work_path

REG_PARAMS = (0.0001, 0.001, 0.01)
TUNING_FOLDS = 3
REVIEW_FOLDS = 5


def _tokenized(rows: DataFrame) -> tuple[DataFrame, str]:
    stages, terms_col = training.feature_stages(training.TOKENS)
    return PipelineModel(stages=stages).transform(rows), terms_col


def _fold_sides(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Rows outside and inside a fold; either being empty is an error."""
    rest, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
    if rest.isEmpty() or own.isEmpty():
        raise ValueError(f"fold {fold} or its training side is empty")
    return rest, own


def cross_validate(rows: DataFrame, folds: int, reg_params: tuple[float, ...],
                   preset: training.Preset = training.LOGISTIC) -> dict[float, float]:
    """Mean accuracy of every regularization over the folds of ``rows`` (label, text, fold)."""
    prepared, terms_col = _tokenized(rows)
    prepared = prepared.select("label", "fold", terms_col).persist(StorageLevel.MEMORY_AND_DISK)

    def accuracies(fold: int) -> list[float]:
        train, held_out = _fold_sides(prepared, fold)
        vectorizer = training.fit_vectorizer(train, terms_col, preset)
        vectors = vectorizer.transform(held_out).select("label", training.FEATURES)
        models = [training.fit_classifier(training.logistic_regression(0, r), vectorizer, train) for r in reg_params]
        return [training.accuracy_of(model.transform(vectors))[1] for model in models]

    try:
        by_fold = training.at_once(rows.sparkSession, [partial(accuracies, fold) for fold in range(folds)])
    finally:
        prepared.unpersist()
    return {r: sum(of_param) / folds for r, of_param in zip(reg_params, zip(*by_fold))}


def logistic_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reg_param, cv_accuracy, chosen, n_train, n_test, test_accuracy: one row for each candidate.

    Cross-validation on the training side chooses the regularization (ties: the larger
    one).  The winner is fitted on the whole training side, measured on the test side and
    saved in a folder of its own.
    """
    rows = split.with_hash_split(training_rows(spark, tables_dir), "text", training.LOGISTIC.train_below)
    train = rows.where(F.col("side") == split.TRAIN)
    scores = cross_validate(train.withColumn("fold", F.col("bucket") % TUNING_FOLDS), TUNING_FOLDS, REG_PARAMS)
    best = max(scores, key=lambda r: (scores[r], r))
    result = training.fit_and_evaluate(rows, replace(
        training.LOGISTIC, make_classifier=partial(training.logistic_regression, reg_param=best)))
    try:
        training.save_model(result.model, work_path(spark, "models", input_key(tables_dir), "logistic_tuned"))
    finally:
        result.release()
    return spark.createDataFrame(
        [(r, score, r == best, result.n_train, result.n_test, result.accuracy if r == best else None)
         for r, score in scores.items()],
        "reg_param DOUBLE, cv_accuracy DOUBLE, chosen BOOLEAN, n_train BIGINT, n_test BIGINT, test_accuracy DOUBLE")


def review_labels(rows: DataFrame, folds: int = REVIEW_FOLDS) -> DataFrame:
    """Every row of ``rows`` (item_id, label, text, fold) as a model that never saw its text judges it.

    Adds ``label_probability``, the chance that the model gives to the row's own label, and
    ``suspect``, whether it would have chosen the other one.
    """
    prepared, terms_col = _tokenized(rows)
    tokens = prepared.select("label", "fold", terms_col).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(fold: int) -> PipelineModel:
        train, _ = _fold_sides(tokens, fold)
        vectorizer = training.fit_vectorizer(train, terms_col, training.LOGISTIC)
        return PipelineModel(stages=[vectorizer, training.fit_classifier(training.logistic_regression(0), vectorizer, train)])

    try:
        models = training.at_once(rows.sparkSession, [partial(fit, fold) for fold in range(folds)])
    finally:
        tokens.unpersist()
    judged = None
    for fold, model in enumerate(models):
        scored = model.transform(prepared.where(F.col("fold") == fold))
        part = scored.select("item_id", "label", "text", "fold",
                             F.get(vector_to_array("probability"), F.col("label").cast("int")).alias("label_probability"),
                             (F.col(training.PREDICTION) != F.col("label")).alias("suspect"))
        judged = part if judged is None else judged.unionByName(part)
    return judged


def label_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text, fold, label_probability, suspect of every training and test row.

    The suspect rows, probably mislabelled, also go to a new review table for people to check.
    """
    rows = split.with_hash_split(training_rows(spark, tables_dir), "text", training.LOGISTIC.train_below)
    folder = fresh_path(spark, "review", input_key(tables_dir))
    (review_labels(rows.select("item_id", "label", "text", (F.col("bucket") % REVIEW_FOLDS).alias("fold")))
     .write.parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    judged.where("suspect").write.parquet(f"{folder}/suspects")
    return judged


def refreshed_model_store(spark: SparkSession, tables_dir: str) -> str:
    """Where ``model_refresh_job`` publishes the better model (see ``model_store``)."""
    return work_path(spark, "models", input_key(tables_dir), "refreshed")


def model_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_old, n_new, n_train, n_test, old_accuracy, new_accuracy, replaced.

    A new model is fitted on the typed rows and those of the CSV files together, and
    measured against the saved one on the same test rows.  The better one is published; at
    equal accuracy the old one stays.  The saved model itself is never changed.
    """
    old_model = saved_logistic_model(spark, tables_dir)
    old = training_rows(spark, tables_dir).select("label", "text", F.lit(False).alias("new"))
    new = cleaning.trainable_rows(parsed_csv_rows(spark, tables_dir)).select("label", "text", F.lit(True).alias("new"))
    rows = split.with_hash_split(old.unionByName(new), "text", training.LOGISTIC.train_below)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_new = rows.where("new").count()
        result = training.fit_and_evaluate(rows, training.LOGISTIC)
        result.release()
        if not result.n_test:
            raise ValueError("the test side is empty")
        test = rows.where(F.col("side") == split.TEST)
        _, old_accuracy = training.accuracy_of(training.predict_text(old_model, test, "text", ["label"]))
    finally:
        rows.unpersist()
    replaced = result.accuracy > old_accuracy
    publish_model(spark, result.model if replaced else old_model, refreshed_model_store(spark, tables_dir))
    n_rows = result.n_train + result.n_test
    return spark.createDataFrame(
        [(n_rows - n_new, n_new, result.n_train, result.n_test, old_accuracy, result.accuracy, replaced)],
        "n_old BIGINT, n_new BIGINT, n_train BIGINT, n_test BIGINT, old_accuracy DOUBLE, new_accuracy DOUBLE, replaced BOOLEAN")
