"""Batch jobs on the labelled training data: loading, cleaning, splits, vocabularies,
training, evaluation and scoring with the saved model.

Every job takes a session and the folder holding the input tables, and returns
a DataFrame.  Models, quarantine tables and other outputs go below the
session's checkpoint folder (``spark.checkpoint.dir``), keyed by the input
folder, so that jobs on different inputs never share them.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import duckdb_text as duck
from sentiflow.functions.text import tokenize
from sentiflow.operators import cleaning, split, vocabulary
from sentiflow.operators.lemmas import lemma_lookup, lemmatize_column
from sentiflow.plans import training
from sentiflow.sources import csv_lines, tables
from sentiflow.session import ensure_parallelism, fresh_path, input_key, path_exists, work_path

METRICS_SCHEMA = "n_train BIGINT, n_test BIGINT, n_terms BIGINT, accuracy DOUBLE"
JOB_METRICS_SCHEMA = ("n_read BIGINT, n_rejected BIGINT, n_train BIGINT, n_test BIGINT, "
                      "n_terms BIGINT, accuracy DOUBLE")


# ---------------------------------------------------------------- paths

def logistic_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where ``train_logistic`` keeps its model for the tables in ``tables_dir``."""
    return work_path(spark, "models", input_key(tables_dir), "logistic")


def saved_logistic_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Load the model saved by ``train_logistic``, training it first if there is none.

    A model that is there but cannot be read raises an error and is left as it is.
    """
    path = logistic_model_path(spark, tables_dir)
    if not path_exists(spark, path):
        train_logistic(spark, tables_dir)
    return training.load_model(path)


# ---------------------------------------------------------------- rows

def clean_labelled_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text: typed rows with a usable label and text, text trimmed."""
    return cleaning.clean_labelled_tweets(ensure_parallelism(tables.labelled_tweets(spark, tables_dir)))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose label is a class of the binary classifiers (0.0 or 1.0)."""
    return clean_labelled_tweets(spark, tables_dir).where(cleaning.binary_label("label"))


def labelled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text: clean rows of the labelled tweets and the labelled replies together."""
    replies = cleaning.clean_labelled_tweets(ensure_parallelism(tables.labelled_replies(spark, tables_dir)))
    return clean_labelled_tweets(spark, tables_dir).unionByName(replies)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text, bucket, side: the reproducible 80/20 split by text."""
    return split.with_hash_split(clean_labelled_tweets(spark, tables_dir), "text",
                                 training.LOGISTIC.train_below)


def train_test_split_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text, bucket, side: the 70/30 split of the perceptron preset."""
    return split.with_hash_split(clean_labelled_tweets(spark, tables_dir), "text",
                                 training.PERCEPTRON.train_below)


def unseeded_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text, side: each row trains with probability 0.8, unseeded."""
    return split.with_random_split(clean_labelled_tweets(spark, tables_dir), 0.8)


# ---------------------------------------------------------------- vocabularies

def _tokenized_side(spark: SparkSession, tables_dir: str, preset: training.Preset) -> DataFrame:
    rows = split.with_hash_split(clean_labelled_tweets(spark, tables_dir), "text",
                                 preset.train_below)
    return rows.where(F.col("side") == split.TRAIN).select(tokenize("text").alias("words"))


def _preset_vocabulary(spark: SparkSession, tables_dir: str, preset: training.Preset) -> DataFrame:
    docs = _tokenized_side(spark, tables_dir, preset)
    return vocabulary.build_vocabulary(docs, "words", preset.min_df, preset.vocab_size)


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, term_index, doc_freq, total_count: the logistic preset's vocabulary."""
    return _preset_vocabulary(spark, tables_dir, training.LOGISTIC)


def build_vocabulary_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, term_index, doc_freq, total_count: the decision-tree preset's vocabulary."""
    return _preset_vocabulary(spark, tables_dir, training.TREE)


def build_vocabulary_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, term_index, doc_freq, total_count: the perceptron preset's 3,000 terms."""
    return _preset_vocabulary(spark, tables_dir, training.PERCEPTRON)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, doc_freq, total_count over all clean rows, both sides."""
    docs = clean_labelled_tweets(spark, tables_dir).select(tokenize("text").alias("words"))
    return vocabulary.term_statistics(docs, "words")


# ---------------------------------------------------------------- CSV loading

def _parsed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.parse_labelled_csv_lines(tables.tweet_csv_lines(spark, tables_dir))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Every CSV data line with its fields: file_name, line_no, line, id, label, original_text."""
    data = lines.where((F.col("line_no") != 1) & ~csv_lines.is_blank(F.col("line")))
    fields = F.from_csv(F.col("line"), csv_lines.LABELLED_CSV_SCHEMA, csv_lines.CSV_OPTIONS)
    return (data.select("file_name", "line_no", "line", fields.alias("f"))
            .select("file_name", "line_no", "line", "f.id", "f.label", "f.original_text"))


def parsed_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of the training CSV files with their fields."""
    return _with_fields(ensure_parallelism(tables.tweet_csv_lines(spark, tables_dir)))


def labeled_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, line_no, id, label, original_text of every CSV data line."""
    return _parsed_csv(spark, tables_dir)


def load_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, line_no, label, text: parsed rows, trimmed, without incomplete rows."""
    return cleaning.load_training_rows(_parsed_csv(spark, tables_dir))


def training_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name, line_no, reason, line: the CSV data lines training must not use.

    They are written to a new quarantine table, and the result reads that table.
    """
    parsed = parsed_csv_rows(spark, tables_dir)
    quarantine = fresh_path(spark, "quarantine", input_key(tables_dir), "rejects")
    cleaning.training_rejects(parsed).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def run_csv_training(spark: SparkSession, lines: DataFrame, preset: training.Preset,
                     quarantine_path: str, model_path: str | None = None) -> DataFrame:
    """Train a preset end to end on a table of CSV lines (file_name, line_no, line).

    Parses every data line, writes rejected lines with their reason to
    ``quarantine_path``, trains on the rest and, if ``model_path`` is given,
    saves the model there, replacing what is there.  Returns one row of
    n_read, n_rejected, n_train, n_test, n_terms, accuracy.
    """
    parsed = _with_fields(lines).withColumn("reason", cleaning.reject_reason())
    cleaning.training_rejects(parsed).write.parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    n_rejected = quarantined.count()
    n_read = parsed.count()
    rows = cleaning.load_training_rows(parsed.where(F.col("reason").isNull()))
    result = training.fit_and_evaluate(rows, preset)
    try:
        if model_path:
            training.save_model(result.model, model_path)
        return spark.createDataFrame(
            [(n_read, n_rejected, result.n_train, result.n_test, result.n_terms, result.accuracy)],
            JOB_METRICS_SCHEMA)
    finally:
        result.release()


def _csv_job(spark: SparkSession, tables_dir: str, preset: training.Preset,
             save: bool) -> DataFrame:
    key = input_key(tables_dir)
    quarantine = fresh_path(spark, "quarantine", key, f"{preset.name}_rejects")
    model_path = work_path(spark, "models", key, f"{preset.name}_csv") if save else None
    return run_csv_training(spark, ensure_parallelism(tables.tweet_csv_lines(spark, tables_dir)), preset,
                            quarantine, model_path)


def logistic_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train mode: CSV in, rejects quarantined, logistic model fitted, evaluated and saved."""
    return _csv_job(spark, tables_dir, training.LOGISTIC_ALL_TERMS, save=True)


def tree_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision-tree trainer end to end on the CSV files (model not saved)."""
    return _csv_job(spark, tables_dir, training.TREE_ALL_TERMS, save=False)


def mlp_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perceptron trainer end to end on the CSV files (model not saved)."""
    return _csv_job(spark, tables_dir, training.PERCEPTRON, save=False)


# ---------------------------------------------------------------- training

def _metrics_row(spark: SparkSession, result: training.FitResult, with_terms: bool = True) -> DataFrame:
    if with_terms:
        return spark.createDataFrame(
            [(result.n_train, result.n_test, result.n_terms, result.accuracy)], METRICS_SCHEMA)
    return spark.createDataFrame([(result.n_train, result.n_test, result.accuracy)],
                                 "n_train BIGINT, n_test BIGINT, accuracy DOUBLE")


def _fit(spark: SparkSession, tables_dir: str, preset: training.Preset,
         kind: str = training.TOKENS, rows: DataFrame | None = None) -> training.FitResult:
    return training.fit_and_evaluate(rows if rows is not None else training_rows(spark, tables_dir),
                                     preset, kind)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, evaluate and save the logistic model: n_train, n_test, n_terms, accuracy."""
    result = _fit(spark, tables_dir, training.LOGISTIC)
    try:
        training.save_model(result.model, logistic_model_path(spark, tables_dir))
        return _metrics_row(spark, result)
    finally:
        result.release()


def train_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and evaluate the decision-tree preset: n_train, n_test, n_terms, accuracy."""
    result = _fit(spark, tables_dir, training.TREE)
    result.release()
    return _metrics_row(spark, result)


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and evaluate the perceptron preset: n_train, n_test, n_terms, accuracy."""
    result = _fit(spark, tables_dir, training.PERCEPTRON)
    result.release()
    return _metrics_row(spark, result)


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, n_train, n_test, n_terms, accuracy for the three presets on the same rows."""
    rows = training_rows(spark, tables_dir)

    def measure(preset: training.Preset) -> tuple:
        result = training.fit_and_evaluate(rows, preset)
        result.release()
        return preset.name, result.n_train, result.n_test, result.n_terms, result.accuracy

    presets = (training.LOGISTIC, training.TREE, training.PERCEPTRON)
    out = training.at_once(spark, [partial(measure, preset) for preset in presets])
    return spark.createDataFrame(out, "model STRING, " + METRICS_SCHEMA)


def train_logistic_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic preset on term counts hashed into 262,144 buckets."""
    result = _fit(spark, tables_dir, training.LOGISTIC, training.HASHED)
    result.release()
    return _metrics_row(spark, result, with_terms=False)


def train_logistic_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic preset on stop-word-free bigrams of the labelled tweets and replies."""
    rows = labelled_texts(spark, tables_dir).where(cleaning.binary_label("label"))
    result = _fit(spark, tables_dir, training.LOGISTIC_ALL_TERMS, training.BIGRAMS, rows)
    result.release()
    return _metrics_row(spark, result)


def train_logistic_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic preset on text normalized to lower-case ASCII letters, digits and spaces."""
    result = _fit(spark, tables_dir, training.LOGISTIC_ALL_TERMS, training.NORMALIZED)
    result.release()
    return _metrics_row(spark, result)


def train_logistic_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic preset on lexicon lemmas instead of raw tokens."""
    rows = split.with_hash_split(training_rows(spark, tables_dir), "text", training.LOGISTIC.train_below)
    lookup = lemma_lookup(tables.lemma_lexicon(spark, tables_dir))
    # Token rows carry the label and the side, not the text they come from.
    lemmas = lemmatize_column(rows.withColumn("_row", F.monotonically_increasing_id()), "_row", "text",
                              lookup, "lemmas", carry=("label", "side"))
    result = _fit(spark, tables_dir, training.LOGISTIC_ALL_TERMS, training.LEMMAS, rows=lemmas.drop("_row"))
    result.release()
    return _metrics_row(spark, result)


# ---------------------------------------------------------------- saved model

def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_test, n_changed: save the fitted logistic model, load it, compare predictions."""
    result = _fit(spark, tables_dir, training.LOGISTIC)
    try:
        path = work_path(spark, "models", input_key(tables_dir), "logistic_round_trip")
        training.save_model(result.model, path)
        loaded = training.load_model(path)
        test = split.with_hash_split(training_rows(spark, tables_dir), "text",
                                     training.LOGISTIC.train_below).where(F.col("side") == split.TEST)
        fitted_pred = training.predict_text(result.model, test, "text", ["label", "text"])
        both = training.predict_text(loaded, fitted_pred.withColumnRenamed("prediction", "fitted"),
                                     "text", ["fitted"])
        changed = (F.col("fitted") != F.col("prediction")).cast("int")
        return both.agg(F.count(F.lit(1)).alias("n_test"),
                        F.coalesce(F.sum(changed), F.lit(0)).cast("bigint").alias("n_changed"))
    finally:
        result.release()


def _scored_test_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_logistic_model(spark, tables_dir)
    test = train_test_split(spark, tables_dir).where(F.col("side") == split.TEST)
    return training.predict_text(model, test, "text", ["item_id", "label", "text"])


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_test, accuracy of the saved logistic model on the hold-out rows."""
    hit = (F.col("label") == F.col("prediction")).cast("double")
    return _scored_test_side(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(hit).alias("accuracy"))


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """item_id, label, text, prediction for every hold-out row, for error analysis."""
    return _scored_test_side(spark, tables_dir)


def holdout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, prediction, n_rows, share: the saved logistic model's confusion counts on the
    hold-out rows.  Labels are skewed, so accuracy alone can hide a majority-class model."""
    scored = _scored_test_side(spark, tables_dir)
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n_rows"))
    total = scored.count()
    return counts.withColumn("share", F.col("n_rows") / F.lit(max(total, 1)))


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, prediction for every distinct line of the stream table, in one batch job."""
    model = saved_logistic_model(spark, tables_dir)
    lines = tables.tweet_lines(spark, tables_dir, "line_id", "line").dropDuplicates(["line_id"])
    return training.predict_text(model, lines, "line", ["line_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_LABELLED_TWEETS_SQL = duck.clean_labelled_tweets_sql()

_SPLIT_SQL = """
SELECT item_id, label, text, bucket, CASE WHEN bucket < {below} THEN 'train' ELSE 'test' END AS side
FROM (SELECT *, {bucket} AS bucket FROM ({clean}))
"""

TRAIN_TEST_SPLIT_SQL = _SPLIT_SQL.format(below=80, bucket=duck.split_bucket("text"),
                                         clean=CLEAN_LABELLED_TWEETS_SQL)
TRAIN_TEST_SPLIT_MLP_SQL = _SPLIT_SQL.format(below=70, bucket=duck.split_bucket("text"),
                                             clean=CLEAN_LABELLED_TWEETS_SQL)

BUILD_VOCABULARY_SQL = duck.vocabulary_sql(80, 10, 1 << 18)
BUILD_VOCABULARY_TREE_SQL = duck.vocabulary_sql(80, 30, 1 << 18)
BUILD_VOCABULARY_MLP_SQL = duck.vocabulary_sql(70, 1, 3000)

DOCUMENT_FREQUENCY_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS rid, {duck.tokens('text')} AS t
              FROM ({CLEAN_LABELLED_TWEETS_SQL})),
toks AS (SELECT rid, unnest(t) AS term FROM docs)
SELECT term, count(DISTINCT rid) AS doc_freq, count(*) AS total_count FROM toks GROUP BY term
"""
