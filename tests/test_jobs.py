"""The jobs on the smallest test tables, checked against laws their results must obey."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import count_jobs, text_jobs, training_jobs
from sentiflow.sources import tables
from sentiflow.streaming import jobs as stream_jobs


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_saved_model_laws(spark, tables_dir):
    trained = one(training_jobs.train_logistic(spark, tables_dir))
    assert trained.n_terms > 0 and trained.n_train > trained.n_test > 0
    evaluated = one(training_jobs.evaluate_saved_model(spark, tables_dir))
    assert evaluated.n_test == trained.n_test
    assert math.isclose(evaluated.accuracy, trained.accuracy)
    held = training_jobs.holdout_predictions(spark, tables_dir)
    assert held.count() == trained.n_test
    per_text = held.groupBy("text").agg(F.countDistinct("prediction").alias("n"))
    assert per_text.where("n > 1").count() == 0
    assert one(training_jobs.model_round_trip(spark, tables_dir)).n_changed == 0


def test_score_batch_laws(spark, tables_dir):
    scored = training_jobs.score_batch(spark, tables_dir)
    lines = tables.tweet_lines(spark, tables_dir)
    assert scored.count() == lines.select("line_id").distinct().count()
    same = (scored.join(lines.dropDuplicates(["line_id"]), "line_id")
            .groupBy(F.btrim("line", F.lit(" "))).agg(F.countDistinct("prediction").alias("n")))
    assert same.where("n > 1").count() == 0


def test_csv_training_job_counts(spark, tables_dir):
    job = one(training_jobs.logistic_training_job(spark, tables_dir))
    rejects = training_jobs.training_row_rejects(spark, tables_dir)
    scan = training_jobs.labeled_csv_scan(spark, tables_dir)
    assert job.n_rejected == rejects.count()
    assert job.n_read == scan.count()
    assert job.n_train + job.n_test == job.n_read - job.n_rejected


def test_compare_classifiers(spark, tables_dir):
    rows = {r.model: r for r in training_jobs.compare_classifiers(spark, tables_dir).collect()}
    assert set(rows) == {"logistic", "tree", "perceptron"}
    assert (rows["logistic"].n_train, rows["logistic"].n_test) == (rows["tree"].n_train, rows["tree"].n_test)
    assert rows["perceptron"].n_terms <= 3000


def test_feature_variants_train(spark, tables_dir):
    for job in (training_jobs.train_logistic_hashed, training_jobs.train_logistic_normalized,
                training_jobs.train_logistic_lemmas):
        row = one(job(spark, tables_dir))
        assert 0.0 <= row.accuracy <= 1.0


def test_hashing_counts_sum_to_tokens(spark, tables_dir):
    hashed = text_jobs.hashing_tf(spark, tables_dir).groupBy("line_id").agg(F.sum("term_count").alias("n"))
    tokens = text_jobs.tokenize(spark, tables_dir).select("line_id", F.size("words").alias("n"))
    diff = tokens.where("n > 0").join(hashed, ["line_id", "n"], "left_anti")
    assert diff.count() == 0


def test_unseeded_split_share(spark, tables_dir):
    split = training_jobs.unseeded_random_split(spark, tables_dir)
    n = split.count()
    share = split.where("side = 'train'").count() / n
    assert n == training_jobs.clean_labelled_tweets(spark, tables_dir).count()
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_approximate_counts(spark, tables_dir):
    exact = {r.word: r["count"] for r in count_jobs.word_counts(spark, tables_dir).collect()}
    n = sum(exact.values())
    est = one(count_jobs.distinct_words_approx(spark, tables_dir)).n_words
    assert abs(est - len(exact)) <= 0.02 * len(exact)
    for r in count_jobs.top_words_approx(spark, tables_dir).collect():
        assert abs(r.est_count - exact[r.word]) <= 0.001 * n


def test_streams_equal_batch(spark, tables_dir):
    ranked = {tuple(r) for r in count_jobs.rank_words(spark, tables_dir).collect()}
    assert {tuple(r) for r in stream_jobs.stream_word_count_job(spark, tables_dir).collect()} == ranked
    n_rows = tables.tweet_lines(spark, tables_dir).count()
    assert stream_jobs.line_stream_source(spark, tables_dir).count() == n_rows
    assert stream_jobs.stream_scoring_job(spark, tables_dir).count() == n_rows
    first = stream_jobs.first_line_scoring_job(spark, tables_dir).collect()
    assert len(first) == count_jobs.batches_with_lines(spark, tables_dir).count()
    expected = count_jobs.first_per_batch(spark, tables_dir).select(
        F.concat(F.unix_millis("batch_time").cast("string"), F.lit(" ms")), "line")
    assert {(r.Time, r.Text) for r in first} == {tuple(r) for r in expected.collect()}
    assert Counter(r.Sentiment for r in first).keys() <= {"[0.0]", "[1.0]"}


@pytest.mark.parametrize("job", [count_jobs.running_top_words_timeline,
                                 text_jobs.lemma_counts, text_jobs.count_vectorize])
def test_other_jobs_run(spark, tables_dir, job):
    assert job(spark, tables_dir).count() > 0


def test_holdout_confusion_adds_up(spark, tables_dir):
    rows = training_jobs.holdout_confusion(spark, tables_dir).collect()
    n_test = one(training_jobs.evaluate_saved_model(spark, tables_dir))
    assert sum(r.n_rows for r in rows) == n_test.n_test
    hits = sum(r.share for r in rows if r.label == r.prediction)
    assert math.isclose(hits, n_test.accuracy)
