"""Every job that has reference SQL returns exactly the rows DuckDB computes with it."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from sentiflow.plans import count_jobs, insight_jobs, text_jobs, training_jobs
from sentiflow.streaming import jobs as stream_jobs

TABLES = ("tweet_lines", "labelled_tweets", "tweet_csv_lines", "lemma_lexicon", "labelled_replies")

CASES = {
    "word_counts": (count_jobs.word_counts, count_jobs.WORD_COUNTS_SQL),
    "rank_words": (count_jobs.rank_words, count_jobs.RANK_WORDS_SQL),
    "top_words": (count_jobs.top_words, count_jobs.TOP_WORDS_SQL),
    "windowed_top_words": (count_jobs.windowed_top_words, count_jobs.WINDOWED_TOP_WORDS_SQL),
    "batches_with_lines": (count_jobs.batches_with_lines, count_jobs.BATCHES_WITH_LINES_SQL),
    "first_per_batch": (count_jobs.first_per_batch, count_jobs.FIRST_PER_BATCH_SQL),
    "stream_preview": (stream_jobs.stream_preview, count_jobs.STREAM_PREVIEW_SQL),
    "tokenize": (text_jobs.tokenize, text_jobs.TOKENIZE_SQL),
    "explode_words": (text_jobs.explode_words, text_jobs.EXPLODE_WORDS_SQL),
    "normalize_text": (text_jobs.normalize_text, text_jobs.NORMALIZE_TEXT_SQL),
    "alphabetic_tokens": (text_jobs.alphabetic_tokens, text_jobs.ALPHABETIC_TOKENS_SQL),
    "remove_stop_words": (text_jobs.remove_stop_words, text_jobs.REMOVE_STOP_WORDS_SQL),
    "ngrams": (text_jobs.ngrams, text_jobs.NGRAMS_SQL),
    "trim_stream_lines": (text_jobs.trim_stream_lines, text_jobs.TRIM_STREAM_LINES_SQL),
    "lemmatize": (text_jobs.lemmatize, text_jobs.LEMMATIZE_SQL),
    "lemma_counts": (text_jobs.lemma_counts, text_jobs.LEMMA_COUNTS_SQL),
    "bigram_counts": (text_jobs.bigram_counts, text_jobs.BIGRAM_COUNTS_SQL),
    "count_vectorize": (text_jobs.count_vectorize, text_jobs.COUNT_VECTORIZE_SQL),
    "clean_labelled_tweets": (training_jobs.clean_labelled_tweets, training_jobs.CLEAN_LABELLED_TWEETS_SQL),
    "train_test_split": (training_jobs.train_test_split, training_jobs.TRAIN_TEST_SPLIT_SQL),
    "train_test_split_mlp": (training_jobs.train_test_split_mlp, training_jobs.TRAIN_TEST_SPLIT_MLP_SQL),
    "build_vocabulary": (training_jobs.build_vocabulary, training_jobs.BUILD_VOCABULARY_SQL),
    "build_vocabulary_tree": (training_jobs.build_vocabulary_tree, training_jobs.BUILD_VOCABULARY_TREE_SQL),
    "build_vocabulary_mlp": (training_jobs.build_vocabulary_mlp, training_jobs.BUILD_VOCABULARY_MLP_SQL),
    "document_frequency": (training_jobs.document_frequency, training_jobs.DOCUMENT_FREQUENCY_SQL),
    "vocabulary_drift": (insight_jobs.vocabulary_drift, insight_jobs.VOCABULARY_DRIFT_SQL),
    "significant_phrases": (insight_jobs.significant_phrases, insight_jobs.SIGNIFICANT_PHRASES_SQL),
    "line_stream_source": (stream_jobs.line_stream_source, stream_jobs.LINE_STREAM_SOURCE_SQL),
    "stream_word_count_job": (stream_jobs.stream_word_count_job, stream_jobs.STREAM_WORD_COUNT_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def duckdb_rows(sql, tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_reference_sql(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, tables_dir).collect())
    want = duckdb_rows(sql, tables_dir)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_trending_words_equal_reference_sql(spark, tables_dir):
    """Scores are sums of fractions, so their last digits depend on the order."""
    got = {r[:3]: r[3] for r in (tuple(norm(x) for x in r) for r in insight_jobs.trending_words(spark, tables_dir).collect())}
    want = {r[:3]: r[3] for r in duckdb_rows(insight_jobs.TRENDING_WORDS_SQL, tables_dir)}
    assert got == pytest.approx(want)
