"""Batch jobs turning stream lines (and training text) into tokens and features.

Line jobs return one row per distinct ``line_id``: re-delivered copies of a
line are identical, so lines are hash-partitioned by id and de-duplicated with a
hash aggregation (one shuffle).  Every later step is a narrow map, or regroups
by line id without a new shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import duckdb_text as duck
from sentiflow.functions import text
from sentiflow.operators import lemmas, vectorize, vocabulary
from sentiflow.operators.counting import line_word_positions
from sentiflow.plans.training_jobs import build_vocabulary, clean_labelled_tweets
from sentiflow.sources import tables


# Lines that a task gets, about: it may hold all their words at once, and more lines make more tasks.
LINES_PER_TASK = 100_000


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, line: each landed line once (copies of a line share id and text)."""
    lines = tables.tweet_lines(spark, tables_dir, "line_id", "line")
    n_tasks = max(spark.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    return lines.repartition(n_tasks, "line_id").distinct()


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, words: lower-case tokens cut at every white-space character."""
    return distinct_lines(spark, tables_dir).select("line_id", text.tokenize("line").alias("words"))


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, pos, word: the words of the running word count, one row each."""
    return line_word_positions(distinct_lines(spark, tables_dir), "line_id").select(
        "line_id", F.col("pos").cast("bigint").alias("pos"), "word")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, text: lower-case with everything but a-z, 0-9 and spaces deleted."""
    return distinct_lines(spark, tables_dir).select(
        "line_id", text.normalize_ascii("line").alias("text"))


def alphabetic_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, words: the tokens made only of letters."""
    return distinct_lines(spark, tables_dir).select(
        "line_id", text.alphabetic_only(text.tokenize("line")).alias("words"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, words: the tokens without English stop words."""
    return distinct_lines(spark, tables_dir).select(
        "line_id", text.remove_stop_words(text.tokenize("line")).alias("words"))


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, ngrams: bigrams of the stop-word-free tokens."""
    filtered = distinct_lines(spark, tables_dir).select(
        "line_id", text.remove_stop_words(text.tokenize("line")).alias("filtered"))
    return filtered.select("line_id", text.bigrams("filtered").alias("ngrams"))


def trim_stream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, text: the line without outer U+0020 spaces."""
    return distinct_lines(spark, tables_dir).select(
        "line_id", text.trim_spaces("line").alias("text"))


def hashing_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, bucket, term_count: token counts hashed into 262,144 buckets."""
    docs = distinct_lines(spark, tables_dir).select("line_id", text.tokenize("line").alias("words"))
    return vectorize.hashed_term_counts(docs, ["line_id"], "words")


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, term_index, term_count: counts of the logistic vocabulary's terms per line."""
    vocab = build_vocabulary(spark, tables_dir)
    docs = distinct_lines(spark, tables_dir).select(
        "line_id", text.tokenize(text.trim_spaces("line")).alias("words"))
    return vectorize.count_vector_entries(docs, ["line_id"], "words", vocab)


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id, lemmas: lower-case alphabetic lemmas longer than two characters, in order."""
    lookup = lemmas.lemma_lookup(tables.lemma_lexicon(spark, tables_dir))
    return lemmas.lemmatize_column(distinct_lines(spark, tables_dir), "line_id", "line",
                                   lookup, "lemmas", carry=())


def lemma_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lemma, count, n_lines: occurrences of each lemma over the distinct lines."""
    lookup = lemmas.lemma_lookup(tables.lemma_lexicon(spark, tables_dir))
    kept = (lemmas.lemma_tokens(distinct_lines(spark, tables_dir), ["line_id"], "line", lookup)
            .where(F.col("kept")))
    per_line = kept.groupBy("line_id", "lemma").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("lemma").agg(F.sum("n").alias("count"),
                                         F.count(F.lit(1)).alias("n_lines"))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bigram, count, n_rows: stop-word-free bigrams over the clean training rows."""
    filtered = clean_labelled_tweets(spark, tables_dir).select(
        text.remove_stop_words(text.tokenize("text")).alias("filtered"))
    docs = filtered.select(text.bigrams("filtered").alias("ngrams"))
    stats = vocabulary.term_statistics(docs, "ngrams")
    return stats.select(F.col("term").alias("bigram"), F.col("total_count").alias("count"),
                        F.col("doc_freq").alias("n_rows"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT_LINES = "(SELECT DISTINCT line_id, line FROM tweet_lines)"

TOKENIZE_SQL = f"SELECT line_id, {duck.tokens('line')} AS words FROM {_DISTINCT_LINES}"

EXPLODE_WORDS_SQL = f"""
SELECT line_id, (generate_subscripts(w, 1) - 1)::BIGINT AS pos, unnest(w) AS word
FROM (SELECT line_id, {duck.words('line')} AS w FROM {_DISTINCT_LINES})
"""

NORMALIZE_TEXT_SQL = (f"SELECT line_id, regexp_replace({duck.java_lower('line')}, '[^a-z0-9 ]', '', 'g') "
                      f"AS text FROM {_DISTINCT_LINES}")

ALPHABETIC_TOKENS_SQL = (f"SELECT line_id, list_filter({duck.tokens('line')}, "
                         f"lambda w: regexp_full_match(w, '\\pL*')) AS words FROM {_DISTINCT_LINES}")

REMOVE_STOP_WORDS_SQL = (f"SELECT line_id, {duck.without_stop_words(duck.tokens('line'))} AS words "
                         f"FROM {_DISTINCT_LINES}")

NGRAMS_SQL = f"""
SELECT line_id, {duck.bigrams('f')} AS ngrams
FROM (SELECT line_id, {duck.without_stop_words(duck.tokens('line'))} AS f FROM {_DISTINCT_LINES})
"""

TRIM_STREAM_LINES_SQL = f"SELECT line_id, trim(line, ' ') AS text FROM {_DISTINCT_LINES}"

_LEMMA_TOKENS = f"""
lex AS (SELECT lower(form) AS form, lower(min(lemma)) AS lemma FROM lemma_lexicon
        WHERE lemma IS NOT NULL GROUP BY 1),
lines AS {_DISTINCT_LINES},
toks AS (SELECT line_id, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
         FROM (SELECT line_id, list_transform(regexp_extract_all(line, '[\\pL\\pN]+'),
                                              lambda x: {duck.java_lower('x')}) AS t FROM lines)),
lemmas AS (SELECT t.line_id, t.pos, coalesce(l.lemma, t.tok) AS lemma
           FROM toks t LEFT JOIN lex l ON l.form = t.tok),
kept AS (SELECT * FROM lemmas WHERE length(lemma) > 2 AND regexp_full_match(lemma, '\\pL+'))
"""

LEMMATIZE_SQL = f"""
WITH {_LEMMA_TOKENS}
SELECT lines.line_id, coalesce(list(kept.lemma ORDER BY kept.pos) FILTER (WHERE kept.lemma IS NOT NULL),
                               []::VARCHAR[]) AS lemmas
FROM lines LEFT JOIN kept ON kept.line_id = lines.line_id
GROUP BY lines.line_id
"""

LEMMA_COUNTS_SQL = f"""
WITH {_LEMMA_TOKENS}
SELECT lemma, count(*) AS count, count(DISTINCT line_id) AS n_lines FROM kept GROUP BY lemma
"""

BIGRAM_COUNTS_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS rid,
                     {duck.bigrams('f')} AS g
              FROM (SELECT {duck.without_stop_words(duck.tokens('text'))} AS f
                    FROM ({duck.clean_labelled_tweets_sql()}))),
grams AS (SELECT rid, unnest(g) AS bigram FROM docs)
SELECT bigram, count(*) AS count, count(DISTINCT rid) AS n_rows FROM grams GROUP BY bigram
"""

COUNT_VECTORIZE_SQL = f"""
WITH vocab AS ({duck.vocabulary_sql(80, 10, 1 << 18)}),
toks AS (SELECT line_id, unnest({duck.tokens(duck.trim_spaces('line'))}) AS term FROM {_DISTINCT_LINES})
SELECT line_id, term_index, count(*) AS term_count
FROM toks JOIN vocab USING (term) GROUP BY line_id, term_index
"""
