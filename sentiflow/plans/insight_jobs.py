"""Batch jobs that explain the saved model, show when it ages, and what a stream talks about."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import duckdb_text as duck
from sentiflow.functions.text import bigrams, remove_stop_words, term_frequencies, tokenize, trim_spaces
from sentiflow.operators import phrases, trends
from sentiflow.operators.vocabulary import vocabulary_terms
from sentiflow.plans import training
from sentiflow.plans.training_jobs import build_vocabulary, labelled_texts, saved_logistic_model
from sentiflow.session import broadcast_if_small, ensure_parallelism, fresh_path
from sentiflow.sources import tables

# A # and the letters, marks, digits and underscores behind it; the first is no mark.
_HASHTAG = r"#[\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*+"
PERIOD_HOURS = 24


# ---------------------------------------------------------------- the model

def term_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """term, term_index, coefficient, intercept of a fitted logistic pipeline.

    ``coefficient`` is what one more occurrence of the term adds to the log-odds of class 1.
    """
    vectorizer, classifier = model.stages[-2:]
    rows = [(term, i, weight) for i, (term, weight) in
            enumerate(zip(vectorizer.vocabulary, classifier.coefficients.toArray().tolist()))]
    return (spark.createDataFrame(rows, "term STRING, term_index INT, coefficient DOUBLE")
            .withColumn("intercept", F.lit(float(classifier.intercept))))


def log_odds(texts: DataFrame, key: str, text_col: str, weights: DataFrame) -> DataFrame:
    """key, log_odds of class 1 by a table of ``term_weights``: scoring as a join, without MLlib.

    ``key`` must tell rows apart.  Texts without a known term have the intercept alone.
    """
    intercept = weights.agg(F.max("intercept")).first()[0] or 0.0
    words = texts.select(key, tokenize(text_col).alias("words"))
    known = (term_frequencies(words, [key], "words").join(broadcast_if_small(weights.select("term", "coefficient")), "term")
             .groupBy(key).agg(F.sum(F.col("n") * F.col("coefficient")).alias("sum")))
    return texts.select(key).join(known, key, "left").select(
        key, (F.coalesce("sum", F.lit(0.0)) + intercept).alias("log_odds"))


def model_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, term_index, coefficient, intercept of the saved logistic model."""
    return term_weights(spark, saved_logistic_model(spark, tables_dir))


# ---------------------------------------------------------------- the stream as the model sees it

def unknown_token_share(lines: DataFrame, terms: list[str]) -> DataFrame:
    """hour, n_lines, n_blind_lines, n_tokens, n_unknown, unknown_share of ``lines`` (received_at, line).

    Known tokens are counted inside the row, by the vectorizer that the models use, so
    tokens are never shuffled.
    """
    docs = lines.select(F.date_trunc("hour", "received_at").alias("hour"), tokenize(trim_spaces("line")).alias("words"))
    known: Column = F.lit(0)
    if terms:
        docs = CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="counts").transform(docs)
        known = F.aggregate(F.unwrap_udt("counts")["values"], F.lit(0.0), lambda s, n: s + n).cast("bigint")
    return (docs.select("hour", F.size("words").alias("tokens"), known.alias("known")).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("known") == 0).alias("n_blind_lines"),
                 F.sum("tokens").alias("n_tokens"), F.sum(F.col("tokens") - F.col("known")).alias("n_unknown"))
            .withColumn("unknown_share", F.try_divide("n_unknown", "n_tokens")))


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each hour's lines the model's vocabulary does not know, to tell when to train anew."""
    lines = tables.tweet_lines(spark, tables_dir).dropDuplicates(["line_id"])
    return unknown_token_share(lines, vocabulary_terms(build_vocabulary(spark, tables_dir)))


def hashtags(line: Column | str) -> Column:
    """The different hashtags of a line, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(_HASHTAG), F.lit(0)), F.lower))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hashtag, n_lines, n_positive, positive_share: what the stream feels about each topic."""
    lines = tables.tweet_lines(spark, tables_dir, "line_id", "line").dropDuplicates(["line_id"]).where(F.contains("line", F.lit("#")))
    scored = training.predict_text(saved_logistic_model(spark, tables_dir), lines, "line", ["line"])
    return (scored.select("prediction", F.explode(hashtags("line")).alias("hashtag")).groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_lines")))


# ---------------------------------------------------------------- phrases and trends

def significant_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """phrase, count, n_rows, expected, score: the set phrases of the labelled texts."""
    filtered = labelled_texts(spark, tables_dir).select(remove_stop_words(tokenize("text")).alias("words"))
    return phrases.significant_bigrams(filtered.select(bigrams("words").alias("bigrams")), "bigrams")


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """as_of, rank, word, score: the ten leading words at the end of every hour, older ones fading."""
    return trends.trending_words(ensure_parallelism(tables.tweet_lines(spark, tables_dir, "received_at", "line")))


def top_words_of_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """period_end, rank, word, est_count, n_words for the 24 hours up to every hour with lines.

    One summary for each hour is stored, and the periods are answered from those alone.
    """
    lines = ensure_parallelism(tables.tweet_lines(spark, tables_dir, "received_at", "line"))
    folder = fresh_path(spark, "summaries")
    trends.hourly_summaries(lines).write.parquet(folder)
    summaries = spark.read.parquet(folder)
    periods = lines.select(trends.hour_number().alias("last")).distinct().select(
        (F.col("last") + 1 - PERIOD_HOURS).alias("hour"), (F.col("last") + 1).alias("end"))
    return trends.top_words_of_spans(summaries, periods)


# ---------------------------------------------------------------- reference SQL (DuckDB)

VOCABULARY_DRIFT_SQL = f"""
WITH vocab AS (SELECT list(term) AS known FROM ({duck.vocabulary_sql(80, 10, 1 << 18)})),
docs AS (SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, {duck.tokens(duck.trim_spaces('line'))} AS words
         FROM (SELECT DISTINCT * FROM tweet_lines)),
counts AS (SELECT hour, len(words) AS tokens,
                  len(list_filter(words, lambda w: coalesce(list_contains(known, w), false))) AS hits FROM docs, vocab)
SELECT hour, count(*) AS n_lines, count(*) FILTER (hits = 0) AS n_blind_lines, sum(tokens)::BIGINT AS n_tokens,
       sum(tokens - hits)::BIGINT AS n_unknown, sum(tokens - hits) / nullif(sum(tokens), 0) AS unknown_share
FROM counts GROUP BY hour
"""

SIGNIFICANT_PHRASES_SQL = f"""
WITH clean AS ({duck.clean_labelled_tweets_sql()} UNION ALL
               {duck.clean_labelled_tweets_sql().replace('labelled_tweets', 'labelled_replies')}),
docs AS (SELECT row_number() OVER () AS rid, {duck.bigrams('f')} AS g
         FROM (SELECT {duck.without_stop_words(duck.tokens('text'))} AS f FROM clean)),
grams AS (SELECT rid, unnest(g) AS phrase FROM docs),
counts AS (SELECT phrase, string_split(phrase, ' ') AS w, count(*) AS a, count(DISTINCT rid) AS n_rows
           FROM grams GROUP BY phrase),
totals AS (SELECT phrase, n_rows, a::DOUBLE AS a, sum(a) OVER (PARTITION BY w[1])::DOUBLE AS r,
                  sum(a) OVER (PARTITION BY w[2])::DOUBLE AS c, sum(a) OVER ()::DOUBLE AS n FROM counts),
cells AS (SELECT phrase, n_rows, a, r * c / n AS expected,
                 unnest([a, r - a, c - a, n - r - c + a]) AS o,
                 unnest([r * c, r * (n - c), (n - r) * c, (n - r) * (n - c)]) / n AS e FROM totals)
SELECT phrase, a::BIGINT AS count, n_rows, expected, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
FROM cells WHERE n_rows >= 10 AND a > expected GROUP BY ALL HAVING score >= 10.83
"""

TRENDING_WORDS_SQL = f"""
WITH hours AS (SELECT DISTINCT date_trunc('hour', received_at AT TIME ZONE 'UTC') + INTERVAL 1 hour AS as_of FROM tweet_lines),
words AS (SELECT received_at AT TIME ZONE 'UTC' AS t, unnest({duck.without_stop_words(duck.words('line'))}) AS word FROM tweet_lines),
scores AS (SELECT as_of, word, sum(pow(0.5, epoch_us(as_of - t) / 3.6e9)) AS score
           FROM hours JOIN words ON t < as_of WHERE word <> '' GROUP BY as_of, word)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY round(score, 3) DESC, word) AS rank, word, score
FROM scores QUALIFY rank <= 10
"""
