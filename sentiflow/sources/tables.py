"""Readers for the Parquet tables the jobs take as input.

Each reader selects only the columns the caller needs, so Catalyst prunes the
Parquet scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEET_LINES = "tweet_lines"
LABELLED_TWEETS = "labelled_tweets"
LABELLED_REPLIES = "labelled_replies"
TWEET_CSV_LINES = "tweet_csv_lines"
LEMMA_LEXICON = "lemma_lexicon"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def tweet_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The landed line stream: line_id, received_at, line (re-deliveries included)."""
    return read_table(spark, tables_dir, TWEET_LINES, *(columns or ("line_id", "received_at", "line")))


def labelled_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed training rows: item_id, label, tweet_text."""
    return read_table(spark, tables_dir, LABELLED_TWEETS, "item_id", "label", "tweet_text")


def labelled_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further typed training rows, short replies: item_id, label, tweet_text."""
    return read_table(spark, tables_dir, LABELLED_REPLIES, "item_id", "label", "tweet_text")


def tweet_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the training CSV files: file_name, line_no, line."""
    return read_table(spark, tables_dir, TWEET_CSV_LINES, "file_name", "line_no", "line")


def lemma_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word forms and their lemmas: form, lemma."""
    return read_table(spark, tables_dir, LEMMA_LEXICON, "form", "lemma")
