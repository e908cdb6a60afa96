"""Batch jobs counting and ranking the words of the line stream, and per-second batches.

These are the batch forms of what the streaming word count shows: every row
of the landed stream counts, re-deliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow.functions import duckdb_text as duck
from sentiflow.operators import batches, counting, timeline
from sentiflow.session import ensure_parallelism
from sentiflow.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Splitting lines into words is the heavy step and comes before any shuffle.
    return ensure_parallelism(tables.tweet_lines(spark, tables_dir, "line"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, count over every received line."""
    return counting.word_counts(_lines(spark, tables_dir))


def rank_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, count, rank: every word ranked by count, ties by word."""
    return counting.rank_words(word_counts(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank, word, count of the ten most frequent words."""
    return counting.top_words(word_counts(spark, tables_dir), 10)


def top_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank, word, est_count: the ten heaviest words with bounded memory per task."""
    return counting.approximate_top_words(counting.line_words(_lines(spark, tables_dir)), 10)


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_words: estimated number of distinct words."""
    return counting.distinct_word_estimate(counting.line_words(_lines(spark, tables_dir)))


def running_top_words_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """batch_time, rank, word, count: the top ten running counts as of every batch."""
    return timeline.running_top_words(
        ensure_parallelism(tables.tweet_lines(spark, tables_dir, "received_at", "line")))


def windowed_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """window_start, rank, word, count: the ten most frequent words of every minute."""
    lines = ensure_parallelism(tables.tweet_lines(spark, tables_dir, "received_at", "line"))
    return counting.rank_within_windows(counting.windowed_word_counts(lines, "1 minute"), 10)


def batches_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """batch_time, n_lines of every second holding lines."""
    return batches.batches_with_lines(tables.tweet_lines(spark, tables_dir, "received_at"))


def first_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """batch_time, line_id, line: the first line of every second."""
    return batches.first_per_batch(tables.tweet_lines(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({duck.words('line')}) AS word FROM tweet_lines)
GROUP BY word
"""

RANK_WORDS_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
FROM ({WORD_COUNTS_SQL})
"""

TOP_WORDS_SQL = f"SELECT rank, word, count FROM ({RANK_WORDS_SQL}) WHERE rank <= 10"

BATCHES_WITH_LINES_SQL = """
SELECT date_trunc('second', received_at AT TIME ZONE 'UTC') AS batch_time, count(*) AS n_lines
FROM tweet_lines GROUP BY 1
"""

FIRST_PER_BATCH_SQL = """
SELECT date_trunc('second', received_at AT TIME ZONE 'UTC') AS batch_time,
       arg_min(line_id, (received_at, line_id)) AS line_id,
       arg_min(line, (received_at, line_id)) AS line
FROM tweet_lines GROUP BY 1
"""

STREAM_PREVIEW_SQL = """
SELECT batch_time, pos, line_id, line FROM (
  SELECT date_trunc('second', received_at AT TIME ZONE 'UTC') AS batch_time, line_id, line,
         row_number() OVER (PARTITION BY date_trunc('second', received_at)
                            ORDER BY received_at, line_id) AS pos
  FROM tweet_lines)
WHERE pos <= 10
"""

WINDOWED_TOP_WORDS_SQL = f"""
SELECT window_start, rank, word, count FROM (
  SELECT window_start, word, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
  FROM (SELECT window_start, word, count(*) AS count
        FROM (SELECT time_bucket(INTERVAL 1 minute, received_at AT TIME ZONE 'UTC') AS window_start,
                     unnest({duck.words('line')}) AS word
              FROM tweet_lines)
        GROUP BY window_start, word))
WHERE rank <= 10
"""
