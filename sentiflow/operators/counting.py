"""Word counts of a line stream: exact, ranked, top-k and approximate.

Words are those of ``split_words``: lower-cased and cut at the space character.
Counting is a ``groupBy(word)`` whose map-side partial aggregation absorbs hot
words (for instance those of one line retweeted many times) before the shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import split_words
from sentiflow.operators.ranking import top_rows, with_global_rank



def rank_order() -> list:
    """Count descending, then word in code-point order."""
    return [F.desc("count"), F.asc("word")]


def line_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """keep..., word: one row per word of every line (a line's copies count again)."""
    return lines.select(*keep, F.explode(split_words(line_col)).alias("word"))


def line_word_positions(lines: DataFrame, key: str, line_col: str = "line") -> DataFrame:
    """key, pos, word: the words of every line with their 0-based position."""
    return lines.select(key, F.posexplode(split_words(line_col)).alias("pos", "word"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """word, count over every line."""
    return (line_words(lines, line_col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def rank_words(counts: DataFrame) -> DataFrame:
    """word, count, rank: rank 1..n by count descending, then word in code-point order."""
    return with_global_rank(counts, rank_order()).select("word", "count", "rank")


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """rank, word, count of the ``k`` most frequent words."""
    return top_rows(counts, rank_order(), k).select("rank", "word", "count")


def distinct_word_estimate(words: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """n_words: a HyperLogLog estimate of the number of distinct words.

    Each task builds a DataSketches HLL sketch with 2^lg_config_k buckets (about
    0.4% relative standard error at 16), and the sketches are merged; memory is
    bounded whatever the number of distinct words.
    """
    # The sketch skips empty strings, but the empty word counts: it takes the words' hashes.
    sketch = F.hll_sketch_agg(F.xxhash64("word"), lg_config_k)
    return words.agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_words"))


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch's exact counts are merged into the summary; whenever it
    holds more than ``capacity`` words, the (capacity+1)-th largest counter is
    subtracted from all and non-positive ones dropped.  Every counter then
    underestimates its word's count in the partition by at most n/(capacity+1),
    n being the partition's number of words.
    """
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf["word"].value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(object),
                            "count": summary.values.astype("int64")})
    return summarize


def approximate_top_words(words: DataFrame, k: int = 10, capacity: int = 4095) -> DataFrame:
    """rank, word, est_count: the ``k`` heaviest words from merged Misra-Gries summaries.

    Memory per task is bounded by ``capacity`` counters whatever the number of
    distinct words; only ``capacity`` rows per partition are shuffled.  Summed
    summaries underestimate each count by at most N/(capacity+1), N being the
    total number of words, so with the default every estimate is within
    0.00025 N of the exact count.
    """
    summaries = words.select("word").mapInPandas(_misra_gries(capacity), "word STRING, count BIGINT")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    return top_rows(merged, rank_order(), k).select(
        "rank", "word", F.col("count").alias("est_count"))


def windowed_word_counts(lines: DataFrame, window: str = "1 minute") -> DataFrame:
    """window_start, word, count: word counts per tumbling window of ``received_at``.

    Groups by the event-time window itself, so that on a stream with a watermark
    each window's counts are final once the watermark passes its end.
    """
    words = lines.select("received_at", F.explode(split_words("line")).alias("word"))
    counts = words.groupBy(F.window("received_at", window).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), "word", "count")


def rank_within_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """window_start, rank, word, count: the ``k`` most frequent words of every window.

    A ranking window with a limit: Spark keeps ``k`` rows per window and
    partition before the shuffle.
    """
    by_count = Window.partitionBy("window_start").orderBy(*rank_order())
    return (counts.withColumn("rank", F.row_number().over(by_count).cast("bigint"))
            .where(F.col("rank") <= k).select("window_start", "rank", "word", "count"))
