"""Set phrases: neighbouring words that occur together far more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.vocabulary import term_statistics
from sentiflow.session import materialize

MIN_ROWS = 10
# Log-likelihood ratio that chance exceeds once in a thousand bigrams (chi-squared, one degree of freedom).
MIN_SCORE = 10.83


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How unlikely it is that two events that occur ``first`` and ``second`` times of ``total``
    meet ``both`` times, if they were independent (Dunning's G squared)."""
    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    both, first, second, total = (c.cast("double") for c in (both, first, second, total))
    return 2 * (cell(both, first, second) + cell(first - both, first, total - second)
                + cell(second - both, total - first, second)
                + cell(total - first - second + both, total - first, total - second))


def significant_bigrams(docs: DataFrame, bigrams_col: str, min_rows: int = MIN_ROWS,
                        min_score: float = MIN_SCORE) -> DataFrame:
    """phrase, count, n_rows, expected, score of the bigrams in at least ``min_rows`` rows that
    occur more often than expected, with a score of at least ``min_score``.

    ``bigrams_col`` has two words joined by a space.  Texts are reduced to bigram counts in one
    shuffle; the totals of single words come from those counts.
    """
    stats = materialize(term_statistics(docs, bigrams_col)
                        .withColumn("first", F.substring_index("term", " ", 1))
                        .withColumn("second", F.substring_index("term", " ", -1)))
    total = F.lit(stats.agg(F.sum("total_count")).first()[0] or 0)
    common = stats.where(F.col("doc_freq") >= min_rows)

    def occurrences(word: str) -> DataFrame:
        # Summed before the join, so a task sends each word once instead of all its bigrams.
        return stats.groupBy(word).agg(F.sum("total_count").alias(f"n_{word}"))

    expected = F.col("n_first").cast("double") * F.col("n_second") / total
    score = log_likelihood_ratio(F.col("total_count"), F.col("n_first"), F.col("n_second"), total)
    return (common.join(occurrences("first"), "first").join(occurrences("second"), "second")
            .select(F.col("term").alias("phrase"), F.col("total_count").alias("count"), F.col("doc_freq").alias("n_rows"),
                    expected.alias("expected"), score.alias("score"))
            .where((F.col("count") > F.col("expected")) & (F.col("score") >= min_score)))
