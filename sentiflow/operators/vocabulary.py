"""Term statistics and vocabularies.

A vocabulary keeps the terms found in at least ``min_df`` documents and then
the ``size`` terms with the largest total count, ties broken by the term in
code-point order, so it never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import term_frequencies
from sentiflow.operators.ranking import with_global_rank
from sentiflow.session import materialize

# MLlib's default vocabulary size cap.
DEFAULT_VOCAB_SIZE = 1 << 18


def term_statistics(docs: DataFrame, terms_col: str) -> DataFrame:
    """term, doc_freq, total_count over the documents of ``docs`` (repeated rows each count).

    Each document is first reduced to its distinct terms with their counts inside
    the row, so a single shuffle on ``term`` (with map-side partial aggregation,
    which absorbs very frequent terms) gives both frequencies.
    """
    per_doc = term_frequencies(docs, [], terms_col)
    return (per_doc.groupBy("term")
            .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("n").alias("total_count")))


def _count_cutoff(stats: DataFrame, size: int) -> int | None:
    """The smallest total count held by the first ``size`` terms, or None if there are fewer.

    Works on the histogram of total counts (one row per distinct count, far
    fewer than terms), so that only terms that can make the cut reach the final
    single-partition ordering.
    """
    hist = stats.groupBy("total_count").agg(F.count(F.lit(1)).alias("n_terms"))
    running = Window.orderBy(F.desc("total_count")).rowsBetween(Window.unboundedPreceding, 0)
    reached = (hist.withColumn("n_at_least", F.sum("n_terms").over(running))
               .where(F.col("n_at_least") >= size))
    return reached.agg(F.max("total_count")).first()[0]


def rank_terms(stats: DataFrame, size: int | None) -> DataFrame:
    """The first ``size`` terms (None: all) by total_count descending, then term; adds 0-based term_index."""
    if size is None:
        ranked = with_global_rank(stats, [F.desc("total_count"), F.asc("term")], "place")
        return ranked.select("term", (F.col("place") - 1).cast("int").alias("term_index"), "doc_freq", "total_count")
    cutoff = _count_cutoff(stats, size)
    if cutoff is not None:
        stats = stats.where(F.col("total_count") >= cutoff)
    order = [F.desc("total_count"), F.asc("term")]
    top = stats.orderBy(*order).limit(size)
    index = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
    return top.select("term", index.alias("term_index"), "doc_freq", "total_count")


def build_vocabulary(docs: DataFrame, terms_col: str, min_df: int = 1,
                     size: int | None = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """term, term_index, doc_freq, total_count of the fitted vocabulary.

    With ``size`` None every term with ``min_df`` documents is in.  The result is
    computed once and checkpointed, so nothing stays cached.
    """
    stats = term_statistics(docs, terms_col).where(F.col("doc_freq") >= min_df).persist()
    try:
        return materialize(rank_terms(stats, size))
    finally:
        stats.unpersist()


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The terms in index order.

    They pass through the driver, because MLlib's vectorizer holds its vocabulary as
    a local array; the floor on document frequency keeps that array far below the
    number of distinct words.
    """
    return [r.term for r in vocab.orderBy("term_index").select("term").collect()]
