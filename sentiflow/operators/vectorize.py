"""Term-count features, as sparse (key, index, count) rows.

``count_vector_entries`` counts vocabulary terms per document; the vocabulary
is at most the size cap (262,144 terms by default), so it is broadcast after a
size check and the documents are never shuffled.  ``hashed_term_counts`` uses
MLlib's ``HashingTF`` (MurmurHash3, seed 42, non-negative modulo) and reads the
sparse vector back as rows with ``unwrap_udt``, all inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import term_frequencies
from sentiflow.session import broadcast_if_small

DEFAULT_NUM_FEATURES = 1 << 18


def document_term_counts(docs: DataFrame, keys: list[str], terms_col: str) -> DataFrame:
    """keys..., term, term_count: each document's distinct terms with their counts."""
    return term_frequencies(docs, keys, terms_col).withColumnRenamed("n", "term_count")


def count_vector_entries(docs: DataFrame, keys: list[str], terms_col: str,
                         vocab: DataFrame) -> DataFrame:
    """keys..., term_index, term_count for every vocabulary term present in a document."""
    terms = broadcast_if_small(vocab.select("term", "term_index"))
    return (document_term_counts(docs, keys, terms_col).join(terms, "term")
            .select(*keys, "term_index", "term_count"))


def hashed_term_counts(docs: DataFrame, keys: list[str], terms_col: str,
                       num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """keys..., bucket, term_count: term counts hashed into ``num_features`` buckets."""
    hasher = HashingTF(inputCol=terms_col, outputCol="_hashed", numFeatures=num_features)
    vec = F.unwrap_udt(F.col("_hashed"))
    entries = F.zip_with(vec.getField("indices"), vec.getField("values"),
                         lambda b, n: F.struct(b.alias("bucket"), n.alias("n")))
    return (hasher.transform(docs).select(*keys, F.explode(entries).alias("e"))
            .select(*keys, F.col("e.bucket").cast("int").alias("bucket"),
                    F.col("e.n").cast("bigint").alias("term_count")))
