"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
their columns; the last one adds their tokens.  Rows with null or empty texts go with the first
stage; empty tables pass through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import bpe, decontamination, quality, simhash, site_lines
from sentiflow.llm.arrow_text import use_small_batches
from sentiflow.llm.queries import tokenizer_file
from sentiflow.session import fresh_path
from sentiflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    use_small_batches(spark)
    return quality.drop_low_quality(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return site_lines.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def keep_unseen_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    use_small_batches(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``token_ids``, the encoding of their text."""
    use_small_batches(spark)
    return docs.withColumn("token_ids", bpe.encode(F.col("text"), tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", cut_boilerplate),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_tests),
    ("BPE encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
