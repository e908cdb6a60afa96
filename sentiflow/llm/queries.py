"""Corpus jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import (bpe, decontamination, private_terms, quality, repeated_passages, simhash, site_lines,
                           token_counts, toxicity, vector_codes, warc_archive)
from sentiflow.session import broadcast_if_small, fresh_path, materialize
from sentiflow.sources.tables import read_table

# Texts above this many tokens do not fit the context of the models they are meant for.
CONTEXT_TOKENS = 512


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again, as counts and digests."""
    digests = bpe.round_trip_digests(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return read_table(spark, tables_dir, "documents", "doc_id", "text").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level tokens of every document, and whether it exceeds the context."""
    count = token_counts.count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return (read_table(spark, tables_dir, "documents", "doc_id", "text")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the digest of what is left."""
    passages = repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return passages.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on an unusual share of its documents."""
    return site_lines.drop_boilerplate_lines(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds at least four fifths of a benchmark item, with the item."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in a web archive says, after writing the archive and reading it back."""
    folder = fresh_path(spark, "warc")
    warc_archive.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc_archive.read_records(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, and its spans with those of revealing terms."""
    found = private_terms.personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(private_terms.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(private_terms.spans_text(F.col("base")), 256).alias("base_sha256"),
                        private_terms.spans_text(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language's usual text, and the verdict for every document."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels, with its offending sentences."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(documents, read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out))
    spans = F.transform("t.offending", lambda s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string")))
    return (documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", held_out.alias("held_out"), "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                    F.array_join(spans, ",").alias("offending")))


def vector_codes_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    coded = materialize(coded)
    by_label = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
