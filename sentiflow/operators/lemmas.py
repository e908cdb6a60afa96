"""Lemmatizing with a word-form lexicon.

Tokens are runs of letters and digits, lower-cased.  Each becomes the lemma its
form maps to in the lexicon (or stays itself); only results longer than two
characters and made only of letters are kept, in text order.

The lexicon is joined to the exploded tokens (broadcast after a size check,
otherwise a shuffled join), and tokens are regrouped by document.  When the
documents are already hash-partitioned by their key (for instance after
de-duplicating lines by id) the regrouping needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import letter_digit_tokens
from sentiflow.session import broadcast_if_small

_ALL_LETTERS = r"\A\p{L}+\z"


def lemma_lookup(lexicon: DataFrame) -> DataFrame:
    """form, lemma: one row per lower-cased form.

    Rows with a null lemma are ignored and repeated rows change nothing; a form
    with several lemmas takes the smallest in code-point order, lower-cased.
    """
    return (lexicon.where(F.col("lemma").isNotNull())
            .groupBy(F.lower("form").alias("form"))
            .agg(F.lower(F.min("lemma")).alias("lemma")))


def lemma_tokens(docs: DataFrame, keys: list[str], text_col: str, lookup: DataFrame) -> DataFrame:
    """keys..., pos, lemma, kept: every token of every document with its lemma.

    Documents without tokens keep one row with a null position, so callers can
    keep them.  ``kept`` tells whether the lemma passes the length and letter test.
    """
    tokens = docs.select(*keys, F.posexplode_outer(letter_digit_tokens(text_col)).alias("pos", "token"))
    forms = broadcast_if_small(lookup.withColumnRenamed("form", "token"))
    joined = tokens.join(forms, "token", "left")
    lemma = F.coalesce(F.col("lemma"), F.col("token"))
    kept = lemma.isNotNull() & (F.length(lemma) > 2) & lemma.rlike(_ALL_LETTERS)
    return joined.select(*keys, "pos", lemma.alias("lemma"), kept.alias("kept"))


def lemmatize_column(docs: DataFrame, key: str, text_col: str, lookup: DataFrame,
                     out_col: str = "lemmas", carry: tuple[str, ...] | None = None) -> DataFrame:
    """key, carried columns, ``out_col`` = the lemmas of ``text_col`` in text order ([] if none).

    ``key`` must identify a document.  ``carry`` names the columns kept alongside
    (all other columns by default).  Documents already hash-partitioned by
    ``key`` (as after de-duplicating lines by id) are regrouped without a new shuffle.
    """
    others = [c for c in docs.columns if c != key] if carry is None else list(carry)
    tokens = docs.select(key, *others, F.posexplode_outer(letter_digit_tokens(text_col))
                         .alias("_pos", "token"))
    forms = broadcast_if_small(lookup.withColumnRenamed("form", "token"))
    joined = tokens.join(forms, "token", "left")
    lemma = F.coalesce(F.col("lemma"), F.col("token"))
    kept = lemma.isNotNull() & (F.length(lemma) > 2) & lemma.rlike(_ALL_LETTERS)
    entry = F.when(kept, F.struct(F.col("_pos"), lemma.alias("l")))
    grouped = joined.groupBy(key).agg(*[F.first(c).alias(c) for c in others],
                                      F.sort_array(F.collect_list(entry)).alias("_entries"))
    return grouped.select(key, *others,
                          F.transform("_entries", lambda e: e.getField("l")).alias(out_col))
