"""Column expressions for text: tokenizers, cleaning, bigrams, term frequencies.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python runs per row.  The same expressions are
used on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.stopwords import ENGLISH_STOP_WORDS

# The white-space characters the classifiers' tokenizer cuts at (Java's \s).
_WHITE = r"[ \t\n\x0B\f\r]"
# A letter, in any script (Unicode general category L).
_ALL_LETTERS = r"\A\p{L}*\z"
# A maximal run of letters and digits (categories L and N).
_LETTER_DIGIT_RUN = r"[\p{L}\p{N}]+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other spaces stay."""
    return F.btrim(_col(text), F.lit(" "))


def tokenize(text: Column | str) -> Column:
    """Lower-case and cut at every single white-space character.

    Punctuation stays attached, runs of separators give empty tokens, leading
    empty tokens stay and trailing ones are dropped.  A non-empty text made only
    of separators gives ``[]`` and the empty text gives ``['']``.  This equals
    MLlib's ``Tokenizer``.
    """
    low = F.lower(_col(text))
    body = F.regexp_replace(low, _WHITE + r"+\z", "")
    return F.when((body == "") & (low != ""), _empty()).otherwise(F.split(body, _WHITE, -1))


def split_words(line: Column | str) -> Column:
    """Lower-case and cut at the space character only, as the running word count does.

    Tabs and carriage returns stay inside words; trailing empty words are dropped,
    a non-empty line of spaces gives ``[]`` and the empty line gives ``['']``.
    """
    low = F.lower(_col(line))
    body = F.rtrim(low)
    return F.when((body == "") & (low != ""), _empty()).otherwise(F.split(body, " ", -1))


def normalize_ascii(text: Column | str) -> Column:
    """Lower-case, then delete every character but a-z, 0-9 and the space."""
    return F.regexp_replace(F.lower(_col(text)), "[^a-z0-9 ]", "")


def alphabetic_only(words: Column | str) -> Column:
    """Keep the tokens whose every character is a Unicode letter (the empty token too)."""
    return F.filter(_col(words), lambda w: w.rlike(_ALL_LETTERS))


def remove_stop_words(words: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order is kept."""
    stops = list(stop_words)
    return F.filter(_col(words), lambda w: ~F.lower(w).isin(stops))


def bigrams(words: Column | str) -> Column:
    """Neighbouring tokens joined by one space; fewer than two tokens give ``[]``.

    Pairs each token with the next one by zipping two slices, so the lambda never
    refers back to (and recomputes) the input array.  The input is referenced
    more than once, so pass a column, not a costly expression.
    """
    w = _col(words)
    n = F.size(w)
    pairs = F.zip_with(F.slice(w, 1, n - 1), F.slice(w, 2, n - 1),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(n < 2, _empty()).otherwise(pairs)


def letter_digit_tokens(text: Column | str) -> Column:
    """Maximal runs of letters and digits, in order, each lower-cased."""
    runs = F.regexp_extract_all(_col(text), F.lit(_LETTER_DIGIT_RUN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """A stable bucket in ``0..buckets-1`` from the MD5 of ``'<seed>:' + key``.

    The first 8 hex digits of the digest are read as an unsigned integer.  The
    bucket depends only on the key, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def term_frequencies(df: DataFrame, keys: list[str], words_col: str) -> DataFrame:
    """keys..., term, n: each row's distinct terms with their counts.

    Sorts the tokens and measures runs of equal ones, so each document is
    reduced to its own term counts inside the row (no shuffle) before any
    corpus-wide aggregation.  The sorted array and the run starts are columns
    of their own, so the lambdas index them instead of recomputing them.
    """
    s = F.col("_sorted")
    n = F.size(s)
    starts = F.filter(F.sequence(F.lit(0), n - 1),
                      lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
    st = F.col("_starts")
    runs = F.transform(
        st,
        lambda start, j: F.struct(
            F.get(s, start).alias("term"),
            (F.coalesce(F.get(st, j + 1), n) - start).cast("bigint").alias("n")))
    return (df.where(F.size(words_col) > 0)
            .select(*keys, F.sort_array(F.col(words_col)).alias("_sorted"))
            .select(*keys, "_sorted", starts.alias("_starts"))
            .select(*keys, F.explode(runs).alias("_tf"))
            .select(*keys, F.col("_tf.term").alias("term"), F.col("_tf.n").alias("n")))
