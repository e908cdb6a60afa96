"""Spelling variants of a corpus's words, found with permuterm rotations.

Every word is marked with a terminator and rotated in all ways.  In the rotation that
begins behind a letter, that letter comes last: words that differ in it alone share all
the rest, and a word without it is that rest.  So the words one edit away from a word
stand together when the rotations are sorted without their last letter, in groups no
larger than the alphabet.  One scan of the sorted groups finds each word's neighbours;
pairs of words are never written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.session import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
# A variant's usual form is at least so many times as frequent.
MIN_RATIO = 10
# Latin letters, with U+00D7 and U+00F7, which stand among them.
LETTERS = r"A-Za-zÀ-ÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = "$"


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                min_letters: int = MIN_LETTERS) -> DataFrame:
    """The id column and ``word`` for every longest run of at least ``min_letters`` letters.

    Only A-Z are lower-cased.  Null and empty texts have no words.
    """
    runs = docs.select(id_column, F.explode(
        F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]{{{min_letters},}}+"), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(plain, F.lower("word"))
                           .otherwise(F.translate("word", _CAPITALS, _CAPITALS.lower())))


def _rotations(words: DataFrame) -> DataFrame:
    """Every word's rotations, whole (``last`` null) and with the last letter apart."""
    at = F.shiftright("step", 1)
    apart = F.col("step") % 2 == 1
    return (words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * F.length("word"))).alias("step"))
            .select(F.concat(F.substr("word", at + 1 + apart.cast("int")), F.lit(_END),
                             F.substr("word", F.lit(1), at)).alias("rotation"),
                    F.when(apart, F.substr("word", at + 1, F.lit(1))).alias("last"), "n"))


def _neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and ``best`` (the most frequent neighbour, null without any)."""
    together = Window.partitionBy("rotation")
    whole = F.col("last").isNull()
    first_rotation = whole & F.endswith("rotation", F.lit(_END))
    parts = F.split("rotation", r"\$")
    # Of a run of equal letters only the first one counts as inserted: the others give the same word.
    inserted = ~whole & (F.right("rotation", F.lit(1)) != F.col("last"))
    groups = (_rotations(words).withColumn("members", F.count("*").over(together))
              .where((F.col("members") > 1) | first_rotation)
              .select("rotation", "n", whole.alias("whole"), inserted.alias("inserted"),
                      F.struct((-F.col("n")).alias("order"), F.concat(
                          F.get(parts, F.lit(1)), F.coalesce("last", F.lit("")), F.get(parts, F.lit(0))).alias("word"))
                      .alias("entry")))
    by_count = together.orderBy("entry")
    replaced = F.when(~F.col("whole"), F.col("entry"))
    other = F.coalesce(F.min(replaced).over(by_count.rowsBetween(Window.unboundedPreceding, -1)),
                       F.min(replaced).over(by_count.rowsBetween(1, Window.unboundedFollowing)))
    longer = F.when(F.col("inserted"), F.col("entry"))
    shorter = F.when(F.col("inserted"), F.min(F.when(F.col("whole"), F.col("entry"))).over(together))
    found = groups.select(
        "entry.word", "n",
        F.when(F.col("whole"), F.count(longer).over(together))
        .otherwise(F.count(replaced).over(together) - 1 + shorter.isNotNull().cast("int")).alias("near"),
        F.when(F.col("whole"), F.min(longer).over(together)).otherwise(F.least(other, shorter)).alias("best"))
    return found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``: the last form that is reached from each word by way of others.

    Forms grow more frequent from step to step, so there are no circles, and chains are
    short; every round doubles the steps taken.
    """
    links = materialize(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(links.join(further, "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a row with a ``word`` for every occurrence; words with fewer letters or
    occurrences are left out, as are nulls.  ``n_near`` counts the words that differ by
    one inserted, deleted or replaced letter.  The most frequent of them (ties: the first
    in code-point order) is the ``form``, with count ``form_n``, if it is ``min_ratio`` times
    as frequent as the word; otherwise both are null.  ``root`` follows forms to the last, and is the word itself if it has
    none.  Words must not contain "$"; other columns are ignored and an empty table gives no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1")
    counted = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_count))
    usual = -F.col("best.order") >= min_ratio * F.col("n")
    forms = materialize(_neighbours(counted).select(
        "word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n")))
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
