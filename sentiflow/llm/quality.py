"""Quality rules: texts whose characters and common words are unlike their language.

Every text is reduced to two histograms, of character classes and of the common words of its
language, which are learned from the corpus.
The medians over all documents of a language, which a minority of odd texts cannot
move far, are its reference, and a text is rejected
if its Jensen-Shannon distance from the reference is too large.  Histograms of few
words say little, so short texts are spared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentiflow.llm.passages import covered_words, window_hashes
from sentiflow.llm.row_keys import ROW_KEY, with_row_key
from sentiflow.session import broadcast_if_small, materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Distances (0 to 1) above which a text is rejected.  The fewer words, the further clean
# texts stray in their characters: the limit grows by CHAR_ALLOWANCE / words.
MAX_CHAR_DISTANCE = 0.16
CHAR_ALLOWANCE = 7
MAX_WORD_DISTANCE = 0.32
# Words that a text must have for its common words to be judged, and to count for the reference.
GUARD_WORDS = 100

# Common words that are learned for each language.
COMMON_WORDS = 20
# Words a task keeps count of; then it hands the counts on and starts anew, so its memory stays small.
_COUNTED_WORDS = 200_000
# Steps in which shares are counted for the references.
_STEPS = 1000

# Classes of characters: lower-case and other letters, capitals, digits, white space, sentence marks, symbols.
_CLASSES = 6
_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK, _SYMBOL, _CONTINUED = range(7)


def _class_of(byte: int) -> int:
    if 0x80 <= byte < 0xC0:
        return _CONTINUED
    char = chr(byte)
    if byte >= 0xC0 or char.islower():
        return _LETTER
    if char.isupper():
        return _CAPITAL
    if char.isdigit():
        return _DIGIT
    if char == " " or 9 <= byte <= 13:
        return _SPACE
    return _MARK if char in ".,;:!?'\"()-" else _SYMBOL


_BYTE_CLASS = np.array([_class_of(b) for b in range(256)], np.uint8)
_BARE = bytes(b + 32 if _BYTE_CLASS[b] == _CAPITAL else 32 if _BYTE_CLASS[b] in (_MARK, _SYMBOL) else b
              for b in range(256))
FEATURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "chars array<double>, words array<double>")


def text_features(text: bytes, common: dict[bytes, int]) -> tuple:
    """The counts and both histograms (shares) of one text, in the order of ``FEATURES``.

    ``common`` has the place of each common word in its histogram; the last place is for all others.
    """
    words = text.split()
    classes = np.bincount(_BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=_CONTINUED + 1)[:_CLASSES]
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = window_hashes(words, REPEAT_WINDOW)
    repeated = 0
    if len(hashes):
        _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        if times.max() > 1:
            repeated = int(covered_words((times > 1)[which], REPEAT_WINDOW, len(words)).sum())
    bare = text.translate(_BARE).split()
    found = [place for word in bare if (place := common.get(word)) is not None]
    bins = np.bincount(np.array(found, np.int64), minlength=len(common) + 1)
    bins[-1] = len(bare) - len(found)
    return (len(words), int(classes.sum() - classes[_SPACE]), sum(text.count(c) for c in b"#*$%&|<>"),
            len(lines) - len(set(lines)), repeated,
            classes / max(1, classes.sum()), bins / max(1, len(bare)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each language that have a word, for every word; the counts of a word are to be added up."""
    counts, held = defaultdict(Counter), 0
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            own = counts[language]
            held -= len(own)
            own.update(set(text.as_py().translate(_BARE).split()))
            held += len(own)
            if held > _COUNTED_WORDS:
                yield from _as_batches(counts)
                counts, held = defaultdict(Counter), 0
    yield from _as_batches(counts)


def _as_batches(counts: dict[str | None, Counter]) -> Iterator[pa.RecordBatch]:
    for language, own in counts.items():
        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(language, pa.string()), len(own)), pa.array(own.keys(), pa.binary()),
                                          pa.array(own.values(), pa.int64())], names=["language", "word", "texts"])


def common_words(texts: DataFrame) -> DataFrame:
    """``of`` (a language) and ``common``, the words that most of its texts have.

    ``texts`` has ``language`` and ``text``.
    """
    counts = (texts.select("language", F.col("text").cast("binary")).mapInArrow(_count_words, "language string, word binary, texts bigint")
              .groupBy("language", "word").agg(F.sum("texts").alias("texts")))
    first = Window.partitionBy("language").orderBy(F.desc("texts"), "word")
    return (counts.withColumn("place", F.row_number().over(first)).where(F.col("place") <= COMMON_WORDS)
            .groupBy(F.col("language").alias("of")).agg(F.sort_array(F.collect_list("word")).alias("common")))


def features(text: Column, common: Column) -> Column:
    """``text_features`` of every text, with the common words of its language (null: none), in one pass."""
    fields = StructType.fromDDL(FEATURES)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        places = {}
        for texts, words in batches:
            rows = []
            for one, own in zip(texts, words):
                own = tuple(own.as_py() or ())
                if own not in places:
                    places[own] = {word: i for i, word in enumerate(own)}
                rows.append(text_features(one.as_py(), places[own]))
            columns = list(zip(*rows)) or [()] * len(arrow)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], fields=list(arrow))

    return F.arrow_udf(run, fields)(text.cast("binary"), common)


def usual_shares(rows: DataFrame, *columns: str) -> DataFrame:
    """``of`` (a language) and the medians of some columns with arrays of shares, again as shares.

    Shares are counted in steps first, so what tasks send does not grow with their number or
    with the texts.
    """
    def steps(name: str) -> Column:
        return F.transform(name, lambda v, i: F.struct(
            F.lit(name).alias("name"), i.alias("i"), F.round(v * _STEPS).cast("int").alias("step")))

    values = F.flatten(F.array(*map(steps, columns)))
    counts = (rows.select("language", F.explode(values).alias("v")).groupBy("language", "v.name", "v.i", "v.step")
              .agg(F.count("*").alias("n")))
    bin_ = Window.partitionBy("language", "name", "i")
    upto = F.sum("n").over(bin_.orderBy("step"))
    medians = (counts.withColumn("reached", upto * 2 >= F.sum("n").over(bin_)).where("reached")
               .groupBy("language", "name", "i").agg((F.min("step") / _STEPS).alias("median")))

    def shares(name: str) -> Column:
        own = F.sort_array(F.collect_list(F.when(F.col("name") == name, F.struct("i", "median"))))
        return _shares(F.transform(own, lambda m: m["median"])).alias(f"usual_{name}")

    return medians.groupBy(F.col("language").alias("of")).agg(*map(shares, columns))


def _shares(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    return F.transform(values, lambda v: v / total)


def jensen_shannon(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, t: s + t) / 2, F.lit(0.0)))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every row.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of them in
    8-word windows that the text repeats), ``char_distance``, ``word_distance`` and
    ``kept``.  Only texts that pass the base rules make up the references.  Null texts
    count as empty and fail; rows without a language share one reference; without a
    reference only the base rules count.  Repeated rows are judged alike, an empty
    table gives no rows, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("language"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    words = broadcast_if_small(common_words(texts.select("language", "text")))
    rows = materialize(texts.join(words, F.col("language").eqNullSafe(F.col("of")), "left")
                       .select("id", "language", features(F.col("text"), F.col("common")).alias("f"))
                       .select("id", "language", "f.*")
                       .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) |
                                   (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    references = broadcast_if_small(usual_shares(
        rows.where(~F.col("base_failed") & (F.col("n_words") >= GUARD_WORDS)), "chars", "words"))
    judged = (rows.join(references, F.col("language").eqNullSafe(F.col("of")), "left")
              .withColumn("char_distance", jensen_shannon(F.col("chars"), F.col("usual_chars")))
              .withColumn("word_distance", jensen_shannon(F.col("words"), F.col("usual_words"))))
    unusual = ((F.col("char_distance") > MAX_CHAR_DISTANCE + CHAR_ALLOWANCE / F.col("n_words")) |
               ((F.col("n_words") >= GUARD_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    unusual = F.when(~F.col("base_failed"), unusual).otherwise(False)
    return judged.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "char_distance", "word_distance",
                         (~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).alias("kept"))


def drop_low_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is kept, each judged by itself even if its id is null or repeated.

    Null and empty texts go; an empty table gives no rows.  Only the keys of the rejected rows
    travel, unless they are too many to send to every task.
    """
    keyed = with_row_key(docs, id_column, text_column, language_column)
    verdicts = quality_verdicts(keyed, ROW_KEY, text_column, language_column)
    rejected = broadcast_if_small(verdicts.where(~F.col("kept")).select(ROW_KEY).distinct())
    return keyed.join(rejected, ROW_KEY, "left_anti").select(*docs.columns)
