from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.functions.stopwords import ENGLISH_STOP_WORDS
from sentiflow.operators.vectorize import hashed_term_counts


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


CASES = ["Good  DAY", " lead", "trail  ", "", "   ", "a\tb", "a\nb", "wow!! @Bob #fun",
         "İstanbul ΟΔΟΣ", "x\r", "\t\t", "a b​c"]


def test_tokenize_cases(spark):
    got = one_column(spark, CASES[:8], text.tokenize)
    assert got == [["good", "", "day"], ["", "lead"], ["trail"], [""], [], ["a", "b"],
                   ["a", "b"], ["wow!!", "@bob", "#fun"]]


def test_tokenize_equals_mllib_tokenizer(spark):
    df = spark.createDataFrame([(s,) for s in CASES], "t string")
    ours = [r[0] for r in df.select(text.tokenize("t")).collect()]
    theirs = [r.w for r in Tokenizer(inputCol="t", outputCol="w").transform(df).collect()]
    assert ours == theirs


def test_split_words_cases(spark):
    got = one_column(spark, ["Good  DAY", " lead", "trail  ", "", "   ", "a\tb", "a\nb",
                             "good  night", "bad day "], text.split_words)
    assert got == [["good", "", "day"], ["", "lead"], ["trail"], [""], [], ["a\tb"], ["a\nb"],
                   ["good", "", "night"], ["bad", "day"]]


def test_trim_spaces_keeps_other_white_space(spark):
    got = one_column(spark, ["  so sad  ", "\t a \t", " x ", "   "], text.trim_spaces)
    assert got == ["so sad", "\t a \t", " x ", ""]


def test_normalize_ascii(spark):
    got = one_column(spark, ["wow!! @Bob #fun", "a\nb", "café", "a\tb  c"], text.normalize_ascii)
    assert got == ["wow bob fun", "ab", "caf", "ab  c"]


def test_alphabetic_only(spark):
    got = one_column(spark, [["café", "b2b", "", "hi!"], ["ибрв", "ab́", "日本"]],
                     text.alphabetic_only, "array<string>")
    assert got == [["café", ""], ["ибрв", "日本"]]


def test_stop_words_match_spark_default_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    got = one_column(spark, [["i", "do", "not", "like", "", "it"], ["The!", "THE", "very"]],
                     text.remove_stop_words, "array<string>")
    assert got == [["like", ""], ["The!"]]


def test_bigrams(spark):
    got = one_column(spark, [["i", "do", "not", "like", "", "it"], ["x"], [], ["like", ""]],
                     text.bigrams, "array<string>")
    assert got == [["i do", "do not", "not like", "like ", " it"], [], [], ["like "]]


def test_hashing_buckets(spark):
    docs = spark.createDataFrame([(1, ["good"]), (2, ["day"]), (3, ["café"]),
                                  (4, ["a", "b", "a"]), (5, [])], "k int, w array<string>")
    rows = {(r.k, r.bucket, r.term_count) for r in hashed_term_counts(docs, ["k"], "w").collect()}
    assert {(1, 113432, 1), (2, 254061, 1), (3, 245197, 1)} <= rows
    assert sum(c for k, _, c in rows if k == 4) == 3
    assert not [r for r in rows if r[0] == 5]
    mllib = HashingTF(inputCol="w", outputCol="f", numFeatures=1 << 18).transform(docs)
    assert mllib.where("k = 1").first().f.indices.tolist() == [113432]


def test_term_frequencies(spark):
    docs = spark.createDataFrame([(1, ["a", "a", "a", "a", "b"]), (2, []), (3, ["", "x", ""])],
                                 "k int, w array<string>")
    got = sorted(tuple(r) for r in text.term_frequencies(docs, ["k"], "w").collect())
    assert got == [(1, "a", 4), (1, "b", 1), (3, "", 2), (3, "x", 1)]


def test_split_bucket_is_stable(spark):
    got = one_column(spark, ["", "good day", "good day"], text.split_bucket)
    assert got[1] == got[2] and all(0 <= b < 100 for b in got)
