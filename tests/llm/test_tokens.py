import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentiflow.llm import bpe, token_counts
from sentiflow.llm.queries import tokenizer_file

# Made up: special strings, rare characters, contractions, odd white space, very long runs.
ODD = ["", " ", "<|endoftext|> a<|startoftext|>b <|endoftext|", "ΟΔΟΣ Σ İstanbul", "é ﬁ 漢字かな 🙂 x‍y",
       "a\x1cb\x85c\xa0d e\x0b\x1f", "It's WE'LL '' 'S 12 ½ ²³", "\0 ͸", "x   y \n\n z \n", "a" * 3000,
       "ab" * 1000 + "'" * 50, " " * 500 + "a" + "\n" * 70, "‘q’ “x” … — € ™"]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(1)
    ranges = [(0, 0x250), (0, 0x530), (0x2010, 0x2060), (32, 127), (97, 123), (32, 33), (10, 11)]
    return ODD + ["".join(chr(chance.randrange(*chance.choice(ranges))) for _ in range(chance.randrange(40)))
                  for _ in range(1500)]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_codec_equals_the_library(texts):
    theirs, ours = library("word_bpe_49k.json"), bpe.WordCodec(tokenizer_file("word_bpe_49k.json"))
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library_however_texts_are_cut(texts):
    theirs = library("byte_bpe_50k.json")
    ours = token_counts.TokenCounter(tokenizer_file("byte_bpe_50k.json"))
    for text in texts:
        n = len(theirs.encode(text, add_special_tokens=False).ids)
        assert [ours.count(text, size) for size in (1 << 16, 7, 3)] == [n] * 3


def test_memo_keeps_what_is_in_use():
    asked = []
    memo = bpe.Memo(lambda key: asked.append(key) or (len(key),), 2)
    for key in ["often", "a", "often", "b", "often", "c", "often"]:
        assert memo[key] == (len(key),)
    assert asked.count("often") == 1 and len(memo) <= 2


def test_codec_keeps_each_word_once():
    codec = bpe.WordCodec(tokenizer_file("word_bpe_49k.json"))
    codec.encode("night night, (night)")
    kept = [key for memo in vars(codec).values() if isinstance(memo, bpe.Memo) for key in memo]
    assert kept.count("night") == 1


def test_columns_handle_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "Hello world"), (2, None), (3, "")], "doc_id long, text string")
    word, byte = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
    both = rows.select("doc_id", bpe.encode(F.col("text"), word).alias("ids"),
                       token_counts.count_tokens(F.col("text"), byte).alias("n"),
                       bpe.round_trip_digests(F.col("text"), word).alias("d"))
    found = {r.doc_id: r for r in both.collect()}
    assert (len(found[1].ids), found[1].n) == (2, 2) and found[2].ids == found[3].ids == [] and found[2].n == 0
    assert found[2].d.decoded_sha256 == hashlib.sha256(b"").hexdigest() and found[1].d.n_tokens == 2
    assert both.where("false").count() == 0 and rows.limit(0).select(bpe.encode(F.col("text"), word)).count() == 0
