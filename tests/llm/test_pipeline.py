"""Which documents survive the whole pipeline, and in what form."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sentiflow.llm.arrow_text import BATCH_BYTES, use_small_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stories():
    """Made-up prose: lines of common and of other words."""
    chance = random.Random(21)
    common = "the of and to a in is that it for was on with as by be this are at from".split()

    def line():
        return " ".join(chance.choice(common) if chance.random() < .35 else
                        "".join(chance.choices("etaoinshrdlu", k=chance.randrange(3, 9))) for _ in range(25)) + "."
    return ["\n".join(line() for _ in range(8)) for _ in range(60)]


def run(spark, folder, rows, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_survivors(spark, stories, tmp_path):
    frame = "Menu of this site with all its entries"
    texts = dict(enumerate(f"{frame}\n{s}" for s in stories))
    item = " ".join(stories[7].split()[30:60])
    texts |= {100: texts[3], 101: f"{frame}\n{stories[4].replace(' ', '  ', 5)}",  # copies
              102: "too short", 103: None, 104: "again and again " * 60, 105: stories[9].upper()}
    found = run(spark, tmp_path, [(i, t, "en", "a.example", len(t or "")) for i, t in texts.items()], [(1, item), (2, None)])
    assert set(found) == set(range(60)) - {7}
    assert all(r.text == stories[i] and r.n_chars == len(r.text) for i, r in found.items())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(list(r.token_ids) == tokenizer.encode(r.text, add_special_tokens=False).ids for r in found.values())


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == {}


def test_long_texts_reach_workers_in_small_batches(spark):
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["n"])

    use_small_batches(spark)
    texts = spark.range(0, 30, 1, 1).selectExpr("repeat('long text ', 100000) AS text")
    found = [r.n for r in texts.mapInArrow(rows, "n bigint").collect()]
    assert sum(found) == 30 and max(found) <= BATCH_BYTES // 1_000_000 + 1
