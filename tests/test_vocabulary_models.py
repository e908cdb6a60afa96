import pytest
from pyspark.sql import functions as F

from sentiflow.operators.vocabulary import build_vocabulary, term_statistics, vocabulary_terms
from sentiflow.plans import training

DOCS = [["a", "a", "a", "a", "b"], ["b", "c"], ["b", "c", "d"], ["e"]]


def docs_df(spark, partitions=1):
    return spark.createDataFrame([(d,) for d in DOCS], "words array<string>").repartition(partitions)


@pytest.mark.parametrize("min_df,size,expected", [
    (2, 1 << 18, ["b", "c"]), (1, 2, ["a", "b"]), (1, 4, ["a", "b", "c", "d"]), (4, 10, [])])
def test_vocabulary_rules(spark, min_df, size, expected):
    for parts in (1, 3):
        vocab = build_vocabulary(docs_df(spark, parts), "words", min_df, size)
        assert vocabulary_terms(vocab) == expected


def test_term_statistics(spark):
    got = {r.term: (r.doc_freq, r.total_count) for r in term_statistics(docs_df(spark), "words").collect()}
    assert got == {"a": (1, 4), "b": (3, 3), "c": (2, 2), "d": (1, 1), "e": (1, 1)}


def separable(spark):
    # Made-up corpus that a bag of words separates exactly.
    rows = [(float(i % 2), ("happy great day" if i % 2 else "sad awful day") + f" u{i}")
            for i in range(200)]
    return spark.createDataFrame(rows, "label double, text string")


@pytest.mark.parametrize("preset", [training.LOGISTIC, training.TREE, training.PERCEPTRON])
def test_presets_learn_separable_corpus_and_survive_save(spark, tmp_path, preset):
    result = training.fit_and_evaluate(separable(spark), preset)
    try:
        assert result.n_train + result.n_test == 200
        assert result.accuracy == 1.0
        path = str(tmp_path / preset.name)
        training.save_model(result.model, path)
        training.save_model(result.model, path)  # a second save replaces the first
        loaded = training.load_model(path)
        raw = separable(spark).withColumn("text", F.concat(F.lit("  "), "text"))
        a = training.predict_text(result.model, raw, "text", ["label"])
        b = training.predict_text(loaded, raw, "text", ["label"])
        assert [r.prediction for r in a.collect()] == [r.prediction for r in b.collect()]
        assert a.where("label != prediction").count() == 0
    finally:
        result.release()


def test_vocabulary_uses_training_side_only(spark):
    result = training.fit_and_evaluate(separable(spark), training.PERCEPTRON)
    try:
        vocab = set(result.model.stages[2].vocabulary)
        test_terms = {r.words[-1] for r in result.test_scored.collect()}
        assert vocab and not (vocab & test_terms)
        assert result.n_terms == len(vocab)
    finally:
        result.release()


def test_empty_vocabulary_is_an_error(spark):
    with pytest.raises(ValueError, match="empty vocabulary"):
        training.fit_and_evaluate(separable(spark).limit(20), training.TREE)
