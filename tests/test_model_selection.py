"""Tuning, renewing and reviewing with the logistic model, over small made-up tables."""

import random
import threading

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import model_selection, model_store, training, training_jobs


def tweets(chance, n, wrong=0):
    """Made-up tweets whose label follows their words, but for the first ``wrong`` ones."""
    rows = []
    for i in range(n):
        label = float(i % 2)
        mood = ["sunny", "happy", "great"] if (label > 0) != (i < wrong) else ["rainy", "gloomy", "awful"]
        rows.append((i, label, " ".join([*chance.choices(mood, k=2), *chance.choices(["day", "walk", "tea", "bus"], k=3)])))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = tweets(random.Random(1), 400, wrong=12)
    spark.createDataFrame(rows, "item_id long, label double, tweet_text string").write.parquet(f"{path}/labelled_tweets.parquet")
    lines = [("a.csv", 1, "id,label,text")]
    lines += [("a.csv", i + 2, f"{i},{label:.0f},{text}") for i, label, text in tweets(random.Random(2), 100)]
    lines += [("a.csv", 900, "x,,no label"), ("a.csv", 901, "x,2,bad label")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{path}/tweet_csv_lines.parquet")
    return path


def test_tuning_chooses_by_cross_validation_alone(spark, folder):
    rows = {r.reg_param: r for r in model_selection.logistic_tuning_job(spark, folder).collect()}
    assert set(rows) == {0.0001, 0.001, 0.01} and {r.n_train + r.n_test for r in rows.values()} == {400}
    chosen = [r for r in rows.values() if r.chosen]
    assert len(chosen) == 1 and chosen[0].reg_param == max(rows, key=lambda r: (rows[r].cv_accuracy, r))
    assert [r.test_accuracy is None for r in rows.values()] == [not r.chosen for r in rows.values()]


def test_folds_never_train_on_their_own_rows(spark):
    """A word that only one fold has says nothing there, so that fold is guessed."""
    rows = [(float(i % 2), f"{'yes' if i % 2 else 'no'}{i % 3} day", i % 3) for i in range(180)]
    table = spark.createDataFrame(rows, "label double, text string, fold int")
    assert model_selection.cross_validate(table, 3, (0.001,)) == {0.001: 0.5}
    with pytest.raises(ValueError, match="empty"):
        model_selection.cross_validate(table, 4, (0.001,))


def test_classifiers_are_compared_side_by_side(spark, folder, monkeypatch):
    began, fit = threading.Barrier(3, timeout=60), training.fit_and_evaluate

    def meet_the_others(*settings):
        began.wait()
        return fit(*settings)

    monkeypatch.setattr(training, "fit_and_evaluate", meet_the_others)
    rows = training_jobs.compare_classifiers(spark, folder).collect()
    assert [r.model for r in rows] == ["logistic", "tree", "perceptron"] and {r.n_train + r.n_test for r in rows} == {400}


def test_review_finds_wrong_labels(spark, folder):
    rows = model_selection.label_review_job(spark, folder).collect()
    assert len(rows) == 400 and {r.item_id for r in rows if r.suspect} == set(range(12))
    assert all((r.label_probability <= .5) == r.suspect for r in rows)


def test_the_better_model_is_published(spark, folder):
    before = training_jobs.train_logistic(spark, folder).first()
    row = model_selection.model_refresh_job(spark, folder).first()
    assert (row.n_old, row.n_new, row.n_train + row.n_test) == (400, 100, 500)
    assert row.replaced == (row.new_accuracy > row.old_accuracy)
    path = model_store.published_path(spark, model_selection.refreshed_model_store(spark, folder))
    test = training_jobs.train_test_split(spark, folder).where("side = 'test'")
    assert training.predict_text(training.load_model(path), test, "text", ["label"]).count() == before.n_test
    assert training_jobs.evaluate_saved_model(spark, folder).first().accuracy == before.accuracy


def test_a_failed_save_leaves_the_old_model(spark, folder, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    assert model_store.published_path(spark, store) is None
    model = training_jobs.saved_logistic_model(spark, folder)
    first = model_store.publish_model(spark, model, store)

    def broken(model, path):
        model.stages[0].save(path)  # a part of the model, and then no more
        raise OSError("disk full")

    monkeypatch.setattr(training, "save_model", broken)
    with pytest.raises(OSError):
        model_store.publish_model(spark, model, store)
    monkeypatch.undo()
    assert model_store.published_path(spark, store) == first
    assert model_store.publish_model(spark, model, store) == model_store.published_path(spark, store) != first
