"""Jobs over small made-up tables whose results are worked out by hand."""

import dataclasses
import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sentiflow import session
from sentiflow.operators.vocabulary import build_vocabulary
from sentiflow.plans import count_jobs, text_jobs, training, training_jobs
from sentiflow.streaming import jobs as streams

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LINES = ["Good dogs run", "", "bad cats", "good day", "dogs ran far", "bad bad day"]


def lines_table(lines, first=0):
    return pa.table({
        "line_id": pa.array(range(first, first + len(lines)), pa.int64()),
        "received_at": pa.array([T0 + dt.timedelta(seconds=(first + i) // 2, milliseconds=first + i)
                                 for i in range(len(lines))], pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines, pa.string())})


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Tables with a separable corpus: happy texts are positive, gloomy ones negative."""
    folder = tmp_path_factory.mktemp("small")
    texts = [f"{'happy sunny' if i % 2 else 'gloomy rainy'} morning number{i}" for i in range(200)]
    pq.write_table(pa.table({"item_id": pa.array(range(200), pa.int64()),
                             "label": [float(i % 2) for i in range(200)], "tweet_text": texts}),
                   folder / "labelled_tweets.parquet")
    pq.write_table(pa.table({"item_id": pa.array([900], pa.int64()), "label": [None], "tweet_text": ["no label"]},
                            schema=pa.schema({"item_id": pa.int64(), "label": pa.float64(), "tweet_text": pa.string()})),
                   folder / "labelled_replies.parquet")
    pq.write_table(pa.table({"form": ["dogs", "ran", "mornings"], "lemma": ["dog", "run", "morning"]}),
                   folder / "lemma_lexicon.parquet")
    pq.write_table(lines_table(LINES), folder / "tweet_lines.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def parts(small, tmp_path_factory):
    """The same tables, with the lines in a folder of part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("labelled_tweets", "lemma_lexicon"):
        pq.write_table(pq.read_table(f"{small}/{name}.parquet"), folder / f"{name}.parquet")
    (folder / "tweet_lines.parquet").mkdir()
    for i in range(0, len(LINES), 2):
        pq.write_table(lines_table(LINES[i:i + 2], i), folder / "tweet_lines.parquet" / f"part-{i:05}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["line_stream_source", "stream_word_count_job", "stream_scoring_job",
                                 "first_line_scoring_job"])
def test_streams_read_a_file_and_a_folder_alike(spark, small, parts, job):
    run = getattr(streams, job)
    one, many = (sorted(map(tuple, run(spark, t).collect())) for t in (small, parts))
    assert one == many and one


def test_a_stopped_replay_goes_on_in_its_folder(spark, parts, tmp_path):
    import shutil
    tables = tmp_path / "tables"
    shutil.copytree(parts, tables)
    last = tables / "tweet_lines.parquet" / "part-00004.parquet"
    held_back = last.read_bytes()
    last.rename(tmp_path / "later.parquet")
    work = str(tmp_path / "work")
    assert streams.line_stream_source(spark, str(tables), work).count() == 4
    last.write_bytes(held_back)
    again = streams.line_stream_source(spark, str(tables), work)
    assert sorted(r.line_id for r in again.collect()) == list(range(6))


def test_preview_is_shown(spark, parts):
    shown = []
    result = streams.stream_preview(spark, parts, show=shown.append)
    assert result.count() == 6 and sum("dogs" in s for s in shown) == 2


def test_word_count_reads_one_earlier_batch(spark, parts, tmp_path, monkeypatch):
    """However many batches went before, a trigger looks at the last one."""
    looked_at = []
    real = streams.completed_attempt
    monkeypatch.setattr(streams, "completed_attempt", lambda s, d: looked_at.append(d) or real(s, d))
    lines = streams.read_landed_table(spark, f"{parts}/tweet_lines.parquet", 1)
    query = streams.start_word_count(lines, str(tmp_path / "top"), str(tmp_path / "ckpt"), streams.TO_THE_END, show=None)
    query.awaitTermination()
    assert [d.rsplit("=")[-1] for d in looked_at] == [str(n - 1) for n in range(len(looked_at))] and len(looked_at) >= 3


def test_text_counts(spark, small):
    # Lemmas of at least three letters: dogs -> dog (twice), ran -> run (and run itself).
    lemmas = {tuple(r) for r in text_jobs.lemma_counts(spark, small).collect()}
    assert lemmas == {("good", 2, 2), ("dog", 2, 2), ("run", 2, 2), ("bad", 3, 2), ("cats", 1, 1),
                      ("day", 2, 2), ("far", 1, 1)}
    vector = {(r.line_id, r.term_count) for r in text_jobs.count_vectorize(spark, small).collect()}
    assert vector == set()  # no word of the lines is in the training vocabulary
    assert count_jobs.distinct_words_approx(spark, small).first()[0] == pytest.approx(9, abs=0.2)


def test_bigram_counts(spark, small):
    counts = {r[0]: r[1:] for r in text_jobs.bigram_counts(spark, small).collect()}
    assert 100 in counts["happy sunny"] and 100 in counts["rainy morning"] and 1 in counts["morning number7"]


def test_the_empty_word_counts(spark, tmp_path):
    pq.write_table(lines_table([""]), tmp_path / "tweet_lines.parquet")
    assert count_jobs.distinct_words_approx(spark, str(tmp_path)).first()[0] == pytest.approx(1)


@pytest.mark.parametrize("job", ["train_logistic_hashed", "train_logistic_bigrams", "train_logistic_normalized",
                                 "train_logistic_lemmas", "train_tree"])
def test_trainers_learn_a_separable_corpus(spark, small, job):
    row = getattr(training_jobs, job)(spark, small).first()
    assert row.accuracy == 1.0 and row.n_train + row.n_test == 200


def test_vocabulary_without_a_cap_keeps_every_term(spark):
    docs = spark.createDataFrame([(["a", "b", "a"],), (["b", "c"],), (["c", "d"],)], "words array<string>")
    capped = [r.term for r in build_vocabulary(docs, "words", 1, 2).orderBy("term_index").collect()]
    whole = [r.term for r in build_vocabulary(docs, "words", 1, None).orderBy("term_index").collect()]
    assert capped == ["a", "b"] and whole == ["a", "b", "c", "d"]
    assert training.LOGISTIC_ALL_TERMS.vocab_size is None and training.TREE_ALL_TERMS.vocab_size is None


def test_a_preset_trains_on_the_vocabulary_it_lists(spark, small, monkeypatch):
    for preset, listed, trained in (("LOGISTIC", "build_vocabulary", "train_logistic"),
                                    ("TREE", "build_vocabulary_tree", "train_tree")):
        monkeypatch.setattr(training, preset, dataclasses.replace(getattr(training, preset), vocab_size=3))
        n_terms = getattr(training_jobs, trained)(spark, small).first().n_terms
        assert n_terms == getattr(training_jobs, listed)(spark, small).count() == 3


def test_first_lines_do_not_depend_on_triggers(spark, tables_dir, tmp_path, monkeypatch):
    """Part files whose seconds are mixed, one file a trigger, give the first line of every second."""
    lines = spark.read.parquet(f"{tables_dir}/tweet_lines.parquet")
    lines.repartition(4, "line_id").write.parquet(str(tmp_path / "tweet_lines.parquet"))
    spark.read.parquet(f"{tables_dir}/labelled_tweets.parquet").write.parquet(str(tmp_path / "labelled_tweets.parquet"))
    monkeypatch.setattr(streams, "landed_lines", lambda s, t: streams.read_landed_table(s, f"{t}/tweet_lines.parquet", 1))
    logged = {(r.Time, r.Text) for r in streams.first_line_scoring_job(spark, str(tmp_path)).collect()}
    firsts = count_jobs.first_per_batch(spark, tables_dir).selectExpr("concat(unix_millis(batch_time), ' ms')", "line")
    assert logged == {tuple(r) for r in firsts.collect()}


def test_model_key_of_a_uri_is_the_same_everywhere(tmp_path, monkeypatch):
    key = session.input_key("hdfs://nn/data/tweets")
    monkeypatch.chdir(tmp_path)
    assert session.input_key("hdfs://nn/data/tweets/") == key


def test_a_damaged_model_raises_an_error(spark, parts, monkeypatch):
    path = training_jobs.logistic_model_path(spark, parts + "/damaged")
    spark.range(1).write.mode("overwrite").parquet(path)  # made up: a folder that holds no model
    monkeypatch.setattr(training_jobs, "train_logistic", lambda *a: pytest.fail("trained again"))
    with pytest.raises(Exception):
        training_jobs.saved_logistic_model(spark, parts + "/damaged")
