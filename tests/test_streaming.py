import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sentiflow.plans import training
from sentiflow.sources.line_stream import read_line_stream
from sentiflow.streaming import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BATCHES = [["Good day", "good  night"], ["bad day ", "GOOD!"]]


def land(folder, index):
    """Land one made-up batch of lines as a Parquet file."""
    lines = BATCHES[index]
    table = pa.table({
        "line_id": pa.array([index * 10 + i for i in range(len(lines))], pa.int64()),
        "received_at": pa.array([T0 + dt.timedelta(seconds=index, milliseconds=100 * (i + 1))
                                 for i in range(len(lines))], pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines, pa.string()),
    })
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"lines-{index}.parquet")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def counts(spark, checkpoint):
    return {r.word: r["count"] for r in jobs.running_word_counts(spark, checkpoint).collect()}


def top(spark, top_dir):
    return [(r["rank"], r.word, r["count"]) for r in jobs.latest_top_words(spark, top_dir).orderBy("rank").collect()]


def test_word_count_survives_restart(spark, tmp_path):
    src, tops, ckpt = tmp_path / "lines", str(tmp_path / "top"), str(tmp_path / "ckpt")
    land(src, 0)
    run(jobs.start_word_count(read_line_stream(spark, str(src)), tops, ckpt, jobs.TO_THE_END,
                              show=None))
    assert counts(spark, ckpt) == {"good": 2, "": 1, "day": 1, "night": 1}
    assert top(spark, tops) == [(1, "good", 2), (2, "", 1), (3, "day", 1), (4, "night", 1)]
    land(src, 1)
    run(jobs.start_word_count(read_line_stream(spark, str(src)), tops, ckpt, jobs.TO_THE_END,
                              show=None))
    after = counts(spark, ckpt)
    assert after == {"day": 2, "good": 2, "": 1, "bad": 1, "good!": 1, "night": 1}
    assert top(spark, tops) == [(1, "day", 2), (2, "good", 2), (3, "", 1), (4, "bad", 1),
                                (5, "good!", 1), (6, "night", 1)]
    epochs = len(jobs.completed_epochs(spark, tops))
    run(jobs.start_word_count(read_line_stream(spark, str(src)), tops, ckpt, jobs.TO_THE_END,
                              show=None))
    assert len(jobs.completed_epochs(spark, tops)) == epochs
    assert counts(spark, ckpt) == after


@pytest.fixture(scope="module")
def model(spark):
    # Made-up training rows: 'good' marks class 1.
    rows = [(1.0, f"good day {i}") if i % 2 else (0.0, f"bad day {i}") for i in range(200)]
    result = training.fit_and_evaluate(spark.createDataFrame(rows, "label double, text string"),
                                       training.Preset(
                                           "tree", 80, 1, 100, training.decision_tree))
    result.release()
    return result.model


def test_scoring_log_is_exactly_once(spark, tmp_path, model):
    src, log, ckpt = tmp_path / "lines", str(tmp_path / "log"), str(tmp_path / "ckpt")
    land(src, 0)
    run(jobs.start_scoring(read_line_stream(spark, str(src)), model, log, ckpt, jobs.TO_THE_END))
    land(src, 1)
    for _ in range(2):
        run(jobs.start_scoring(read_line_stream(spark, str(src)), model, log, ckpt, jobs.TO_THE_END))
    rows = spark.read.parquet(log).collect()
    assert sorted(r.text for r in rows) == sorted(BATCHES[0] + BATCHES[1])
    assert len({r.batch_time for r in rows}) == 2
    pred = {r.text: r.prediction for r in rows}
    assert pred["bad day "] == 0.0 and pred["Good day"] == 1.0


def test_first_line_scoring(spark, tmp_path, model):
    src, log, ckpt = tmp_path / "lines", str(tmp_path / "log"), str(tmp_path / "ckpt")
    land(src, 0)
    land(src, 1)
    for _ in range(2):
        run(jobs.start_first_line_scoring(read_line_stream(spark, str(src), max_bytes_per_trigger=1),
                                          model, log, ckpt, jobs.TO_THE_END, lateness="0 seconds"))
    streamed = [tuple(r) for r in jobs.read_first_line_log(spark, log).collect()]
    assert streamed == [("1704067200000 ms", "Good day", "[1.0]")]
    for _ in range(2):
        jobs.flush_first_lines(spark, spark.read.parquet(str(src)), model, log)
    rows = sorted(tuple(r) for r in jobs.read_first_line_log(spark, log).collect())
    assert rows == [("1704067200000 ms", "Good day", "[1.0]"), ("1704067201000 ms", "bad day ", "[0.0]")]


def test_first_line_waits_for_late_rows(spark, tmp_path, model):
    src, log, ckpt = tmp_path / "lines", str(tmp_path / "log"), str(tmp_path / "ckpt")
    land(src, 1)
    land(src, 0)  # lands later but was received earlier
    run(jobs.start_first_line_scoring(read_line_stream(spark, str(src), max_bytes_per_trigger=1),
                                      model, log, ckpt, jobs.TO_THE_END, lateness="5 seconds"))
    assert jobs.read_first_line_log(spark, log).count() == 0
    jobs.flush_first_lines(spark, spark.read.parquet(str(src)), model, log)
    texts = sorted(r.Text for r in jobs.read_first_line_log(spark, log).collect())
    assert texts == ["Good day", "bad day "]


def test_stream_job_runs_all_three(spark, tmp_path, model):
    src, out = tmp_path / "lines", str(tmp_path / "out")
    land(src, 0)
    land(src, 1)
    training.save_model(model, str(tmp_path / "model"))
    shown = []
    for query in jobs.start_stream_job(spark, str(src), str(tmp_path / "model"), out,
                                       jobs.TO_THE_END, show=shown.append):
        run(query)
    assert counts(spark, f"{out}/word_count/checkpoint")["good"] == 2
    assert spark.read.parquet(f"{out}/scoring/log").count() == 4
    assert any("Good day" in s for s in shown)


def test_windowed_top_words_publishes_final_windows(spark, tmp_path):
    src, out, ckpt = tmp_path / "lines", str(tmp_path / "top"), str(tmp_path / "ckpt")
    land(src, 0)
    land(src, 1)
    for _ in range(2):
        run(jobs.start_windowed_top_words(read_line_stream(spark, str(src), max_bytes_per_trigger=1),
                                          out, ckpt, jobs.TO_THE_END, window="1 second",
                                          lateness="0 seconds"))
    rows = sorted((r["rank"], r.word, r["count"]) for r in jobs.read_windowed_top_words(spark, out).collect())
    assert rows == [(1, "good", 2), (2, "", 1), (3, "day", 1), (4, "night", 1)]
