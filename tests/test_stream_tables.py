"""Tables kept by streams: the same whatever the triggers, restarts and merges."""

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import count_jobs
from sentiflow.sources.line_stream import read_landed_table
from sentiflow.streaming import jobs, log_table, tables


@pytest.fixture(scope="module")
def parts(spark, tables_dir, tmp_path_factory):
    """The small tables with the lines dealt over four files, all hours in each."""
    folder = str(tmp_path_factory.mktemp("parts"))
    spark.read.parquet(f"{tables_dir}/tweet_lines.parquet").repartition(4, "line_id").write.parquet(f"{folder}/tweet_lines.parquet")
    spark.read.parquet(f"{tables_dir}/labelled_tweets.parquet").write.parquet(f"{folder}/labelled_tweets.parquet")
    return folder


@pytest.fixture
def one_file_a_trigger(monkeypatch):
    for module in (jobs, tables):
        monkeypatch.setattr(module, "landed_lines", lambda s, t: read_landed_table(s, f"{t}/tweet_lines.parquet", 1))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_word_count_table_equals_a_batch_count(spark, tables_dir, parts, one_file_a_trigger, tmp_path):
    lines = spark.read.parquet(f"{tables_dir}/tweet_lines.parquet")
    seen = {r.word: r.seen for r in jobs.line_words(lines, keep=("received_at",)).groupBy("word")
            .agg(F.max("received_at").alias("seen")).collect()}
    expected = sorted((r.word, r["count"], seen[r.word]) for r in count_jobs.word_counts(spark, tables_dir).collect())
    out = str(tmp_path / "work")
    assert rows(tables.word_count_table_job(spark, parts, out)) == expected
    for _ in range(2):  # a merge changes nothing, and neither does a restart without new lines
        tables.merge_word_count_table(spark, f"{out}/table")
        assert rows(tables.word_count_table_job(spark, parts, out)) == expected


def test_readers_see_whole_batches_during_a_merge(spark, parts, tmp_path):
    lines = read_landed_table(spark, f"{parts}/tweet_lines.parquet", 1)
    out = str(tmp_path / "table")
    jobs.run_to_end(tables.start_word_count_table(lines, out, str(tmp_path / "cp"), jobs.TO_THE_END, merge_every=2))
    after = {n: rows(tables.read_word_count_table(spark, out, n)) for n in range(4)}
    totals = [sum(r[1] for r in after[n]) for n in range(4)]
    assert totals == sorted(set(totals)) and after[3] == rows(tables.read_word_count_table(spark, out))
    # A snapshot that is still being written, or of a batch that is not complete, is not looked at.
    spark.createDataFrame([("half", 10**9, None)], tables.COUNTS_SCHEMA).write.parquet(f"{out}/snapshots/epoch=9/x")
    (tmp_path / "table" / "snapshots" / "epoch=3").mkdir(exist_ok=True)
    assert rows(tables.read_word_count_table(spark, out)) == after[3]
    assert tables.read_word_count_table(spark, str(tmp_path / "none")).count() == 0


def test_sentiment_trend_equals_the_scoring_log(spark, tables_dir, parts, one_file_a_trigger, tmp_path):
    log = jobs.stream_scoring_job(spark, parts)
    trend = tables.sentiment_trend_job(spark, parts, str(tmp_path / "work"))
    assert rows(trend) == rows(tables.hourly_sentiment(log)) == rows(
        tables.sentiment_trend_job(spark, parts, str(tmp_path / "work")))
    totals = trend.agg(F.sum("n_lines"), F.sum("n_positive")).first()
    assert tuple(totals) == (log.count(), log.where("prediction = 1.0").count())


def test_log_table_has_every_line_as_received(spark, parts, tmp_path):
    out = str(tmp_path / "work")
    found = {(r.batch_time, r.text) for r in log_table.prediction_log_table_job(spark, parts, out).collect()}
    assert found == {(r.batch_time, r.line) for r in count_jobs.first_per_batch(spark, parts).collect()}
    loads = jobs.child_folders(spark, f"{out}/table")
    log_table.prediction_log_table_job(spark, parts, out)
    assert jobs.child_folders(spark, f"{out}/table") == loads


def test_log_table_takes_over_only_new_folders(spark, tmp_path):
    log, table = str(tmp_path / "log"), str(tmp_path / "table")
    odd = ['a,"b"', "\\", " \t x\r", "", "é\\\"", '"']  # made up: what CSV has to quote

    def write(epoch, values):
        spark.createDataFrame(values, jobs.LOG_SCHEMA).write.options(**jobs.LOG_CSV_OPTIONS).csv(f"{log}/epoch={epoch}/a")

    write(0, [(f"{i}000 ms", text, "[1.0]") for i, text in enumerate(odd)])
    assert log_table.update_log_table(spark, log, table) == 1
    write(1, [("-1 ms", "before 1970", "[0.0]"), ("soon", "no time", "[1.0]"), ("5 ms", "no class", "[2.0]")])
    assert [log_table.update_log_table(spark, log, table) for _ in range(2)] == [1, 0]
    found = log_table.read_log_table(spark, table)
    assert [r.text for r in found.where("prediction = 1").orderBy("batch_time").collect()] == odd
    earliest = found.where("prediction = 0").select(F.unix_millis("batch_time"), "text").collect()
    assert [tuple(r) for r in earliest] == [(-1, "before 1970")]
    assert {r.Text for r in log_table.read_log_rejects(spark, table).collect()} == {"no time", "no class"}
