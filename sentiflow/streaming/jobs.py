"""Structured Streaming jobs over the line stream.

* ``start_word_count``  - running count of every word since start-up, kept in the
  query's state store (read back with ``running_word_counts``); after every
  micro-batch the ten top-ranked counts are published and shown.
* ``start_scoring``     - every line scored with a saved model and appended, with
  its batch second, to a Parquet prediction log (exactly once, through the file
  sink's commit log).
* ``start_first_line_scoring`` - a light mode that scores at most one line per
  second: only the first line of each one-second batch is scored, logged as
  three strings in headerless CSV once the second is final (event-time
  watermark, 15 minutes of lateness by default).
* ``start_preview``     - prints the first ten lines of every second of each
  micro-batch.

Each job takes its checkpoint folder as an argument; restarting with the same
folder resumes after the last committed micro-batch.  The ``(spark, tables_dir)``
functions at the end replay a landed table to its end (``availableNow``) and
return the final result.
"""

from __future__ import annotations

import sys
import uuid
from contextlib import contextmanager
from itertools import groupby
from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators.batches import batch_preview, batch_second, first_per_batch
from sentiflow.operators.counting import (line_words, rank_order, rank_within_windows,
                                         rank_words, windowed_word_counts)
from sentiflow.plans import training
from sentiflow.plans.count_jobs import RANK_WORDS_SQL
from sentiflow.plans.training_jobs import saved_logistic_model
from sentiflow.session import fresh_path, path_exists
from sentiflow.sources import tables
from sentiflow.sources.line_stream import LINE_SCHEMA, read_landed_table, read_line_stream

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVERY_SECOND = {"processingTime": "1 second"}
TO_THE_END = {"availableNow": True}
# A lateness that no line exceeds: nothing is final before the end of a replay.
UNTIL_THE_END = "365000 days"
# CSV settings of the prediction log: keep text exactly (outer spaces, empty lines),
# quote with doubled quotes, let quoted fields hold carriage returns.
LOG_CSV_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false", "escape": '"', "multiLine": "true",
                   "nullValue": "\u0000"}
LOG_SCHEMA = "Time STRING, Text STRING, Sentiment STRING"


def _stderr(text: str) -> None:
    print(text, file=sys.stderr, flush=True)


def _format_rows(title: str, rows) -> str:
    return "\n".join([title] + [str(tuple(r)) for r in rows])


@contextmanager
def state_partitions_of(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions, leaving the session as it was.

    A streaming query copies the session's settings when it starts, and its
    stateful operators keep their partition count for the life of the checkpoint.
    State goes to RocksDB on local disk whatever the session says: one counter for
    each word, forever, is too much for the JVM heap.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE}
    if n is not None:
        wanted["spark.sql.shuffle.partitions"] = str(n)
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# ---------------------------------------------------------------- running word count

def start_word_count(lines: DataFrame, top_dir: str, checkpoint_dir: str,
                     trigger: dict | None = None, top: int = 10,
                     show: Callable[[str], None] | None = _stderr,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Count the words of every line since start-up; never expire a word.

    The state store holds one counter per word (read it with
    ``running_word_counts``).  The query runs in update mode, so a micro-batch
    only carries the words it changed.  Counts never decrease, so the new top
    ``top`` is found among the previous top and the changed words alone; it is
    written to ``top_dir/epoch=<n>/<attempt>`` (a new folder per attempt, so a
    replayed micro-batch never overwrites anything) and shown.
    """
    counts = line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch.select("word", "count")
        # Every micro-batch publishes, so the one before it has the top words so far.
        earlier = completed_attempt(spark, f"{top_dir}/epoch={epoch_id - 1}")
        if earlier:
            candidates = candidates.unionByName(spark.read.parquet(earlier).select("word", "count"))
        best = (candidates.groupBy("word").agg(F.max("count").alias("count"))
                .orderBy(*rank_order()).limit(top).collect())
        ranked = spark.createDataFrame([(i + 1, r.word, r["count"]) for i, r in enumerate(best)],
                                       "rank BIGINT, word STRING, count BIGINT")
        ranked.coalesce(1).write.parquet(f"{top_dir}/epoch={epoch_id}/{uuid.uuid4().hex}")
        if show is not None:
            show(_format_rows(f"running word counts after batch {epoch_id}:", best))

    with state_partitions_of(lines.sparkSession, state_partitions):
        return (counts.writeStream.outputMode("update").foreachBatch(publish)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or EVERY_SECOND)).start())


def running_word_counts(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """word, count: the running counts held in the word-count query's state store."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def latest_top_words(spark: SparkSession, top_dir: str) -> DataFrame:
    """rank, word, count: the top words published after the latest micro-batch."""
    epochs = completed_epochs(spark, top_dir)
    if not epochs:
        return spark.createDataFrame([], "rank BIGINT, word STRING, count BIGINT")
    return spark.read.parquet(epochs[max(epochs)])


def child_folders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def completed_attempt(spark: SparkSession, epoch_dir: str) -> str | None:
    """One fully written attempt folder of an epoch, or None."""
    return min((a for a in child_folders(spark, epoch_dir) if _committed(spark, a)), default=None)


def completed_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    """epoch -> one fully written attempt folder below ``root/epoch=<n>/``."""
    out = {}
    for epoch_dir in child_folders(spark, root):
        name = epoch_dir.rstrip("/").rsplit("/", 1)[-1]
        if not name.startswith("epoch="):
            continue
        done = completed_attempt(spark, epoch_dir)
        if done:
            out[int(name.split("=", 1)[1])] = done
    return out


def start_windowed_top_words(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None, window: str = "1 minute",
                             lateness: str = "15 minutes", k: int = 10,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Publish the ``k`` most frequent words of every ``window`` once the window is final.

    Counts per (window, word) are kept in state until the event-time watermark
    (latest ``received_at`` minus ``lateness``) passes the window's end; append
    mode then emits each final window whole, once, so it is ranked in its
    micro-batch and written to ``out_dir/epoch=<n>/<attempt>``.
    """
    counts = windowed_word_counts(lines.withWatermark("received_at", lateness), window)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        rank_within_windows(batch, k).write.parquet(f"{out_dir}/epoch={epoch_id}/{uuid.uuid4().hex}")

    with state_partitions_of(lines.sparkSession, state_partitions):
        return (counts.writeStream.outputMode("append").foreachBatch(publish)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or EVERY_SECOND)).start())


def read_windowed_top_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """window_start, rank, word, count of every window published so far."""
    done = list(completed_epochs(spark, out_dir).values())
    if not done:
        return spark.createDataFrame([], "window_start TIMESTAMP, rank BIGINT, word STRING, count BIGINT")
    return spark.read.parquet(*done)


# ---------------------------------------------------------------- scoring

def scored_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """batch_time, line_id, text (as received), prediction for every line."""
    stamped = lines.select(batch_second().alias("batch_time"), "line_id",
                           F.col("line").alias("text"))
    return training.predict_text(model, stamped, "text", ["batch_time", "line_id", "text"])


def start_scoring(lines: DataFrame, model: PipelineModel, log_dir: str, checkpoint_dir: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append every scored line to a Parquet log; the model is loaded once by the caller."""
    return (scored_lines(lines, model).writeStream.format("parquet").outputMode("append")
            .option("path", log_dir).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or EVERY_SECOND)).start())


def predict_untrimmed(model: PipelineModel, df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Score ``text_col`` as it is, skipping the model's leading trim stage."""
    stages = model.stages[1:]
    out = PipelineModel(stages=stages).transform(df.withColumn("clean_text", F.col(text_col)))
    return out.select(*keep, F.col(training.PREDICTION).alias("prediction"))


def format_log_rows(scored: DataFrame) -> DataFrame:
    """Time, Text, Sentiment as strings: '<epoch millis> ms', the line, '[<class>]'."""
    return scored.select(
        F.concat(F.unix_millis("batch_time").cast("string"), F.lit(" ms")).alias("Time"),
        F.col("line").alias("Text"),
        F.concat(F.lit("["), F.col("prediction").cast("string"), F.lit("]")).alias("Sentiment"))


def first_lines(lines: DataFrame) -> DataFrame:
    """batch_time, line: the first line (smallest received_at, line_id) of every second."""
    return first_per_batch(lines).select("batch_time", "line")


def _log_first_lines(model: PipelineModel, firsts: DataFrame, folder: str) -> None:
    scored = predict_untrimmed(model, firsts, "line", ["batch_time", "line"])
    format_log_rows(scored).write.options(**LOG_CSV_OPTIONS).csv(folder)


def start_first_line_scoring(lines: DataFrame, model: PipelineModel, log_dir: str,
                             checkpoint_dir: str, trigger: dict | None = None,
                             lateness: str = "15 minutes",
                             state_partitions: int | None = None) -> StreamingQuery:
    """Score only the first line of each second and append it to a headerless CSV log.

    A second is final once the event-time watermark (the latest ``received_at``
    seen minus ``lateness``) has passed it; the windowed aggregate then emits it
    exactly once (append mode), so every second is logged once, with the first
    line among all its rows, late ones included.  Micro-batches that finalize no
    second write nothing; a replayed micro-batch writes a new attempt folder and
    readers take one completed attempt per epoch.
    """
    first = F.min_by(F.struct("line_id", "line"), F.struct("received_at", "line_id"))
    finals = (lines.withWatermark("received_at", lateness)
              .groupBy(F.window("received_at", "1 second")).agg(first.alias("f"))
              .select(F.col("window.start").alias("batch_time"), F.col("f.line").alias("line")))

    def log_batch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        _log_first_lines(model, batch, f"{log_dir}/epoch={epoch_id}/{uuid.uuid4().hex}")

    with state_partitions_of(lines.sparkSession, state_partitions):
        return (finals.writeStream.outputMode("append").foreachBatch(log_batch)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or EVERY_SECOND)).start())


def open_first_lines(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """line_id, received_at, line: the first line so far of every second that is not final yet."""
    if not path_exists(spark, f"{checkpoint_dir}/commits/0"):
        return spark.createDataFrame([], LINE_SCHEMA)
    state = spark.read.format("statestore").load(checkpoint_dir)
    return state.select("value.extremumOrdering.line_id", "value.extremumOrdering.received_at",
                        "value.valueWithExtremumOrdering.line")


def flush_first_lines(spark: SparkSession, lines: DataFrame, model: PipelineModel,
                      log_dir: str) -> None:
    """At the end of a finite replay, log the seconds the watermark has not released yet.

    The replayed input is complete, so those seconds are final too; their first ``lines``
    are appended once, in a ``final/<attempt>`` folder of their own (never an epoch
    folder a resumed stream could reuse).
    Seconds already in the log, from the stream or an earlier flush, are skipped.
    """
    logged = read_first_line_log(spark, log_dir).select("Time")
    stamp = F.concat(F.unix_millis("batch_time").cast("string"), F.lit(" ms"))
    pending = first_lines(lines).join(logged, stamp == F.col("Time"), "left_anti")
    if not pending.isEmpty():
        _log_first_lines(model, pending, f"{log_dir}/final/{uuid.uuid4().hex}")


def completed_first_line_logs(spark: SparkSession, log_dir: str) -> list[str]:
    """Every fully written folder of the log: stream epochs and final flushes."""
    done = list(completed_epochs(spark, log_dir).values())
    return done + [f for f in child_folders(spark, f"{log_dir}/final") if _committed(spark, f)]


def read_log_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Time, Text, Sentiment of some folders of the log, with every line exactly as it was received."""
    if not folders:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).options(**LOG_CSV_OPTIONS).csv(folders)


def read_first_line_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Time, Text, Sentiment of every logged batch."""
    return read_log_folders(spark, completed_first_line_logs(spark, log_dir))


def start_preview(lines: DataFrame, checkpoint_dir: str, trigger: dict | None = None,
                  n: int = 10, show: Callable[[str], None] = _stderr) -> StreamingQuery:
    """Show the first ``n`` lines of every second in each micro-batch.

    The lines are fetched a partition at a time, so a backlog of many seconds does not
    gather in the driver.
    """
    def preview(batch: DataFrame, epoch_id: int) -> None:
        rows = batch_preview(batch, n).orderBy("batch_time", "pos").toLocalIterator()
        for second, lines_of_second in groupby(rows, key=lambda row: row.batch_time):
            show(_format_rows(f"lines of batch {epoch_id}, {second}:", lines_of_second))

    return (lines.writeStream.foreachBatch(preview).option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or EVERY_SECOND)).start())


def start_stream_job(spark: SparkSession, lines_folder: str, model_path: str, out_root: str,
                     trigger: dict | None = None, show: Callable[[str], None] = _stderr
                     ) -> list[StreamingQuery]:
    """Run the application's live mode: preview, running count and scoring of one line stream.

    The model is loaded once, before the streams start.  Each query reads the
    landed line files itself (a file source replays, unlike a socket) and keeps
    its own checkpoint below ``out_root``, so each resumes on its own after a stop.
    """
    model = training.load_model(model_path)

    def lines() -> DataFrame:
        return read_line_stream(spark, lines_folder)

    return [
        start_preview(lines(), f"{out_root}/preview/checkpoint", trigger, show=show),
        start_word_count(lines(), f"{out_root}/word_count/top",
                         f"{out_root}/word_count/checkpoint", trigger, show=show),
        start_scoring(lines(), model, f"{out_root}/scoring/log", f"{out_root}/scoring/checkpoint",
                      trigger),
    ]


# ---------------------------------------------------------------- replays of a landed table
#
# Each replay keeps its checkpoint and output in ``work_dir``, by default a new folder.
# Called again with the folder of a replay that was stopped, it goes on where that one ended.

def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed_table(spark, tables.table_path(tables_dir, tables.TWEET_LINES))


def stream_preview(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                   show: Callable[[str], None] = _stderr) -> DataFrame:
    """batch_time, pos, line_id, line: the first ten lines of every second, each shown as its batch completes."""
    out = work_dir or fresh_path(spark, "streams", "preview")
    run_to_end(start_preview(landed_lines(spark, tables_dir), f"{out}/checkpoint", TO_THE_END, show=show))
    return batch_preview(tables.tweet_lines(spark, tables_dir), 10)


def line_stream_source(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """line_id, received_at, line of every landed row, read through the streaming source."""
    out = work_dir or fresh_path(spark, "streams", "lines")
    query = (landed_lines(spark, tables_dir).writeStream.format("parquet").option("path", f"{out}/data")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(**TO_THE_END).start())
    run_to_end(query)
    return spark.read.schema("line_id BIGINT, received_at TIMESTAMP, line STRING").parquet(f"{out}/data")


def stream_word_count_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """word, count, rank after the whole landed stream went through the running count."""
    out = work_dir or fresh_path(spark, "streams", "word_count")
    query = start_word_count(landed_lines(spark, tables_dir), f"{out}/top", f"{out}/checkpoint",
                             TO_THE_END, state_partitions=spark.sparkContext.defaultParallelism)
    run_to_end(query)
    return rank_words(running_word_counts(spark, f"{out}/checkpoint"))


def stream_scoring_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """batch_time, line_id, text, prediction of every landed row, from the prediction log."""
    model = saved_logistic_model(spark, tables_dir)
    out = work_dir or fresh_path(spark, "streams", "scoring")
    query = start_scoring(landed_lines(spark, tables_dir), model, f"{out}/log", f"{out}/checkpoint",
                          TO_THE_END)
    run_to_end(query)
    return spark.read.schema("batch_time TIMESTAMP, line_id BIGINT, text STRING, "
                             "prediction DOUBLE").parquet(f"{out}/log")


def replay_first_lines(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Log the first line of every second of the landed stream below ``out``; returns the log's folder.

    The part files of a landed table may hold any seconds in any order, so no second is
    final before the last file is read.  Until then the query's state keeps one line for
    each second.
    """
    model = saved_logistic_model(spark, tables_dir)
    query = start_first_line_scoring(landed_lines(spark, tables_dir), model, f"{out}/log",
                                     f"{out}/checkpoint", TO_THE_END, lateness=UNTIL_THE_END,
                                     state_partitions=spark.sparkContext.defaultParallelism)
    run_to_end(query)
    flush_first_lines(spark, open_first_lines(spark, f"{out}/checkpoint"), model, f"{out}/log")
    return f"{out}/log"


def first_line_scoring_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Time, Text, Sentiment: the first line of every second, scored and logged as strings."""
    out = work_dir or fresh_path(spark, "streams", "first_line")
    return read_first_line_log(spark, replay_first_lines(spark, tables_dir, out))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LINE_STREAM_SOURCE_SQL = "SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at, line FROM tweet_lines"

STREAM_WORD_COUNT_SQL = RANK_WORDS_SQL
