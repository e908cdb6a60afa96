"""Tables that a stream keeps up to date for others to query.

* ``start_word_count_table`` - the running word counts.  Every micro-batch adds the words it
  changed with their new counts; now and then all changes are merged into a snapshot.
* ``start_sentiment_trend``  - lines and positive lines of every hour.

Nothing is overwritten: each micro-batch and each snapshot has a folder of its own, which
counts once it is complete.  So readers always see the state after some whole
micro-batch, also during a merge, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators.counting import line_words
from sentiflow.plans.training_jobs import saved_logistic_model
from sentiflow.session import fresh_path
from sentiflow.streaming.jobs import (EVERY_SECOND, TO_THE_END, completed_epochs, landed_lines, run_to_end,
                                      scored_lines, state_partitions_of)

COUNTS_SCHEMA = "word STRING, count BIGINT, last_seen TIMESTAMP"
TREND_SCHEMA = "hour TIMESTAMP, n_lines BIGINT, n_positive BIGINT, positive_share DOUBLE"
# Micro-batches whose changes are merged into one snapshot.
MERGE_EVERY = 20


def _write_epoch(rows: DataFrame, folder: str, epoch_id: int) -> None:
    rows.write.parquet(f"{folder}/epoch={epoch_id}/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- running word counts

def _latest_counts(rows: DataFrame) -> DataFrame:
    """Counts and times only ever grow, so of several rows for a word the largest values hold."""
    return rows.groupBy("word").agg(F.max("count").alias("count"), F.max("last_seen").alias("last_seen"))


def read_word_count_table(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    """word, count, last_seen after the latest complete micro-batch (or after micro-batch ``upto``)."""
    # Changes are listed first: a snapshot made meanwhile only holds what they hold.
    changes = completed_epochs(spark, f"{table_dir}/changes")
    newest = max(changes, default=-1) if upto is None else upto
    snapshots = {n: path for n, path in completed_epochs(spark, f"{table_dir}/snapshots").items() if n <= newest}
    since = max(snapshots, default=-1)
    folders = [path for n, path in changes.items() if since < n <= newest]
    folders += [snapshots[since]] if snapshots else []
    if not folders:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return _latest_counts(spark.read.schema(COUNTS_SCHEMA).parquet(*folders))


def merge_word_count_table(spark: SparkSession, table_dir: str, upto: int | None = None) -> None:
    """Merge all changes (up to micro-batch ``upto``) into a new snapshot, while others read the table.

    Older snapshots and changes are no longer read after that, but stay for readers that
    have begun; a rule of the store can remove them by age.
    """
    done = completed_epochs(spark, f"{table_dir}/changes")
    newest = max(done, default=None) if upto is None else upto
    if newest is not None:
        _write_epoch(read_word_count_table(spark, table_dir, newest), f"{table_dir}/snapshots", newest)


def start_word_count_table(lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None,
                           merge_every: int = MERGE_EVERY, state_partitions: int | None = None) -> StreamingQuery:
    """Count the words of all lines since the start and keep the counts as a table.

    Read it with ``read_word_count_table``.  ``last_seen`` is the latest time at which a line
    with the word was received.  Words never expire; late lines count like all others.
    """
    counts = (line_words(lines, keep=("received_at",)).groupBy("word")
              .agg(F.count(F.lit(1)).alias("count"), F.max("received_at").alias("last_seen")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, f"{table_dir}/changes", epoch_id)
        if (epoch_id + 1) % merge_every == 0:
            merge_word_count_table(batch.sparkSession, table_dir, epoch_id)

    with state_partitions_of(lines.sparkSession, state_partitions):
        return (counts.writeStream.outputMode("update").foreachBatch(publish)
                .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or EVERY_SECOND)).start())


def word_count_table_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """word, count, last_seen: the published table after the whole landed stream went through it."""
    out = work_dir or fresh_path(spark, "streams", "word_count_table")
    run_to_end(start_word_count_table(landed_lines(spark, tables_dir), f"{out}/table", f"{out}/checkpoint", TO_THE_END,
                                      state_partitions=spark.sparkContext.defaultParallelism))
    return read_word_count_table(spark, f"{out}/table")


# ---------------------------------------------------------------- mood of the stream

def hourly_sentiment(scored: DataFrame) -> DataFrame:
    """hour, n_lines, n_positive, positive_share of lines with ``batch_time`` and ``prediction``."""
    positive = F.count_if(F.col("prediction") == 1.0)
    return (scored.groupBy(F.date_trunc("hour", "batch_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_lines"), positive.alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_lines")))


def start_sentiment_trend(lines: DataFrame, model: PipelineModel, trend_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the number of lines and of positive lines of every hour, however late lines arrive.

    The state has one row for each hour, so it stays small without ever expiring; each
    micro-batch publishes all of it.
    """
    def publish(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch.coalesce(1), trend_dir, epoch_id)

    with state_partitions_of(lines.sparkSession, state_partitions):
        return (hourly_sentiment(scored_lines(lines, model)).writeStream.outputMode("complete").foreachBatch(publish)
                .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or EVERY_SECOND)).start())


def read_sentiment_trend(spark: SparkSession, trend_dir: str) -> DataFrame:
    """hour, n_lines, n_positive, positive_share after the latest complete micro-batch."""
    done = completed_epochs(spark, trend_dir)
    if not done:
        return spark.createDataFrame([], TREND_SCHEMA)
    return spark.read.schema(TREND_SCHEMA).parquet(done[max(done)])


def sentiment_trend_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """hour, n_lines, n_positive, positive_share after the whole landed stream was scored."""
    model = saved_logistic_model(spark, tables_dir)
    out = work_dir or fresh_path(spark, "streams", "trend")
    run_to_end(start_sentiment_trend(landed_lines(spark, tables_dir), model, f"{out}/trend", f"{out}/checkpoint", TO_THE_END,
                                     state_partitions=spark.sparkContext.defaultParallelism))
    return read_sentiment_trend(spark, f"{out}/trend")
