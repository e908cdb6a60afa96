"""A typed table made from the prediction log, which has one small CSV file for every few seconds.

Each load takes over the log folders that no earlier load took, and is a folder of its own
below the table: ``rows`` by UTC day, ``rejects``, and at last ``taken``, the log folders it
read.  Only with ``taken`` does a load count, so one that fails is done anew, and no row of
the log is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import fresh_path, path_exists
from sentiflow.streaming.jobs import child_folders, completed_first_line_logs, read_log_folders, replay_first_lines

TABLE_SCHEMA = "batch_time TIMESTAMP, text STRING, prediction DOUBLE"
_TIME = r"^(-?[0-9]{1,15}) ms$"
_CLASS = r"^\[([01]\.0)\]$"


def typed_log_rows(log: DataFrame) -> DataFrame:
    """``log`` (Time, Text, Sentiment) with batch_time and prediction; null where unreadable."""
    return log.select("*", F.timestamp_millis(F.regexp_extract("Time", _TIME, 1).try_cast("long")).alias("batch_time"),
                      F.regexp_extract("Sentiment", _CLASS, 1).try_cast("double").alias("prediction"))


def _loads(spark: SparkSession, table_dir: str) -> list[str]:
    return [load for load in child_folders(spark, table_dir) if path_exists(spark, f"{load}/taken/_SUCCESS")]


def read_log_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """batch_time, text, prediction of all log rows taken over so far."""
    folders = [f"{load}/rows" for load in _loads(spark, table_dir)]
    if not folders:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).option("recursiveFileLookup", "true").parquet(*folders)


def read_log_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Time, Text, Sentiment of the log rows that could not be read."""
    folders = [f"{load}/rejects" for load in _loads(spark, table_dir)]
    log_schema = "Time STRING, Text STRING, Sentiment STRING"
    return spark.read.schema(log_schema).parquet(*folders) if folders else spark.createDataFrame([], log_schema)


def update_log_table(spark: SparkSession, log_dir: str, table_dir: str) -> int:
    """Take over what the log has and the table has not; returns the number of new log folders."""
    loads = _loads(spark, table_dir)
    taken = {r.folder for r in spark.read.parquet(*[f"{load}/taken" for load in loads]).collect()} if loads else set()
    new = [folder for folder in completed_first_line_logs(spark, log_dir) if folder not in taken]
    if not new:
        return 0
    load = f"{table_dir}/{uuid.uuid4().hex}"
    rows = typed_log_rows(read_log_folders(spark, new)).persist()
    try:
        readable = F.col("batch_time").isNotNull() & F.col("prediction").isNotNull() & F.col("Text").isNotNull()
        day = F.date_trunc("day", "batch_time").cast("date")
        (rows.where(readable).select("batch_time", F.col("Text").alias("text"), "prediction", day.alias("day"))
         .repartition("day").write.partitionBy("day").parquet(f"{load}/rows"))
        rows.where(~readable).select("Time", "Text", "Sentiment").coalesce(1).write.parquet(f"{load}/rejects")
    finally:
        rows.unpersist()
    spark.createDataFrame([(folder,) for folder in new], "folder STRING").coalesce(1).write.parquet(f"{load}/taken")
    return len(new)


def prediction_log_table_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """batch_time, text, prediction: the first-line prediction log of the landed stream as a table.

    Called again with the same ``work_dir``, it adds what was logged since.
    """
    out = work_dir or fresh_path(spark, "streams", "log_table")
    log = replay_first_lines(spark, tables_dir, f"{out}/stream")
    update_log_table(spark, log, f"{out}/table")
    return read_log_table(spark, f"{out}/table")
