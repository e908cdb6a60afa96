"""The line stream.

Lines are landed as Parquet files (line_id, received_at, line) and read back as
a Structured Streaming source.  The file source records which files each
micro-batch took in the query's checkpoint, so a stopped job resumes after the
last processed file, neither skipping nor repeating a line, and a landed stream
can be replayed from the start with a new checkpoint.  Files are taken oldest
first, so lines arrive in landing order.

A TCP socket source is also offered for live text; it cannot replay, and each streaming query opens its own connection, so
land its lines in files once and point the jobs at those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.session import path_status

# Files that one micro-batch reads.
MAX_BYTES_PER_TRIGGER = 8 << 30
LINE_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, line STRING"


def read_line_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Stream the landed line files in ``folder`` (only names matching ``file_pattern``).

    A micro-batch takes about ``max_bytes_per_trigger`` of files, so a backlog is
    worked off in steps that each keep their progress.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger)).parquet(folder)


def read_landed_table(spark: SparkSession, path: str,
                      max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Stream a landed table from its start, be it one Parquet file or a folder of part files."""
    status = path_status(spark, path)
    if status is None or status.isDirectory():
        return read_line_stream(spark, path, max_bytes_per_trigger=max_bytes_per_trigger)
    folder, _, name = path.rpartition("/")
    return read_line_stream(spark, folder or ".", name, max_bytes_per_trigger)


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live lines from a TCP socket, stamped on arrival (not replayable)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      F.current_timestamp().alias("received_at"),
                      F.col("value").alias("line"))
