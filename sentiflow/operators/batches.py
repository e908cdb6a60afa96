"""One-second batches of a line stream, keyed by the second each line was received in.

A batch is the set of lines whose ``received_at`` falls in one whole UTC
second.  Only seconds holding at least one line are batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ["received_at", "line_id"]


def batch_second(ts: Column | str = "received_at") -> Column:
    """The start of the UTC second ``ts`` falls in."""
    return F.date_trunc("second", F.col(ts) if isinstance(ts, str) else ts)


def batches_with_lines(lines: DataFrame) -> DataFrame:
    """batch_time, n_lines: seconds holding lines, with their number of rows (copies included)."""
    return (lines.groupBy(batch_second().alias("batch_time"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def first_per_batch(lines: DataFrame) -> DataFrame:
    """batch_time, line_id, line of the row with the smallest (received_at, line_id) per second.

    ``min_by`` is a plain aggregate, so it is computed partially on each
    partition before the shuffle; a busy second never gathers all its rows.
    """
    first = F.min_by(F.struct("line_id", "line"), F.struct(*ARRIVAL_ORDER))
    return (lines.groupBy(batch_second().alias("batch_time")).agg(first.alias("f"))
            .select("batch_time", "f.line_id", "f.line"))


def batch_preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """batch_time, pos, line_id, line: the first ``n`` rows of every second by arrival.

    A ranking window with a limit; Spark keeps only the first ``n`` rows of each
    second per partition before the shuffle.
    """
    by_arrival = Window.partitionBy("batch_time").orderBy(*ARRIVAL_ORDER)
    return (lines.withColumn("batch_time", batch_second())
            .withColumn("pos", F.row_number().over(by_arrival).cast("bigint"))
            .where(F.col("pos") <= n)
            .select("batch_time", "pos", "line_id", "line"))
