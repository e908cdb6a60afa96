"""Dense 1..n ranks over a whole table without funnelling it through one task.

A window with no partition key sorts every row in a single task.  Here the
table is range-partitioned and sorted in parallel instead; every row is tagged
with its partition and position, the tagged table is checkpointed (so both
passes below see the same assignment), the per-partition sizes (one row per
partition) give each partition's offset, and the rank is offset + position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.session import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1..n in ``order``; ``order`` must make every row distinct."""
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table: small by construction.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.select(*df.columns, (F.col("_offset") + pos + 1).alias(rank_col))


def top_rows(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank (per-partition top-k, then one merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
