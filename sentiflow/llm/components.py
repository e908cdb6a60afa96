"""Connected components of a large graph, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex that has an edge: ``vertex``, ``root`` (its smallest vertex).

    ``edges`` has two columns ``a`` and ``b`` of one comparable type, in any
    direction, repeats and loops allowed; no edges give no rows.  Each round hangs
    all neighbours of a vertex on the smallest of them, first the larger ones, then
    the smaller ones, until every component is a star; the number of rounds grows
    with the logarithm of the longest path.  A vertex with very many neighbours is
    reduced before it is shuffled, and every round is cut off by a checkpoint.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = _lowest(larger)
        smaller = larger.join(lowest, "a").where("b <> low").select("b", "low")
        edges = materialize(lowest.union(smaller).toDF("a", "b").distinct())
    return (edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
            .union(edges.select("b", "b").distinct()))
