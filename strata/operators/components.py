"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Point every node and its neighbours at the least of them."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))


def components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the least node reachable) for the nodes of ``edges``.

    ``edges`` has two columns of one ordered type; direction, repeats and loops
    do not matter, and edges with a null end are ignored.  Each step lets the
    neighbours of a node point at the least of them, which shortens every path,
    so a few steps suffice for long chains.  Hot nodes are pre-aggregated, and
    each step is kept in the shared checkpoint folder.
    """
    edges = materialize(edges.toDF("a", "b").where("a <> b").distinct())
    known = None
    while True:
        edges = materialize(_point_to_least(edges).where("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
