"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlake.llm.storage import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node it sees."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.filter("b < a")
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.filter("b > a") if large else near
    tied = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        tied = tied.unionByName(least.select("a", F.col("least").alias("b")))
    return tied.filter("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) that isn't the smallest of its component: (node, root).

    The number of rounds grows with the logarithm of the longest chain. No node's
    neighbours are gathered in one place: each round is made of minima and joins.
    """
    edges = stored(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        edges = stored(_stars(_stars(edges, large=True), large=False), "edges")
