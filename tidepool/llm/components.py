"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import written


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest node around it."""
    both = links.select("high", "low").union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return both.filter("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node that has a link.

    ``links`` has two columns of one orderable type.  Links to oneself and links with a null are ignored,
    repeated links count once, and nodes without a link do not appear.  Large-star and small-star steps
    alternate until the links stop changing; each round is a few joins and aggregations over the links,
    so neither a long chain nor a hub with most of the nodes has to fit into one task.
    """
    a, b = links.columns
    oriented = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current = written(oriented.distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        current = written(_small_star(_large_star(current).distinct()).distinct(), "links")

