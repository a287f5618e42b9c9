"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.storage import staged


def _both_ways(links: DataFrame) -> DataFrame:
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.unionByName(turned)


def _link_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links of its neighbours to its smallest neighbour.

    With ``larger_only`` the node's larger neighbours move (large star), else
    its smaller ones and the node itself (small star).
    """
    if larger_only:
        sides = _both_ways(links)
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.withColumn("low", F.least("a", "low"))
    joined = sides.join(lowest, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; order
    and repeats do not matter, rows with a null or equal ends are ignored.
    Returns ``node`` and ``component`` for every node with a link to another
    (no rows for no links). Alternates large-star and small-star steps, which
    end after a number of rounds that grows with the logarithm of the number
    of nodes; each round is stored, so the plan stays short and a lost
    executor repeats one round at most.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct()
    links, before = staged(links, "links"), None
    while True:
        state = links.agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(38,0)")).alias("h"),
        ).first()
        if state == before or state.n == 0:
            break
        before = state
        links = staged(_link_to_smallest(_link_to_smallest(links, True), False), "links")
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    roots = ends.select(F.col("component").alias("node"), "component").distinct()
    return ends.unionByName(roots)
