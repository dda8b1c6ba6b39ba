"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is
a group-by and a join, the number of rounds grows with the logarithm of the
component size, and each node ends up linked to the least node of its
component.  Minimums are aggregates, so a node of huge degree costs one
partial aggregate per task rather than one task.  Each round's edges are
checkpointed to cut the lineage.  Every join has a row per node on both sides,
so all are merge joins: a broadcast would gather the nodes in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Upper bound on rounds; each round at least halves a path's length.
MAX_ROUNDS = 64


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the least node around ``u``."""
    both = _both_directions(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn(
        "m", F.least("m", "u"))
    return (both.join(low.hint("merge"), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the least of them."""
    down = (_both_directions(edges).where(F.col("v") <= F.col("u")))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         checkpoint: bool = True) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``u``, ``v``).

    ``component`` is the least node (in the column's ordering) of the node's
    component; self-loops and repeated edges are allowed.
    """
    edges = edges.select("u", "v").distinct()
    if checkpoint:
        edges = edges.checkpoint()
    current = edges.where(F.col("u") != F.col("v"))
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current))
        if checkpoint:
            nxt = nxt.checkpoint()
        # both edge sets are distinct, so equal sizes and no new edge mean no change
        same = (nxt.count() == current.count()
                and nxt.exceptAll(current).limit(1).count() == 0)
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # after convergence every edge joins a node to its component's least node
    nodes = _both_directions(edges).select(F.col("u").alias("node")).distinct()
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels.hint("merge"), "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
