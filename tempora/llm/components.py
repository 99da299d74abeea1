"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.lineage import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges(a long, b long)``.

    Returns ``node, component``, one row per node that has an edge to another
    node. Self-loops, repeated edges and null ends are ignored; an empty input
    gives an empty result.

    Randomised contraction: in every round each node moves to the neighbour
    (or itself) whose hash is smallest in that round, and the edges are
    rewritten between the nodes moved to. A constant share of the nodes
    disappears per round whatever the shape of the graph, so long chains and
    huge stars both end after a logarithmic number of rounds. All sums are
    mergeable, so a node with very many edges costs one partial row per task.
    """
    left = cut(edges.select("a", "b").where("a <> b").distinct())
    moves: list[DataFrame] = []
    while not left.isEmpty():
        salt = F.lit(len(moves))
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            left.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        nearest = ends.groupBy("node").agg(F.min(F.struct(F.xxhash64("other", salt).alias("h"), F.col("other").alias("to"))).alias("best"))
        own = F.struct(F.xxhash64("node", salt).alias("h"), F.col("node").alias("to"))
        move = cut(nearest.select("node", F.least(own, "best")["to"].alias("to")))
        moves.append(move)
        a, b = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        left = cut(left.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = moves[-1].toDF("node", "root")
    for move in reversed(moves[:-1]):
        above = root.toDF("to", "root")
        root = move.join(above, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    root = cut(root)
    smallest = root.groupBy("root").agg(F.min("node").alias("component"))
    return root.join(smallest, "root").select("node", "component")
