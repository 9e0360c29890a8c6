"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``links`` has the long columns a and b, the result node and root.

    Every round hands each node to its lowest-ranked neighbour (by a hash, so
    that no order of ids is slow) and keeps only the links between different
    receivers. Links shrink geometrically, and the rounds end when none is
    left. Rounds are stored in the shared folder and composed at the end. All
    nodes of a component get the same root, which is one of its nodes.
    """
    links = stored(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    rank = lambda node: F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("node"))
    rounds = []
    while True:
        lowest = F.least(F.min(rank("b")), F.min(rank("a")))
        moved = stored(links.groupBy("a").agg(lowest.alias("low")).select(F.col("a").alias("node"), F.col("low.node").alias("root")),
                       "receivers")
        rounds.append(moved)
        left, right = moved.toDF("a", "new_a"), moved.toDF("b", "new_b")
        links = stored(links.join(left, "a").join(right, "b").where("new_a <> new_b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("root", "last")
        roots = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
