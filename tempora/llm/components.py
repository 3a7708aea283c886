"""Connected components of a large graph, as joins and aggregations.

Every pass lets each node adopt the smallest label in its neighbourhood and
then follows labels of labels, so that chains shrink quickly. The edges of
nodes with one common label are dropped on the way. A node with very many
edges costs a partial aggregation, never one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.shared_files import settled


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: for each node of ``edges`` (columns ``a``,
    ``b``, undirected; repeated edges and loops allowed) the smallest node
    that can be reached from it. Rows with a null end are ignored; without
    edges the result is empty.
    """
    known = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    open_edges = settled(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    parents = None
    while not open_edges.isEmpty():
        # Each larger end keeps its smallest neighbour as parent; its other
        # edges move on to that parent.
        both = open_edges.unionAll(open_edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.join(least, "a").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")).where("a != b")
        stars = settled(moved.distinct(), "stars")
        top = stars.groupBy("a").agg(F.min("b").alias("low"))
        next_edges = stars.join(top, "a").where("b != low").select("b", "low").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        tree = top.select("a", F.col("low").alias("b"))
        merged = settled(tree.unionAll(next_edges).distinct(), "edges")
        # Done when every node has one parent and no parent has a parent.
        parents = merged
        again = merged.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").unionAll(merged.alias("x").join(merged.alias("y"), F.col("x.b") == F.col("y.a"), "left_semi").select("x.a"))
        if again.isEmpty():
            break
        open_edges = merged
    if parents is None:
        return open_edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return parents.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(parents.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
