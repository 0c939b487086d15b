"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import cut_lineage


def to_the_end(pointers: DataFrame) -> DataFrame:
    """``pointers(old, new)``, each going on from where it leads until it ends."""
    while True:
        beyond = pointers.select(F.col("old").alias("new"), F.col("new").alias("next")).where("new != next")
        further = cut_lineage(pointers.join(beyond, "new", "left").select("old", "new", "next"))
        if further.where("next is not null").isEmpty():
            return pointers
        pointers = further.select("old", F.coalesce("next", "new").alias("new"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to one node of its component: (node, root).

    Each round points every node to its smallest neighbour (or itself), follows
    these pointers to their ends, twice as far in each step, and renames the
    nodes accordingly.  Edges that have closed go, so the graph shrinks until
    none is left; a chain of any length takes one round.
    """
    edges = cut_lineage(edges.where("a != b").distinct())
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    roots = roots.withColumn("root", F.col("node"))
    while not edges.isEmpty():
        parents = cut_lineage(
            edges.union(edges.select("b", "a"))
            .groupBy("a")
            .agg(F.min("b").alias("b"))
            .select(F.col("a").alias("old"), F.least("a", "b").alias("new"))
        )
        parents = to_the_end(parents)
        roots = cut_lineage(
            roots.join(parents, F.col("root") == F.col("old"), "left").select(
                "node", F.coalesce("new", "root").alias("root")
            )
        )
        left = parents.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = parents.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        edges = cut_lineage(
            edges.join(left, "a")
            .join(right, "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .where("a != b")
            .distinct()
        )
    return roots
