"""Connected components of a link graph as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: columns ``node`` and ``component``.

    ``links`` has two long columns of node ids; direction, repeats and self-links don't matter, and
    nodes without links, as well as the smallest node of each component, have no row in the result.

    Each node keeps its smallest neighbour as parent, its other smaller neighbours hook on to that
    parent, and parents are replaced by their own parents, until every node points at its root.  A
    root with a large share of all nodes is only ever the smaller end of a link, where joins read
    stored tables and adaptive execution can split it.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below"))
        .distinct()
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("below").alias("parent"), F.count("*").alias("n")), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        moved = parents.join(above, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("below"), F.col("grandparent").isNotNull().alias("moved")
        )
        hooked = (
            edges.join(parents.where("n > 1"), "node")
            .where("below != parent")
            .select(F.col("below").alias("node"), F.col("parent").alias("below"), F.lit(True).alias("moved"))
        )
        edges = materialize(moved.union(hooked).groupBy("node", "below").agg(F.max("moved").alias("moved")), "links")
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("below").alias("component"))
        edges = edges.drop("moved")
