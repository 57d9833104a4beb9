"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is its component's smallest node.

    Each pass hangs neighbours below the smallest node that they know of (large
    star), then joins rivals for one node (small star), until nothing moves. A
    node with very many links is reduced by partial minima and joins, never
    gathered in one place. Links from a node to itself, or with a null end, are ignored.
    """
    tree = (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .distinct())
    before = None
    while True:
        both = tree.union(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        rivals = large.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        tree = stored(rivals.union(lowest).distinct(), "components")
        after = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return tree.union(tree.select(F.col("root").alias("node"), "root").distinct())
