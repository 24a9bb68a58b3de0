"""Connected components of a graph given by its links, by joins that keep every group spread out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmaker.operators.stage import materialize, spread


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node reachable from each node: node, component.

    ``links`` has integer columns a and b, in any direction; repeated links and a = b are harmless.
    Nodes without a link to another node are left out. In every round each node hands its
    neighbours above it, then those below it, to its smallest neighbour. This never splits a
    component, shortens all paths by a constant factor and ends in stars around the smallest nodes.
    The links stay as many as they were, and none of it passes through the driver.
    """
    links = materialize(links.filter("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), name)
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        upper = both.join(spread(least), "a").filter("b > a").selectExpr("b a", "least b").distinct()
        upper = materialize(upper, name)
        least = upper.groupBy("a").agg(F.min("b").alias("least"))
        lower = upper.join(spread(least), "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        links = materialize(lower.select("col.*").filter("a <> b").distinct(), name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.selectExpr("a node", "b component").union(links.selectExpr("b", "b").distinct())
        state = now
