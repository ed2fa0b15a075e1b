"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.sources.tables import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes are numbers or texts; null ends and links of a node to itself are left out.

    Every round points the neighbours of a node to the smallest among them,
    first the larger ones, then the smaller ones, until only links to the
    smallest node of each component are left. Links stay linear in number and
    are written to the shared checkpoint folder after each round.
    """
    work_dir(links.sparkSession)
    stars, state = links.filter("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct().checkpoint(), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) low")
        larger = (both.join(least, "a").filter("b > a").selectExpr("b a", "low b")
                  .union(least.filter("low < a").selectExpr("a", "low b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = (larger.join(low, "a").filter("b > low").selectExpr("b a", "low b")
                 .union(low.selectExpr("a", "low b")).distinct().checkpoint())
        now = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.selectExpr("a node", "b component").union(stars.selectExpr("b node", "b component").distinct())
        state = now
