"""Joins of the link index ``links`` (link_id, link_key, source, target) to
``link_values`` (id, value) on link_key = id.

The two key columns have different names and both are kept; null keys never
match. Spark picks the physical join from table statistics (a broadcast hash
join while one side is small, sort-merge beyond that).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators.components import connected_components
from rowcraft.operators.joins import key_join, pair_join
from rowcraft.operators.page_rank import page_ranks
from rowcraft.sources.tables import load_table

_COLUMNS = "l.link_id, l.link_key, l.source, l.target, v.id, v.value"

LINK_JOIN_INNER_SQL = f"SELECT {_COLUMNS} FROM links l JOIN link_values v ON l.link_key = v.id"
LINK_JOIN_FULL_OUTER_SQL = (
    f"SELECT {_COLUMNS} FROM links l FULL OUTER JOIN link_values v ON l.link_key = v.id")
LINK_JOIN_LEFT_OUTER_SQL = f"SELECT {_COLUMNS} FROM links l LEFT JOIN link_values v ON l.link_key = v.id"
LINK_JOIN_RIGHT_OUTER_SQL = f"SELECT {_COLUMNS} FROM links l RIGHT JOIN link_values v ON l.link_key = v.id"
LINK_JOIN_LEFT_SEMI_SQL = """
SELECT l.link_id, l.link_key, l.source, l.target FROM links l
WHERE EXISTS (SELECT 1 FROM link_values v WHERE v.id = l.link_key)
"""
LINK_PAIRS_SQL = """
SELECT {'link_id': l.link_id, 'link_key': l.link_key, 'source': l.source, 'target': l.target} AS _1,
       {'id': v.id, 'value': v.value} AS _2
FROM links l JOIN link_values v ON l.link_key = v.id
"""


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "links"), load_table(spark, data_dir, "link_values")


def link_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """``links`` joined to ``link_values`` on link_key = id with the join type ``how``."""
    links, values = _sides(spark, data_dir)
    return key_join(links, values, "link_key", "id", how)


def link_join_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of ``links`` and ``link_values`` on link_key = id."""
    return link_join(spark, data_dir, "inner")


def link_join_full_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of ``links`` and ``link_values`` on link_key = id."""
    return link_join(spark, data_dir, "full_outer")


def link_join_left_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left outer join of ``links`` and ``link_values`` on link_key = id."""
    return link_join(spark, data_dir, "left_outer")


def link_join_right_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right outer join of ``links`` and ``link_values`` on link_key = id."""
    return link_join(spark, data_dir, "right_outer")


def link_join_left_semi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``links`` rows with at least one value row, each once."""
    return link_join(spark, data_dir, "left_semi")


def link_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching ``links`` and ``link_values`` rows as record pairs."""
    links, values = _sides(spark, data_dir)
    return pair_join(links, values, "link_key", "id", "inner")


def link_clusters(links: DataFrame) -> DataFrame:
    """(node, cluster, cluster_size) for every page that a link names.

    Pages belong to one cluster if links connect them, over any number of
    steps and in either direction. The cluster is named by its smallest page.
    """
    nodes = links.select(F.explode(F.array("source", "target")).alias("page")).where("page is not null").distinct()
    named = connected_components(links.select(F.col("source").alias("a"), F.col("target").alias("b")))
    placed = nodes.join(named, nodes["page"] == named["node"], "left").select(
        F.col("page").alias("node"), F.coalesce("component", "page").alias("cluster"))
    return placed.join(placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster").select(
        "node", "cluster", "cluster_size")


def link_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of connected pages in ``links``."""
    return link_clusters(load_table(spark, data_dir, "links"))


def link_page_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every page that ``links`` names, by the links of other well-linked pages."""
    return page_ranks(load_table(spark, data_dir, "links"))
