"""Clusters of connected pages."""

from rowcraft.plans.links import link_clusters


def test_clusters_follow_chains_in_both_directions(spark):
    chain = [(f"/q/{i:03d}", f"/q/{i + 1:03d}") if i % 2 else (f"/q/{i + 1:03d}", f"/q/{i:03d}") for i in range(40)]
    others = [("/z", "/y"), ("/z", "/y"), ("/x", "/x"), ("/w", None), (None, "/v"), (None, None)]
    got = {r.node: (r.cluster, r.cluster_size)
           for r in link_clusters(spark.createDataFrame(chain + others, "source string, target string")).collect()}
    expected = {f"/q/{i:03d}": ("/q/000", 41) for i in range(41)}
    expected |= {"/z": ("/y", 2), "/y": ("/y", 2), "/x": ("/x", 1), "/w": ("/w", 1), "/v": ("/v", 1)}
    assert got == expected


def test_no_links_give_no_clusters(spark):
    assert link_clusters(spark.createDataFrame([], "source string, target string")).count() == 0
