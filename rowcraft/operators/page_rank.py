"""Page ranks of a table of links, to a stated accuracy.

The share that pages without links and random jumps give to every page is the
same for all pages. So the ranks are in proportion to a sum that needs no global
terms: every page starts with 1, and in each round a page hands ``damping`` of
what it got to the pages it links to. What still travels shrinks in each round,
and pages that nothing reaches any more drop out of the joins. Once no page
gets more than ``tolerance`` in a round, all ranks are right to that share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.sources.tables import work_dir

# Links of a page that one task handles; a page with more is dealt to several.
LINKS_PER_TASK = 100_000
ROUNDS_PER_WRITE = 6


def page_ranks(links: DataFrame, source: str = "source", target: str = "target", damping: float = 0.85,
               tolerance: float = 1e-5) -> DataFrame:
    """(page, links_in, links_out, rank) of every page that ``links`` names; the ranks sum to 1.

    Repeated links count once and a link without one of its ends is none, but
    its page is listed. Each rank is off by at most ``tolerance`` of itself.
    """
    work_dir(links.sparkSession)
    count = F.count(F.lit(1))
    pairs = links.select(F.col(source).alias("source"), F.col(target).alias("target"))
    names = pairs.select(F.explode(F.array("source", "target")).alias("page")).where("page is not null").distinct()
    pairs = pairs.dropna().distinct().checkpoint()
    outward = pairs.groupBy(F.col("source").alias("page")).agg(count.alias("links_out"))
    inward = pairs.groupBy(F.col("target").alias("page")).agg(count.alias("links_in"))
    pages = names.join(outward, "page", "left").join(inward, "page", "left").fillna(0).select(
        "page", "links_in", "links_out", F.ceil(F.col("links_out") / LINKS_PER_TASK).alias("slots")).checkpoint()
    sources = pages.select(F.col("page").alias("source"), (damping / F.col("links_out")).alias("weight"),
                           F.col("slots").alias("own_slots")).where("own_slots > 0")
    targets = pages.select(F.col("page").alias("target"), "slots")
    edges = (pairs.join(sources, "source").join(targets, "target")
             .select("source", F.pmod(F.xxhash64("target"), F.col("own_slots")).alias("slot"), "target", "weight", "slots")
             .checkpoint())

    def handed_on(flow: DataFrame) -> DataFrame:
        """What every page gets if each page in ``flow`` hands on what it has."""
        sent = flow.where("slots > 0").select(F.col("page").alias("source"), "amount",
                                              F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"))
        return (sent.join(edges, ["source", "slot"]).groupBy(F.col("target").alias("page"))
                .agg(F.sum(F.col("amount") * F.col("weight")).alias("amount"), F.max("slots").alias("slots")))

    flow, gathered = pages.select("page", F.lit(1.0).alias("amount"), "slots"), []
    while True:
        rounds = []
        for number in range(ROUNDS_PER_WRITE):
            flow = handed_on(flow)
            rounds.append(flow.withColumn("last", F.lit(number == ROUNDS_PER_WRITE - 1)))
        written = (reduce(DataFrame.union, rounds).groupBy("page")
                   .agg(F.sum("amount").alias("total"), F.sum(F.when(F.col("last"), F.col("amount"))).alias("amount"),
                        F.max("slots").alias("slots")).checkpoint())
        gathered.append(written.select("page", "total"))
        flow = written.where("amount is not null").select("page", "amount", "slots")
        if (flow.agg(F.max("amount")).first()[0] or 0) <= tolerance:
            break
    totals = reduce(DataFrame.union, gathered).groupBy("page").agg(F.sum("total").alias("total"))
    weighed = pages.join(totals, "page", "left").select(
        "page", "links_in", "links_out", (F.coalesce("total", F.lit(0.0)) + 1).alias("weight")).checkpoint()
    whole = weighed.agg(F.sum("weight")).first()[0]
    return weighed.select("page", "links_in", "links_out", (F.col("weight") / F.lit(whole)).alias("rank"))
