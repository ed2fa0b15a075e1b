"""Choosing documents so that a corpus meets target weights over a tree of sources.

The tree's levels are columns, such as domain, language and source. A token
budget is handed down the tree by weight. A branch that cannot use its share,
because it would have to repeat its documents too often, passes the rest to
its siblings, and only what all siblings together cannot use goes back to the
branches beside their parent. Each leaf then takes whole epochs of its
documents and a prefix of one more, every epoch in its own seeded order.

Defined results for odd rows: a null level value is a branch of its own; texts
without words have no tokens and are never chosen; repeated rows count as
separate documents; an empty table gives an empty mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcraft.llm.block_files import written
from rowcraft.llm.text_batches import WORD_PATTERN
from rowcraft.sources.tables import load_table, work_dir

# Parts of a leaf's order whose tokens are added up before single documents are looked at.
ORDER_PARTS = 4096
# Documents by form: a domain and the most words it holds.
DOMAINS = (("note", 100), ("article", 1500), ("book", None))
DOMAIN_WEIGHTS = {"note": 1.0, "article": 6.0, "book": 3.0}


def hand_down(nodes: DataFrame, parent: Sequence[str], share: str = "weight") -> DataFrame:
    """Add ``budget`` to sibling nodes from their parent's ``parent_budget``.

    Siblings get budget by weight up to their ``capacity``; what full ones
    leave goes to the others by weight. Sorted by capacity per weight, the
    full ones come first: a node is full if an equal level for it and all later
    nodes would exceed its capacity.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col(share), "node")
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("parent_budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0)))
             / F.sum(share).over(later))
    levelled = nodes.withColumn("level", level)
    # The first node that is not full sets the level for all after it.
    free = F.min(F.when(F.col("level") * F.col(share) < F.col("capacity"),
                        F.struct(F.col("capacity") / F.col(share), "node", "level"))).over(Window.partitionBy(*parent))
    return levelled.withColumn("budget", F.least(
        F.col("capacity"), F.coalesce(free["level"] * F.col(share), F.col("capacity")))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weight: dict[str, Column], budget: Column,
                 max_epochs: float) -> DataFrame:
    """(levels, tokens, budget) for every leaf of the tree from the tokens that each has.

    ``weight`` gives a column for some levels; other levels weigh their nodes
    by the square root of their tokens.
    """
    handed = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = (leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
                 .withColumns({"capacity": F.col("tokens") * max_epochs, "node": F.struct(*path)})
                 .withColumn("weight", weight.get(path[-1], F.sqrt("tokens")).cast("double")))
        if handed is None:
            nodes = nodes.crossJoin(F.broadcast(leaves.agg(budget.cast("double").alias("parent_budget"))))
        else:
            same = [nodes[c].eqNullSafe(handed[c]) for c in path[:-1]]
            nodes = nodes.join(handed, same).select(nodes["*"], "parent_budget")
        shared = hand_down(nodes, path[:-1] or [F.lit(0)])
        handed = shared.select(*path, F.col("budget").alias("parent_budget"))
    return shared.select(*levels, "tokens", "budget")


def epoch_cuts(rows: DataFrame, budgets: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """(levels, whole, cut): each leaf's whole epochs, and the last order value it takes of one more.

    ``rows`` has key, levels and tokens. Tokens are added up per part of the
    seeded order first, so only the part in which the budget runs out is
    looked at document by document.
    """
    leaves = budgets.withColumn("whole", F.floor(F.col("budget") / F.col("tokens"))).select(
        *levels, "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest"))
    dealt = with_leaf(rows, leaves, levels).withColumn("order", epoch_order("key", "whole", seed)).withColumn(
        "part", F.shiftright("order", 51))
    order = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = (dealt.groupBy(*levels, "part").agg(F.sum("tokens").alias("part_tokens"))
            .withColumn("before", F.coalesce(F.sum("part_tokens").over(order), F.lit(0)))
            .select(*levels, F.col("part").alias("last_part"), "before", "part_tokens"))
    # The part in which the rest of the budget ends, or the last part.
    ending = with_leaf(last, leaves, levels).filter("before <= rest and rest < before + part_tokens").select(
        *levels, "last_part", "before")
    inside = with_leaf(dealt, ending, levels).filter("part = last_part").withColumn(
        "through", F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("order")))
    return inside.groupBy(*levels).agg(
        F.first("whole").alias("whole"),
        F.coalesce(F.max(F.when(F.col("through") <= F.col("rest"), F.col("order"))),
                   F.shiftleft(F.first("last_part"), 51) - 1).alias("cut"))


def epoch_order(key: str, epoch: str, seed: int) -> Column:
    """Place of a document in one epoch: a hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(epoch), F.col(key)), 1)


def with_leaf(rows: DataFrame, leaves: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Rows with the columns of their leaf; null level values match each other."""
    other = leaves.select(*[F.col(c).alias(f"leaf_{c}") if c in levels else F.col(c) for c in leaves.columns])
    return rows.join(other, [rows[c].eqNullSafe(other[f"leaf_{c}"]) for c in levels]).drop(
        *[f"leaf_{c}" for c in levels])


def word_count(text: str) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def domain_of(tokens: Column) -> Column:
    """Domain of a document by its number of words."""
    column = F.lit(DOMAINS[-1][0])
    for name, most in reversed(DOMAINS[:-1]):
        column = F.when(tokens <= most, name).otherwise(column)
    return column


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                  source: str = "source", volume: float = 1.0, max_epochs: float = 3.0, seed: int = 11) -> DataFrame:
    """The input's rows that the mixture takes, with ``mix_epochs``, how often, and their leaf and tokens.

    The budget is ``volume`` times the tokens of all documents. The leaf is
    given as ``mix_domain``, ``mix_language`` and ``mix_source``. Columns of the
    input with the names of added ones are replaced.
    """
    work_dir(docs.sparkSession)
    levels = ["mix_domain", "mix_language", "mix_source"]
    # The input's own columns stay inside one record, where their names cannot clash.
    placed = (docs.select(F.struct("*").alias("document"), F.col(key).alias("key"), word_count(text).alias("mix_tokens"),
                          F.col(language).alias("mix_language"), F.col(source).alias("mix_source"))
              .filter("mix_tokens > 0").withColumn("mix_domain", domain_of(F.col("mix_tokens"))))
    rows = placed.select("key", *levels, F.col("mix_tokens").alias("tokens")).checkpoint()
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).checkpoint()
    named = F.create_map(*[F.lit(v) for item in DOMAIN_WEIGHTS.items() for v in item])
    budgets = written(leaf_budgets(leaves, levels, {"mix_domain": named[F.col("mix_domain")]},
                                   F.sum("tokens") * volume, max_epochs), "budgets")
    cuts = written(epoch_cuts(rows, budgets, levels, seed), "cuts")
    taken = F.col("whole") + (epoch_order("key", "whole", seed) <= F.col("cut")).cast("long")
    mixed = with_leaf(placed, cuts, levels).withColumn("mix_epochs", taken).filter("mix_epochs > 0")
    added = [*levels, "mix_tokens", "mix_epochs"]
    return mixed.select(*[F.col("document")[c].alias(c) for c in docs.columns if c not in added], *added)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``documents`` in the training mixture and how often each is taken."""
    return mix_documents(load_table(spark, data_dir, "documents")).select(
        "doc_id", "mix_domain", "mix_language", "mix_source", "mix_tokens", "mix_epochs")
