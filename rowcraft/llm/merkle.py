"""Merkle manifest of a table, with a version of the tree for every changed row.

Each row is a leaf: the SHA-256 of its fields. Leaves are ordered by key within
a group, such as a source, and every three neighbours become one node until a
single node, the group's, is left. The groups' nodes form the top of the tree
in the same way. One digest thus stands for the whole table, and a row can be
checked against it with the digests beside its path alone.

The tree is persistent: a changed leaf makes a new version that copies the
nodes on its path and shares all others. It is cut into aligned blocks of
``BLOCK`` leaves. One task builds a block and all its versions; the path from
the block's root upwards reaches the task as one short list, so a version goes
on through the upper levels there. Blocks of block roots give these lists, level
by level, and no group has to fit in one task.

Defined results for odd rows: null fields are told apart from empty ones; rows
without a key come first; rows that repeat a key are ordered by their digest;
rows without a group are a group of their own, before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcraft.deploy import ship_package
from rowcraft.sources.tables import work_dir

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK = FANOUT ** BLOCK_LEVELS
DIGEST = 64
# Steps from a node to the root: its place among its siblings, and their digests one after the other.
PATH = "array<struct<place: int, siblings: string>>"


def joint_digest(digests: Iterable[str]) -> str:
    """SHA-256, in hexadecimal, of digests in hexadecimal."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or as - if it is null."""
    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


@dataclass(frozen=True, slots=True)
class Node:
    """A node of a persistent tree; versions share the nodes that they have in common."""

    digest: str
    parts: tuple[Node, ...] = ()

    def changed(self, places: Sequence[int], digest: str) -> Node:
        """The version in which the leaf reached by ``places``, from here downwards, has another digest."""
        if not places:
            return Node(digest)
        parts = list(self.parts)
        parts[places[0]] = parts[places[0]].changed(places[1:], digest)
        return Node(joint_digest(p.digest for p in parts), tuple(parts))

    def path(self, places: Sequence[int]) -> list[tuple[int, str]]:
        """Steps from the leaf reached by ``places`` up to this node."""
        steps, node = [], self
        for place in places:
            steps.append((place, "".join(p.digest for i, p in enumerate(node.parts) if i != place)))
            node = node.parts[place]
        return steps[::-1]


def block_tree(digests: list[str], size: int) -> tuple[Node, int]:
    """A block's root and its number of levels, from its leaves and the number of leaves of the whole group."""
    levels, nodes = 0, [Node(d) for d in digests]
    while levels < BLOCK_LEVELS and size > 1:
        runs = [tuple(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        nodes = [Node(joint_digest(p.digest for p in run), run) for run in runs]
        levels, size = levels + 1, -(-size // FANOUT)
    return nodes[0], levels


def places_of(index: int, levels: int) -> list[int]:
    """The way from a block's root down to its leaf ``index``."""
    return [index // FANOUT ** level % FANOUT for level in reversed(range(levels))]


def follow(digest: str, steps: Iterable[dict]) -> str:
    """The root that a node's digest leads to along a path."""
    for step in steps:
        cut = step["place"] * DIGEST
        digest = joint_digest((step["siblings"][:cut], digest, step["siblings"][cut:]))
    return digest


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, a row's place in its ``tree`` by the given order, and ``size``, the rows of the tree.

    Rows are range-partitioned, so a large tree spans many tasks; a table with
    a line for every tree in every task tells where each part begins.
    """
    spread = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)).checkpoint())
    parts = spread.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = Window.partitionBy("tree")
    earlier = trees.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("tree", "task", F.sum("n").over(trees).alias("size"),
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (spread.join(shifts, ["tree", "task"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("row", "task", "shift"))


def in_block() -> Column:
    """Number of the block that a node belongs to."""
    return F.floor(F.col("at") / BLOCK).alias("block")


def block_roots(nodes: DataFrame) -> DataFrame:
    """Root of every block, as a node (tree, at, size, digest) of the level above."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        size = rows["size"][0].as_py()
        root, _ = block_tree(rows["digest"].to_pylist(), size)
        return pa.table({"tree": rows["tree"][:1], "at": [rows["at"][0].as_py() // BLOCK],
                         "size": [-(-size // BLOCK)], "digest": [root.digest]})

    return (nodes.select("tree", "at", "size", "digest").groupBy("tree", in_block())
            .applyInArrow(build, "tree string, at long, size long, digest string"))


def climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tree, digest) of every tree's root, and (tree, at, path) of every node, from (tree, at, size, digest)."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return nodes.select("tree", "digest"), nodes.select("tree", "at", F.array().cast(PATH).alias("path"))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        root, levels = block_tree(rows["digest"].to_pylist(), rows["size"][0].as_py())
        steps = [[{"place": place, "siblings": siblings} for place, siblings in root.path(places_of(i, levels))]
                 for i in range(rows.num_rows)]
        return pa.table({"tree": rows["tree"], "at": rows["at"], "steps": pa.array(steps, pa.list_(pa.struct(
            [("place", pa.int32()), ("siblings", pa.string())])))})

    roots, upper = climb(block_roots(nodes).checkpoint())
    inside = nodes.groupBy("tree", in_block()).applyInArrow(build, f"tree string, at long, steps {PATH}")
    upper = upper.withColumnRenamed("at", "block")
    paths = inside.withColumn("block", in_block()).join(upper, ["tree", "block"]).select(
        "tree", "at", F.concat("steps", "path").alias("path"))
    return roots, paths.checkpoint()


def row_proofs(rows: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source",
               received: dict[str, str] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``received`` maps fields to the columns that hold them as they were
    received. ``folded_root`` is the root of the version that holds the
    received row, and ``verified`` tells whether it is the table's root.
    ``proof_sha256`` is the digest of all siblings on the path, from the leaf upwards.
    """
    ship_package(rows.sparkSession)
    work_dir(rows.sparkSession)
    # A text that keeps the order of the groups and has no nulls.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    copy = [(received or {}).get(f, f) for f in fields]
    leaves = rows.select(tree, F.col(key).alias("key"), row_digest(fields).alias("digest"),
                         row_digest(copy).alias("copy")).checkpoint()
    leaves = numbered(leaves, ["key", "digest"]).checkpoint()
    subroots, paths = climb(block_roots(leaves).checkpoint())
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    tops = tops.checkpoint()
    root, top_paths = climb(tops)
    whole = (tops.join(top_paths, ["tree", "at"]).join(F.broadcast(root.withColumnRenamed("digest", "root")), "tree")
             .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root",
                     F.col("path").alias("top_path")))
    upper = paths.join(whole, "tree").select("tree", F.col("at").alias("block"), "subroot", "root",
                                             F.concat("path", "top_path").alias("path"))

    def versions(block: pa.Table, above: pa.Table) -> pa.Table:
        block, above = block.sort_by("at"), above.to_pylist()[0]
        tree, levels = block_tree(block["digest"].to_pylist(), block["size"][0].as_py())
        beyond = "".join(step["siblings"] for step in above["path"])
        proofs, reached = [], []
        for index, copy in enumerate(block["copy"].to_pylist()):
            places = places_of(index, levels)
            proofs.append(joint_digest([siblings for _, siblings in tree.path(places)] + [beyond]))
            reached.append(follow(tree.changed(places, copy).digest, above["path"]))
        n = block.num_rows
        return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": [above["subroot"]] * n,
                         "root": [above["root"]] * n, "proof_sha256": proofs, "folded_root": reached})

    key_type = rows.schema[key].dataType.simpleString()
    result = leaves.groupBy("tree", in_block()).cogroup(upper.groupBy("tree", "block")).applyInArrow(
        versions, f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return result.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("key", key)
