"""The most similar other vectors of every vector, by cosine, from a partitioned index.

Vectors are dealt to lists around centres that are fitted on a bounded sample.
A vector is compared with the lists whose centres are closest to it. How many
lists that takes is measured beforehand: a few hundred vectors are compared with
all others, and enough lists are searched to find the wanted share of their true
neighbours. Data without any structure thus costs more, not recall.

Long lists are cut into blocks, so a task compares two bounded blocks. Equal
vectors are searched for once, so copies cost nothing and find each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from rowcraft.deploy import ship_package
from rowcraft.sources.tables import work_dir

BLOCK = 4096
MOST_LISTS = 2048
SAMPLE_PER_LIST = 64
PROBE_SAMPLE = 256


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as single-precision vectors of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of ``lists`` groups of unit vectors that point the same way."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]]
    for _ in range(rounds if lists > 1 else 0):
        home = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(home, kind="stable")
        filled, starts = np.unique(home[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts, axis=0)
        centres = centres.copy()
        centres[filled] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def sampled(rows: DataFrame, wanted: int, total: int) -> DataFrame:
    """About ``wanted`` rows, the same ones in every run."""
    return rows.where(F.pmod(F.xxhash64("name", F.lit("sample")), F.lit(total)) < wanted)


@dataclass
class VectorIndex:
    """Distinct vectors (name, ids, vector, home list), the lists' centres, and how many lists to search."""

    members: DataFrame
    centres: np.ndarray
    probes: int

    @classmethod
    def build(cls, vectors: DataFrame, width: int, k: int, recall: float) -> VectorIndex:
        """Index all rows of (name, ids, vector), of one length."""
        total = vectors.count()
        lists = min(MOST_LISTS, -(-total // BLOCK))
        rows = sampled(vectors, SAMPLE_PER_LIST * lists * 2, total).select("vector").toArrow()["vector"]
        centres = fit_centres(unit_rows(rows.combine_chunks(), width), lists) if lists > 1 else np.zeros((1, width))
        centres = centres.astype(np.float32)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home = (unit_rows(batch.column(2), width) @ centres.T).argmax(axis=1)
                yield batch.append_column("home", pa.array(home.astype(np.int32)))

        chosen = vectors.select("name", "ids", "vector")
        members = chosen.mapInArrow(
            deal, StructType([*chosen.schema.fields, StructField("home", IntegerType())])).checkpoint()
        return cls(members, centres, lists if lists == 1 else probes_for(members, centres, total, k, recall))


def probes_for(members: DataFrame, centres: np.ndarray, total: int, k: int, recall: float) -> int:
    """Number of lists that hold the share ``recall`` of the true neighbours of sampled vectors."""
    width = centres.shape[1]
    chosen = sampled(members, PROBE_SAMPLE, total).select("name", "vector").toArrow()
    if not chosen.num_rows:
        return len(centres)
    names = chosen["name"].to_numpy()
    queries = unit_rows(chosen["vector"].combine_chunks(), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = queries @ unit_rows(batch.column(1), width).T
            near[names[:, None] == batch.column(0).to_numpy()[None, :]] = -2
            top = np.argsort(-near, axis=1)[:, :k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(names)), top.shape[1])), pa.array(np.take_along_axis(near, top, 1).ravel()),
                 batch.column(2).take(pa.array(top.ravel()))], names=["query", "near", "home"])

    order = Window.partitionBy("query").orderBy(F.desc("near"))
    true = (members.select("name", "vector", "home").mapInArrow(compare, "query long, near float, home int")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).toPandas())
    rank = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    needed = np.sort(rank[true["query"].to_numpy(), true["home"].to_numpy()]) + 1
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def compared_blocks(index: VectorIndex, k: int) -> DataFrame:
    """(name, found): for every distinct vector its best other ones, as (similarity, ids)."""
    centres, probes, width = index.centres, index.probes, index.centres.shape[1]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit_rows(batch.column(1), width) @ centres.T
            lists = np.argpartition(-near, probes - 1, axis=1)[:, :probes].astype(np.int32)
            yield batch.append_column("searched", pa.FixedSizeListArray.from_arrays(
                pa.array(lists.ravel()), probes).cast(pa.list_(pa.int32())))

    queries = index.members.select("name", "vector")
    queries = queries.mapInArrow(choose, StructType([
        *queries.schema.fields, StructField("searched", ArrayType(IntegerType()))])).select(
        "name", "vector", F.explode("searched").alias("home"))
    # One row per list: into how many blocks its members and its searches are cut.
    sizes = (index.members.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
             .join(queries.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("turns")), "home").checkpoint())

    def dealt(rows: DataFrame, own: str, others: str, own_part: str, other_part: str) -> DataFrame:
        return rows.join(F.broadcast(sizes), "home").select(
            *rows.columns, F.pmod(F.xxhash64("name"), F.col(own)).alias(own_part),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(other_part))

    members = dealt(index.members, "parts", "turns", "part", "turn")
    queries = dealt(queries, "turns", "parts", "turn", "part")

    def match(query: pa.Table, member: pa.Table) -> pa.Table:
        found = []
        if query.num_rows and member.num_rows:
            base = unit_rows(member["vector"].combine_chunks(), width)
            own, names = member["name"].to_numpy(), query["name"].to_numpy()
            vectors, ids = unit_rows(query["vector"].combine_chunks(), width), member["ids"].to_pylist()
            for start in range(0, len(names), 512):
                near = vectors[start:start + 512] @ base.T
                near[names[start:start + 512, None] == own[None, :]] = -2
                top = np.argpartition(-near, min(k, len(own)) - 1, axis=1)[:, :k]
                best = np.take_along_axis(near, top, 1)
                found += [[{"similarity": float(s), "ids": ids[i]} for s, i in zip(some, at, strict=True) if s > -2]
                          for some, at in zip(best, top, strict=True)]
        return pa.table({"name": query["name"][:len(found)], "found": pa.array(found, kind)})

    kind = pa.list_(pa.struct([("similarity", pa.float64()), ("ids", pa.list_(pa.int64()))]))
    key = ["home", "part", "turn"]
    matches = queries.groupBy(*key).cogroup(members.groupBy(*key)).applyInArrow(
        match, "name long, found array<struct<similarity: double, ids: array<long>>>")
    return matches.groupBy("name").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, k).alias("found"))


def nearest_neighbours(rows: DataFrame, key: str, vector: str, k: int = 10, recall: float = 0.95) -> DataFrame:
    """(key, rank, neighbour_id, similarity): the ``k`` most similar other rows of every row.

    Rows whose vector is null, empty, all zeros or has a null, NaN or infinite
    entry take no part; vectors of different length are never neighbours.
    About the share ``recall`` of the true neighbours is found.
    """
    ship_package(rows.sparkSession)
    work_dir(rows.sparkSession)
    bad = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
              .where((F.size("vector") > 0) & ~bad & F.exists("vector", lambda c: c != 0)))
    # The smallest ids of equal vectors; the limit applies before rows move, so many copies do no harm.
    copies = usable.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    distinct = (copies.where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                .withColumn("name", F.col("ids")[0]).checkpoint())
    found = None
    for (width,) in distinct.select(F.size("vector")).distinct().collect():
        index = VectorIndex.build(distinct.where(F.size("vector") == width), width, k, recall)
        part = compared_blocks(index, k)
        found = part if found is None else found.union(part)
    if found is None:
        found = distinct.select("name", F.array().cast("array<struct<similarity: double, ids: array<long>>>").alias("found"))
    result = distinct.select("vector", "name", "ids").join(found, "name", "left")
    same = F.transform(F.filter("ids", lambda i: i != F.col("id")), lambda i: F.struct(
        F.lit(-1.0).alias("near"), i.alias("id")))
    others = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct(
        (-f["similarity"]).alias("near"), i.alias("id")))))
    best = F.slice(F.array_sort(F.concat(same, F.coalesce(others, F.array().cast("array<struct<near: double, id: long>>")))),
                   1, k)
    return usable.join(result, "vector").select("id", F.posexplode(best).alias("at", "best")).select(
        F.col("id").alias(key), (F.col("at") + 1).alias("rank"), F.col("best.id").alias("neighbour_id"),
        (-F.col("best.near")).alias("similarity"))
