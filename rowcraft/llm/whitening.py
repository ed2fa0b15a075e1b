"""Whitening of embeddings with eigenvectors found by a block Jacobi-Davidson method.

The covariance matrix is never built. Spark multiplies it with a few vectors at
a time: each task centres its rows and multiplies them twice, and only the
products, as small as the vectors, are added up. The driver keeps a subspace of
such vectors. The best approximations in it (Rayleigh-Ritz) are refined by
correction equations, solved for all open vectors together by a few steps of
MINRES in which each step is one more distributed product. Pairs whose residual
has reached double precision are locked, and the search goes on beside them.

Rows are read from a written table of centred blocks. Memory and traffic depend
on the length of an embedding, never on the number of rows.

Defined results for odd rows: rows with a null or empty vector or a null or
non-finite entry are left out, and so are rows of another length than the most
frequent one; directions without variance are no components; repeated rows count
as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowcraft.deploy import ship_package
from rowcraft.sources.tables import load_table, work_dir

COMPONENTS = 32
INNER_STEPS = 8
# Residual, relative to the largest eigenvalue, at which a pair counts as exact in double precision.
TOLERANCE = 5e-14
BLOCK_BYTES = 4_000_000
Product = Callable[[np.ndarray], np.ndarray]


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column of equal lengths as a matrix with a row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def added_up(matrices: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of a binary column of matrices, added first in groups of tasks and then here."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for one in batch.column(0):
                total += np.frombuffer(one.as_py()).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    tasks = matrices.rdd.getNumPartitions()
    if tasks > 64:
        matrices = matrices.mapInArrow(run, "total binary").repartition(int(tasks ** 0.5))
    parts = matrices.mapInArrow(run, "total binary").collect()
    return sum((np.frombuffer(p.total).reshape(shape) for p in parts), np.zeros(shape))


@dataclass
class CentredBlocks:
    """Vectors minus their mean, as a written table with a matrix in each row."""

    blocks: DataFrame
    count: int
    width: int
    sums: list
    variance: float

    @classmethod
    def write(cls, vectors: DataFrame) -> CentredBlocks | None:
        """Centre the rows of a column ``vector`` of finite numbers, all of one length; None without rows."""
        ship_package(vectors.sparkSession)
        work_dir(vectors.sparkSession)
        sums = (vectors.select(F.posexplode("vector")).groupBy("pos")
                .agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect())
        if not sums:
            return None
        count, width = sums[0].n, len(sums)
        mean = np.array([s.total / count for s in sums])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = max(1, BLOCK_BYTES // (8 * width))
            for batch in batches:
                for start in range(0, batch.num_rows, rows):
                    block = as_matrix(batch.column(0).slice(start, rows), width) - mean
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.tobytes()], pa.binary()), pa.array([float((block ** 2).sum())])],
                        names=["block", "square"])

        blocks = vectors.select("vector").mapInArrow(run, "block binary, square double").checkpoint()
        square = blocks.agg(F.sum("square")).first()[0]
        return cls(blocks, count, width, [s.total for s in sums], square / count)

    def sum_over(self, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """Sum of ``work(block)`` over all blocks, divided by the number of vectors."""
        width = self.width

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch.column(0):
                    total += work(np.frombuffer(block.as_py()).reshape(-1, width))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        return added_up(self.blocks.select("block").mapInArrow(run, "total binary"), shape) / self.count

    def product(self, basis: np.ndarray) -> np.ndarray:
        """The covariance matrix times the columns of ``basis``."""
        return self.sum_over(lambda block: block.T @ (block @ basis), basis.shape)


def without(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``columns`` made orthogonal to the orthonormal ``basis``; twice, since once leaves rounding errors."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
    return columns


def new_directions(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for what ``columns`` add to ``basis``."""
    lengths = np.linalg.norm(columns, axis=0)
    columns = without(basis, columns[:, lengths > 0] / lengths[lengths > 0])
    left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    return np.linalg.qr(without(basis, left[:, sizes > 1e-10]))[0]


def corrections(product: Product, values: np.ndarray, known: np.ndarray, residuals: np.ndarray,
                steps: int) -> np.ndarray:
    """Solve (A - value) t = -residual beside the vectors ``known``, for all columns at once, by MINRES."""
    def apply(v: np.ndarray) -> np.ndarray:
        return without(known, product(v) - v * values)

    rest = without(known, -residuals)
    size = np.linalg.norm(rest, axis=0)
    v, v_old, beta = rest / np.maximum(size, 1e-300), np.zeros_like(rest), np.zeros_like(size)
    turn, turn_old = (np.ones_like(size), np.zeros_like(size)), (np.ones_like(size), np.zeros_like(size))
    w, w_old, solution = np.zeros_like(rest), np.zeros_like(rest), np.zeros_like(rest)
    for _ in range(steps):
        grown = apply(v)
        alpha = (v * grown).sum(axis=0)
        grown = without(known, grown - alpha * v - beta * v_old)
        beta_new = np.linalg.norm(grown, axis=0)
        # The last two plane rotations turn the new column of the tridiagonal matrix into three entries.
        far = turn_old[1] * beta
        near = turn[1] * alpha + turn[0] * turn_old[0] * beta
        here = turn[0] * alpha - turn[1] * turn_old[0] * beta
        length = np.maximum(np.hypot(here, beta_new), 1e-300)
        turn, turn_old = (here / length, beta_new / length), turn
        w, w_old = (v - near * w - far * w_old) / length, w
        solution += turn[0] * size * w
        size = -turn[1] * size
        v, v_old, beta = grown / np.maximum(beta_new, 1e-300), v, beta_new
    return solution


def leading_eigenpairs(product: Product, width: int, wanted: int, tolerance: float = TOLERANCE,
                       inner_steps: int = INNER_STEPS, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors as columns) of a symmetric matrix's largest eigenvalues, in falling order."""
    wanted = min(wanted, width)
    most = min(width, 4 * wanted)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    basis = new_directions(locked, np.random.default_rng(seed).normal(size=(width, min(width, wanted + 4))))
    images = product(basis)
    while True:
        small = basis.T @ images
        ritz, turns = np.linalg.eigh((small + small.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        open_pairs = wanted - len(values)
        vectors = basis @ turns[:, :open_pairs]
        residuals = without(locked, images @ turns[:, :open_pairs] - vectors * ritz[:open_pairs])
        exact = np.linalg.norm(residuals, axis=0) <= tolerance * max(values.max(initial=0), ritz[0], 0)
        # Only the leading pairs are locked, so that none is skipped.
        done = open_pairs if exact.all() else int(exact.argmin())
        added = np.zeros((width, 0))
        if done < open_pairs:
            known = np.hstack((locked, vectors))
            steps = corrections(product, ritz[done:open_pairs], known, residuals[:, done:], inner_steps)
            added = new_directions(np.hstack((locked, basis)), steps)
        locked, values = np.hstack((locked, vectors[:, :done])), np.append(values, ritz[:done])
        if not added.shape[1]:
            if done < open_pairs:
                # The subspace is complete: what is left of the residuals is rounding.
                locked, values = np.hstack((locked, vectors[:, done:])), np.append(values, ritz[done:open_pairs])
            order = np.argsort(-values, kind="stable")
            return values[order], np.linalg.qr(locked[:, order])[0]
        keep = slice(done, most - added.shape[1] if basis.shape[1] + added.shape[1] > most else None)
        basis, images = basis @ turns[:, keep], images @ turns[:, keep]
        added = new_directions(np.hstack((locked, basis)), added)
        basis, images = np.hstack((basis, added)), np.hstack((images, product(added)))


@dataclass
class Whitening:
    """Mean and scaled eigenvectors; ``explained`` is each component's share of the variance."""

    count: int
    sums: list
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows of a column of finite numbers; None if they do not vary."""
    data = CentredBlocks.write(vectors.select(F.col(vector).alias("vector")))
    if data is None or data.variance == 0:
        return None
    values, basis = leading_eigenpairs(data.product, data.width, components)
    varying = values > 1e-12 * data.variance
    values, projection = values[varying], basis[:, varying] / np.sqrt(values[varying])
    size = projection.shape[1]

    def moments(block: np.ndarray) -> np.ndarray:
        white = block @ projection
        return np.vstack((white.T @ white, white.sum(axis=0)))

    found = data.sum_over(moments, (size + 1, size))
    error = np.abs(found[:size] - np.outer(found[size], found[size]) - np.eye(size)).max()
    return Whitening(data.count, data.sums, projection, values / data.variance, float(error))


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(key, whitened) of every row, one number per component."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = StructType([StructField(key, rows.schema[key].dataType),
                         *StructType.fromDDL("whitened array<double>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        mean = np.array([total / model.count for total in model.sums])
        for batch in batches:
            white = (as_matrix(batch.column(1), len(mean)) - mean) @ model.projection
            lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), lists.cast(pa.list_(pa.float64()))], names=schema.names)

    return rows.select(key, vector).mapInArrow(run, schema)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, NaN or infinite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def of_usual_length(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the most frequent length, the smallest one if several are."""
    length = F.size(vector)
    usual = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(length == (usual.length if usual else 0))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every usable row of ``embeddings``.

    Entries are first rounded down to whole multiples of 1/64, so that sums and
    deviations are exact. ``deviation`` is null where it exceeds 64 bits.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + F.lit(1_000_000).cast("long"))
    rows = load_table(spark, data_dir, "embeddings").select(
        "vec_id", F.when(usable(F.col("embedding")), whole).alias("vector"))
    rows = of_usual_length(rows.filter("vector is not null"), "vector")
    model = fit_whitening(rows)
    outputs = "vec_id long, component int, n long, deviation long, whitened double, explained double, " \
              "identity_error double"
    if model is None:
        return spark.createDataFrame([], outputs)
    n, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    # The deviation travels with the id through the projection.
    named = rows.select(F.struct("vec_id", deviation.alias("deviation")).alias("row"), "vector")
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whiten(named, model, key="row").select("row", F.posexplode("whitened").alias("at", "whitened"))
            .select("row.vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "row.deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
