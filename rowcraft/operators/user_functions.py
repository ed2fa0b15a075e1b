"""Running callers' own Python functions over a table, batch by batch.

Functions receive Apache Arrow data (``pyarrow.RecordBatch`` / ``Table`` /
``Array``), so nulls stay nulls (pandas would turn a missing number into NaN)
and whole column batches move between the JVM and Python at once. Only the
columns a function needs are sent to Python.

These are the slow path: where a built-in column expression can say the same,
the jobs use it instead, and the user-function variants exist for logic that
only the caller can write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from rowcraft.deploy import ship_package


def map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every batch of rows; it must return one output row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out.num_rows != batch.num_rows:
                raise ValueError(f"row function returned {out.num_rows} rows for {batch.num_rows}")
            yield out

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, predicate: Callable[[pa.StructArray], pa.Array],
                columns: Sequence[str]) -> DataFrame:
    """Keep rows for which ``predicate`` is true; a null answer drops the row.

    Only ``columns`` travel to Python, as one struct array per batch; the rows
    themselves are filtered in the JVM.
    """
    ship_package(df.sparkSession)
    test = F.arrow_udf(_as_arrow_predicate(predicate), BooleanType())
    return df.where(F.coalesce(test(F.struct(*[F.col(c) for c in columns])), F.lit(False)))


def _as_arrow_predicate(predicate):
    def run(rows: pa.Array) -> pa.Array:
        return predicate(rows)
    return run


def map_groups(df: DataFrame, key: str, fn: Callable[[Any, pa.Table], pa.Table],
               schema: StructType | str, partial: Callable[[pa.Table], pa.Table] | None = None,
               partial_schema: StructType | str | None = None,
               columns: Sequence[str] | None = None, chunk_rows: int = 1_000_000) -> DataFrame:
    """Make output rows from each key's rows with ``fn(key, table)``.

    Without ``partial`` each call receives all rows of one key, so a key that
    holds a large share of the table sits whole in one task. Callers whose
    function can be split pass ``partial(table) -> table``, a vectorised
    combiner that turns any set of rows (several keys mixed) into one summary
    row per key present. It runs on each input partition in chunks of about
    ``chunk_rows`` rows, before the shuffle, like Spark's partial aggregation;
    ``fn`` then receives a key's summaries (at most one per chunk) instead of
    its raw rows. The summaries are hash-partitioned and sorted by key, and
    each shuffled partition makes one trip to Python in which ``fn`` is called
    per key.
    """
    ship_package(df.sparkSession)
    source = df.select(key, *[c for c in (columns or df.columns) if c != key])
    if partial is None:
        return source.groupBy(key).applyInArrow(_whole_table(fn), schema)
    if partial_schema is None:
        raise ValueError("partial_schema is required with partial")
    summaries = source.mapInArrow(_partition_summaries(partial, chunk_rows), partial_schema)
    by_key = summaries.repartition(key).sortWithinPartitions(key)
    return by_key.mapInArrow(_keyed_runs(key, fn), schema)


def _whole_table(fn):
    """Adapter called with (key tuple, whole group as a Table); unannotated, so Spark
    hands over the group as one Arrow table."""
    def run(key, table):
        return fn(key, table)
    return run


def _keyed_runs(key: str, fn):
    """Call ``fn(key tuple, rows)`` once per key on a partition sorted by key.

    Only the rows of the current key are held; they may span several batches.
    """
    def run(batches):
        current, held = None, []
        for batch in batches:
            values, start = batch.column(key).to_pylist(), 0
            for end in range(1, len(values) + 1):
                if end < len(values) and values[end] == values[start]:
                    continue
                if held and values[start] != current:
                    yield from _call_with_key(fn, key, held)
                    held = []
                current = values[start]
                held.append(batch.slice(start, end - start))
                start = end
        if held:
            yield from _call_with_key(fn, key, held)
    return run


def _call_with_key(fn, key: str, rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Result of ``fn`` for the rows of one key."""
    return fn((rows[0].column(key)[0],), pa.Table.from_batches(rows)).to_batches()


def _partition_summaries(partial, chunk_rows: int):
    """Apply ``partial`` to runs of about ``chunk_rows`` rows of a partition.

    Python memory stays bounded by the chunk, and a key gets one summary per
    chunk rather than one per Arrow batch.
    """
    def run(batches):
        pending, size = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pending.append(batch)
            size += batch.num_rows
            if size >= chunk_rows:
                yield from partial(pa.Table.from_batches(pending)).to_batches()
                pending, size = [], 0
        if pending:
            yield from partial(pa.Table.from_batches(pending)).to_batches()
    return run


def reduce_rows(df: DataFrame, lift: Callable[[pa.RecordBatch], Any],
                combine: Callable[[Any, Any], Any], to_row: Callable[[Any], dict],
                schema: StructType | str, columns: Sequence[str] | None = None) -> DataFrame:
    """Fold the whole table with an associative, commutative ``combine``.

    ``lift`` turns one Arrow batch into a partial result, ``combine`` merges two
    partial results, and ``to_row`` turns the final one into an output row. Each
    partition folds its batches into one partial; the partials (one per
    partition, a number bounded by the partition count rather than the data)
    are then moved to one task and folded. An empty table gives no row.
    """
    source = df.select(*columns) if columns else df
    out_schema = _struct_schema(df, schema)
    partial_schema = "partial binary"

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            part = lift(batch)
            acc = part if acc is None else combine(acc, part)
        if acc is not None:
            yield pa.RecordBatch.from_pydict({"partial": [pickle.dumps(acc)]})

    def fold_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle
        acc = None
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                part = pickle.loads(blob)
                acc = part if acc is None else combine(acc, part)
        if acc is not None:
            row = to_row(acc)
            yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(out_schema)
    ship_package(df.sparkSession)
    partials = source.mapInArrow(fold_partition, partial_schema)
    return partials.repartition(1).mapInArrow(fold_partials, out_schema)


def map_partitions_indexed(df: DataFrame,
                           fn: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                           schema: StructType | str) -> DataFrame:
    """Run ``fn(partition_index, batches)`` over each partition of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from fn(TaskContext.get().partitionId(), batches)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)



def _struct_schema(df: DataFrame, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


def map_each_row(df: DataFrame, fn: Callable[[dict], dict], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row given as a dict; it returns one dict per row.

    For functions written per record. Each row costs a Python call, so prefer
    ``map_rows`` with a function over whole Arrow batches where one can be written.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(_struct_schema(df, schema))

    def per_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([fn(row) for row in batch.to_pylist()], schema=arrow_schema)

    return map_rows(df, per_batch, schema)


def filter_each_row(df: DataFrame, predicate: Callable[[dict], bool], columns: Sequence[str]) -> DataFrame:
    """Keep rows for which ``predicate(row as dict of columns)`` is true (a Python call per row)."""
    def per_batch(rows: pa.StructArray) -> pa.Array:
        return pa.array([bool(predicate(row)) for row in rows.to_pylist()], pa.bool_())

    return filter_rows(df, per_batch, columns)


def reduce_each_row(df: DataFrame, to_value: Callable[[dict], Any], combine: Callable[[Any, Any], Any],
                    to_row: Callable[[Any], dict], schema: StructType | str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Fold the table row by row: ``to_value`` maps a row to a value, ``combine`` merges two
    values (associative and commutative). Partitions fold in parallel as in ``reduce_rows``."""
    def lift(batch: pa.RecordBatch):
        acc = None
        for row in batch.to_pylist():
            value = to_value(row)
            acc = value if acc is None else combine(acc, value)
        return acc

    return reduce_rows(df, lift, combine, to_row, _struct_schema(df, schema), columns)
