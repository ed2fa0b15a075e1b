"""Running functions over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rowcraft.deploy import ship_package

# Characters of text handed to a function at once; a single longer text goes alone.
CHUNK_BYTES = 4_000_000

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges whose sizes add up to at most ``limit``, or hold one item."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, end
        start = end


def map_texts(rows: DataFrame, key: str, text: str, outputs: str,
              make: Callable[[], Callable[[list[str | None]], list[Any]]]) -> DataFrame:
    """One row per input row: the key column and what a function makes of the whole text.

    ``make`` is called once in every task and returns the function, which gets
    a list of texts (null texts as None) and returns one list or Arrow array
    per field of ``outputs``, a list of fields as in SQL. Only the two named columns are read.
    """
    ship_package(rows.sparkSession)
    chosen = rows.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = StructType([StructField(key, chosen.schema["key"].dataType), *StructType.fromDDL(outputs).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for keys, texts in text_slices(batch):
                columns = [keys, *apply(texts)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return chosen.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """(keys, texts) of a batch of (key, text), cut so that each part's texts stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    for start, end in slices_by_size(sizes, CHUNK_BYTES):
        yield (batch.column(0).slice(start, end - start),
               batch.column(1).slice(start, end - start).to_pylist())


def hash_share(key: str, share: Column | float) -> Column:
    """Condition that holds for about ``share`` of all rows, the same ones in every run."""
    spread = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 12) / F.lit(2.0 ** 52)
    return spread < share


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` (first axis) with the given lengths; 0 for empty runs."""
    out = np.zeros((len(lengths), *values.shape[1:]), dtype=values.dtype)
    filled = np.flatnonzero(lengths)
    if filled.size:
        starts = np.cumsum(lengths) - lengths
        out[filled] = np.add.reduceat(values, starts[filled], axis=0)
    return out
