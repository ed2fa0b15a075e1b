"""Lines that many documents share, as compressed bitmaps of the lines to keep.

Every line becomes a 128-bit hash with its document and position. The hashes
are range-partitioned with the document as a second key, so a line that stands
in a third of all documents spreads over many tasks, and a document's copies of
one line stay together. Each task streams its sorted rows and counts the
documents of a line. Only the lines at a task's two ends may go on in the next
task; their counts are added up in a table of at most two lines per task.

The result is one bitmap for each document that loses a line. Texts are read
to hash their lines and once more where ``without_lines`` applies the bitmaps.

Defined results for odd rows: a null or empty text is one empty line; rows that
repeat a key and its text are one document; rows without a key are one document
for each different text; lines without visible characters are never dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rowcraft.deploy import ship_package
from rowcraft.llm.text_batches import SPACE, text_slices
from rowcraft.sources.tables import load_table, work_dir

MIN_DOCS = 10
BLANKS = SPACE.encode()


def text_mark(key: str, text: str) -> Column:
    """A hash of key and text that tells the documents of a repeated or missing key apart."""
    return F.xxhash64(F.col(key), F.col(text))


def hashed_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """(high, low, key, mark, place) of every line with at least ``min_chars`` characters.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    ship_package(docs.sparkSession)
    chosen = docs.select(F.struct(F.col(key).alias("key"), text_mark(key, text).alias("mark")).alias("document"),
                         F.col(text).cast("binary").alias("text"))
    schema = StructType([*StructType.fromDDL("high long, low long").fields,
                         StructField("key", docs.schema[key].dataType),
                         *StructType.fromDDL("mark long, place int").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for documents, texts in text_slices(batch):
                hashes, places, owners = [], [], []
                for row, content in enumerate(texts):
                    for place, line in enumerate((content or b"").lower().split(b"\n")):
                        line = line.strip(BLANKS)
                        if len(line) >= min_chars and (min_chars == 1 or len(line.decode(errors="replace")) >= min_chars):
                            hashes.append(digest(line))
                            places.append(place)
                            owners.append(row)
                high, low = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2).T
                owned = documents.take(pa.array(owners, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high), pa.array(low), owned.field(0), owned.field(1), pa.array(places, pa.int32())],
                    names=schema.names)

    return chosen.mapInArrow(run, schema)


def shared_lines(lines: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """(key, mark, place) of the lines to drop, from ``hashed_lines``."""
    order = ["high", "low", "key", "mark", "place"]
    schema = StructType([*lines.schema.fields, *StructType.fromDDL("opens int").fields])
    arrow = to_arrow_schema(schema)

    def judged(rows: pa.RecordBatch, at_start: bool, at_end: bool) -> pa.RecordBatch:
        """Rows to drop, without their hash, and all rows of a line that another task may also hold."""
        high, low, mark = (rows.column(i).to_numpy() for i in (0, 1, 3))
        starts = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        opens = starts | np.concatenate(([True], mark[1:] != mark[:-1]))
        first = np.flatnonzero(starts)
        lengths = np.diff(np.append(first, len(high)))
        frequent = np.add.reduceat(opens.astype(np.int64), first) >= min_docs
        shared = np.zeros(len(first), dtype=bool)
        shared[:1], shared[-1:] = at_start, at_end | (at_start & (len(first) == 1))
        open_rows = np.repeat(shared, lengths)
        chosen = open_rows | (np.repeat(frequent, lengths) & ~(starts & keep_first))
        columns = [pa.array(c, mask=~open_rows) for c in (high, low)]
        return pa.RecordBatch.from_arrays([*columns, *rows.columns[2:], pa.array(opens.astype(np.int32))],
                                          schema=arrow).filter(pa.array(chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        at_start = True
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            other = np.flatnonzero((high != high[-1]) | (low != low[-1]))
            last = int(other[-1]) + 1 if other.size else 0
            # The line that the batch ends with stays open; all before it is complete.
            if last or (held and (held[0].column(0)[0].as_py(), held[0].column(1)[0].as_py()) != (high[0], low[0])):
                yield judged(pa.concat_batches([*held, batch.slice(0, last)]), at_start, False)
                held, at_start = [], False
            held.append(batch.slice(last))
        if held:
            yield judged(pa.concat_batches(held), at_start, True)

    found = (lines.repartitionByRange(*order[:4]).sortWithinPartitions(*order)
             .mapInArrow(run, schema).checkpoint())
    split = found.filter("high is not null")
    totals = split.groupBy("high", "low").agg(
        F.sum("opens").alias("documents"), F.min(F.struct("key", "mark", "place")).alias("first"))
    dropped = split.join(F.broadcast(totals.filter(F.col("documents") >= min_docs)), ["high", "low"])
    if keep_first:
        dropped = dropped.filter(~F.struct("key", "mark", "place").eqNullSafe(F.col("first")))
    return found.filter("high is null").select(*order[2:]).union(dropped.select(*order[2:]))


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 2, min_chars: int = 1,
                 keep_first: bool = True) -> DataFrame:
    """(key, mark, keep) of every document that loses a line found in ``min_docs`` documents or more.

    ``keep`` is a bitmap compressed with zlib, first line first; lines after its
    end are kept. The first occurrence of a line, by key and position, stays
    if ``keep_first``.
    ``mark`` tells documents with the same key apart.
    """
    work_dir(docs.sparkSession)
    places = (shared_lines(hashed_lines(docs, key, text, min_chars), min_docs, keep_first)
              .groupBy("key", "mark").agg(F.collect_set("place").alias("places")))
    schema = StructType([StructField(key, docs.schema[key].dataType), *StructType.fromDDL("mark long, keep binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for dropped in batch.column(2):
                at = dropped.values.to_numpy()
                bits = np.ones((at.max() // 8 + 1) * 8, dtype=bool)
                bits[at] = False
                packed.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], names=schema.names)

    return places.mapInArrow(run, schema)


def without_lines(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_lines, n_dropped, text) of every row, without the lines that ``bitmaps`` leaves out."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), text_mark(key, text).alias("mark"))
    marks = bitmaps.select(F.col(key).alias("other"), F.col("mark").alias("other_mark"), "keep")
    joined = rows.join(marks, F.col("key").eqNullSafe(F.col("other")) & (F.col("mark") == F.col("other_mark")), "left")
    schema = StructType([StructField(key, docs.schema[key].dataType),
                         *StructType.fromDDL("n_lines long, n_dropped long, text string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, texts in text_slices(batch):
                counts, dropped, kept = [], [], []
                for content, keep in zip(texts, documents.field(1), strict=True):
                    lines = (content or "").split("\n")
                    counts.append(len(lines))
                    if keep.is_valid:
                        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[:len(lines)]
                        lines = [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits):]
                    dropped.append(counts[-1] - len(lines))
                    kept.append("\n".join(lines))
                yield pa.RecordBatch.from_arrays(
                    [documents.field(0), pa.array(counts), pa.array(dropped), pa.array(kept, pa.string())],
                    names=schema.names)

    return joined.select(F.struct("key", "keep").alias("document"), "text").mapInArrow(run, schema)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without the lines that ten documents or more share."""
    docs = load_table(spark, data_dir, "documents")
    left = without_lines(docs, keep_bitmaps(docs, min_docs=MIN_DOCS, keep_first=False))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
