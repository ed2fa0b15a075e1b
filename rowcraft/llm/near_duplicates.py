"""Near-duplicate documents by order MinHash and banded alignment.

Each document is a sequence of five-word shingles, the second occurrence of a
shingle being another one than the first. For each of several hash functions
the few shingles with the smallest hashes are kept in the order in which the
text has them. Unlike a plain MinHash sketch, this one changes when passages
move, so it follows the edit similarity of two texts.

Texts that share a sketch are candidates. In a bucket of equal sketches each
text is compared with its neighbours in the order of its other sketches and
with a text from the bucket's densest spot, which brings groups of near copies
together. In a crowded bucket other pairs may remain, as among letters written
from one form. They are found by their rarest shingles: two texts as similar as
asked for cannot differ in all of these. Texts that are in one class already are
not compared again, so the work never grows with the square of a group of
copies. Equal texts are put together first and take part once. Two texts are
linked if they share four fifths of their shingles and can be aligned with at
most a fifth of their words edited.

Defined results for odd rows: null and empty texts are equal texts; texts of
fewer than five words match equal texts only; rows with a repeated key are one
document per text; a null key is never the name of a class.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcraft.deploy import ship_package
from rowcraft.llm.text_batches import WORD_PATTERN, map_texts
from rowcraft.operators.components import connected_components
from rowcraft.sources.tables import load_table, work_dir

SHINGLE = 5
SKETCHES = 16
KEPT = 4
NEIGHBOURS = 4
MIN_SIMILARITY = 0.8
REMEMBERED = 400_000


class WordCodes:
    """32-bit codes of the words of a text; remembers the words it has seen, up to a fixed number."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.find = re.compile(WORD_PATTERN).findall

    def __call__(self, text: str | None) -> np.ndarray:
        words, known = self.find(text or ""), self.known
        if len(known) > REMEMBERED:
            known.clear()
        try:
            codes = list(map(known.__getitem__, words))
        except KeyError:
            known.update((w, zlib.crc32(w.encode("utf-8", "replace"))) for w in set(words) if w not in known)
            codes = list(map(known.__getitem__, words))
        return np.array(codes, dtype=np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingle_hashes(codes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` word codes."""
    n = max(0, len(codes) - size + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:n + i] + np.uint64(1)
    return mix(hashes)


def numbered(shingles: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Hashes that also tell the first occurrence of a shingle in its document from the later ones."""
    keys = mix(shingles + docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    opens = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[:len(keys)]
    place = np.arange(len(keys))
    occurrence = np.empty(len(keys), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(opens, place, 0))
    return shingles + occurrence * np.uint64(0xC2B2AE3D27D4EB4F)


def order_sketches(texts: list[np.ndarray], sketches: int = SKETCHES, kept: int = KEPT) -> np.ndarray:
    """One row of sketch values per text (given as word codes); texts without shingles get zeros."""
    parts = [shingle_hashes(codes) for codes in texts]
    lengths = np.array([len(p) for p in parts])
    docs = np.repeat(np.arange(len(texts)), lengths)
    out = np.zeros((len(texts), sketches), dtype=np.int64)
    if not docs.size:
        return out
    labels = numbered(np.concatenate(parts), docs)
    # About 4 * kept hashes of a text lie below its limit, so that only these need sorting.
    share = np.minimum(4 * kept / np.maximum(lengths, 1), 1.0)
    limits = np.repeat((share * (2.0 ** 64 - 2048)).astype(np.uint64), lengths)
    for number in range(sketches):
        hashes = mix(labels ^ np.uint64((number + 1) * 0x2545F4914F6CDD1D % 2 ** 64))
        chosen = (hashes <= limits) | (share == 1.0)[docs]
        short = np.bincount(docs[chosen], minlength=len(texts)) < np.minimum(kept, lengths)
        at = np.flatnonzero(chosen | short[docs] if short.any() else chosen)
        at = at[np.lexsort((hashes[at], docs[at]))]
        counts = np.bincount(docs[at], minlength=len(texts))
        at = at[np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) < kept]
        at.sort()
        counts = np.minimum(counts, kept)
        place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        table = np.zeros((len(texts), kept), dtype=np.uint64)
        table[docs[at], place] = labels[at]
        value = np.zeros(len(texts), dtype=np.uint64)
        for column in table.T:
            value = mix(value * np.uint64(31) + column)
        out[:, number] = np.where(lengths > 0, value, 0).astype(np.int64)
    return out


def candidate_pairs(sketches: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Distinct (a, b, bucket) of texts that share a sketch, from (text, sketch array), linear in the number of texts.

    A row with a = b marks a text that was not compared with all others of the
    bucket; in the other rows the bucket is null.
    """
    following = [F.element_at("sketch", F.pmod(F.col("number") + i, F.lit(SKETCHES)).cast("int") + 1).alias(f"next{i}")
                 for i in (1, 2)]
    rows = (sketches.select("text", "sketch", F.posexplode("sketch").alias("number", "value"))
            .select(F.xxhash64("value", "number").alias("bucket"), *following, "text"))
    order = ["bucket", "next1", "next2", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last rows before a batch, and the densest text so far of the bucket that goes on.
        before, centre, first_bucket = np.zeros((4, 0), dtype=np.int64), None, None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            pairs = []
            joined = np.concatenate((before, rows), axis=1)
            for step in range(1, neighbours + 1):
                same = np.flatnonzero(joined[0, step:] == joined[0, :-step])
                pairs.append(np.stack((joined[3, same], joined[3, same + step])))
            # The first and last bucket of a task may go on in another one.
            if first_bucket is None:
                first_bucket = rows[0, 0]
            far = joined[0, neighbours + 1:] == joined[0, :-neighbours - 1]
            alone = np.concatenate((np.zeros(before.shape[1], dtype=bool), rows[0] == first_bucket))
            alone[neighbours + 1:] |= far
            alone[:-neighbours - 1] |= far
            yield marked(joined[:, alone])
            before = joined[:, -neighbours - 1:]
            # Runs of texts that also share the next two sketches; the longest run of a bucket is its centre.
            opens = np.flatnonzero(np.concatenate(([True], (rows[:3, 1:] != rows[:3, :-1]).any(axis=0))))
            size, bucket, text = np.diff(np.append(opens, rows.shape[1])), rows[0, opens], rows[3, opens]
            if centre is not None and centre[0] == bucket[0]:
                size, bucket, text = (np.append(c, a) for a, c in
                                      ((size, centre[1]), (bucket, centre[0]), (text, centre[2])))
            ranked = np.lexsort((-size, bucket))
            first = ranked[np.concatenate(([True], bucket[ranked][1:] != bucket[ranked][:-1]))]
            pairs.append(np.stack((text[first][np.searchsorted(bucket[first], rows[0])], rows[3])))
            last = first[-1]
            centre = (bucket[last], size[last], text[last])
            a, b = np.concatenate(pairs, axis=1)
            a, b = np.minimum(a, b), np.maximum(a, b)
            a, b = np.unique(np.stack((a, b))[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], names=names)
        if before.size:
            yield marked(before[:, before[0] == before[0, -1]])

    def marked(rows: np.ndarray) -> pa.RecordBatch:
        """Rows that mark texts as not compared with all of their bucket."""
        return pa.RecordBatch.from_arrays([pa.array(rows[3]), pa.array(rows[3]), pa.array(rows[0])], names=names)

    names = ["a", "b", "bucket"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, "a long, b long, bucket long").distinct())


def rare_shingle_pairs(codes: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """Distinct (a, b) of texts that may share ``threshold`` of their shingles, from (key, codes, class).

    All shingles are put in one order, the rarest first. Two texts that are
    similar enough share a shingle among the first ones of each: about a ninth
    of the shorter and a fifth of the longer text. Only texts of different
    classes meet: they are joined where the hashes of their classes part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = np.unique(shingle_hashes(np.frombuffer(batch.column(1)[row].as_py(), np.uint32)))
                same = [pa.array(np.full(len(found), v)) for v in (batch.column(0)[row].as_py(), len(found),
                                                                   batch.column(2)[row].as_py())]
                yield pa.RecordBatch.from_arrays([*same, pa.array(found.view(np.int64))],
                                                 names=["key", "n", "class", "shingle"])

    held = codes.select("key", "codes", "class").mapInArrow(run, "key long, n long, class long, shingle long").checkpoint()
    known = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    repeated = held.join(known, "shingle")
    # Shingles of one text only come first in the order and match nothing.
    text = Window.partitionBy("key")
    place = F.row_number().over(text.orderBy("texts", "shingle")) + F.col("n") - F.count(F.lit(1)).over(text)
    least = F.lit(threshold - 1e-9) * F.col("n")
    first = repeated.withColumn("place", place).filter(F.col("place") <= F.col("n") - F.ceil(least) + 1)
    mixed = first.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    first = first.join(mixed.select("shingle"), "shingle").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(31))))
    branch = F.expr("shiftrightunsigned(xxhash64(class), 63 - level)")
    shorter = first.filter(F.col("place") <= F.col("n") - F.ceil(least * 2 / (1 + threshold)) + 1).select(
        "shingle", "level", branch.alias("branch"), F.col("key").alias("a"), F.col("n").alias("n_a"),
        F.col("place").alias("place_a"))
    longer = first.select("shingle", "level", branch.bitwiseXOR(F.lit(1)).alias("branch"), F.col("key").alias("b"),
                          F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    similar_size = (F.col("n_a") <= F.col("n_b")) & (F.col("n_a") >= F.col("n_b") * (threshold - 1e-9))
    # From the first shared shingle on, enough of both texts must be left.
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    enough = rest >= (F.col("n_a") + F.col("n_b")) * ((threshold - 1e-9) / (1 + threshold))
    return (shorter.join(longer, ["shingle", "level", "branch"]).filter(similar_size & enough)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def edit_distance(x: np.ndarray, y: np.ndarray, most: int) -> int | None:
    """Words to insert, delete or replace to turn ``x`` into ``y``, or None if more than ``most``.

    Only diagonals at most ``most`` away from the main one are looked at. For
    each number of edits, every diagonal is followed as far as words agree.
    """
    goal, xs, ys = len(y) - len(x), x.tolist(), y.tolist()

    def slide(diagonal: int, at: int) -> int:
        """Furthest place in ``x`` reached from ``at`` without an edit."""
        end, size = min(len(xs), len(ys) - diagonal), 16
        if at >= end or xs[at] != ys[at + diagonal]:
            return at
        while at < end:
            stop = min(at + size, end)
            differs = x[at:stop] != y[at + diagonal:stop + diagonal]
            first = int(differs.argmax())
            if differs[first]:
                return at + first
            at, size = stop, size * 4
        return end

    if abs(goal) > most:
        return None
    reached = {0: slide(0, 0)}
    for edits in range(most + 1):
        if reached.get(goal, -1) >= len(x):
            return edits
        grown = {}
        for diagonal in range(-edits - 1, edits + 2):
            if abs(diagonal) > most or -diagonal > len(x) or diagonal > len(y):
                continue
            at = max(reached.get(diagonal, -2) + 1, reached.get(diagonal - 1, -2), reached.get(diagonal + 1, -2) + 1)
            at = min(at, len(x), len(y) - diagonal)
            if at >= max(0, -diagonal):
                grown[diagonal] = slide(diagonal, at)
        reached = grown
    return None


def similar(x: np.ndarray, y: np.ndarray, threshold: float = MIN_SIMILARITY) -> bool:
    """Whether two texts (as word codes) share enough shingles and can be aligned with few enough edits."""
    longer = max(len(x), len(y))
    if min(len(x), len(y)) < SHINGLE:
        return False
    a, b = np.unique(shingle_hashes(x)), np.unique(shingle_hashes(y))
    common = len(np.intersect1d(a, b, assume_unique=True))
    if common / (len(a) + len(b) - common) < threshold:
        return False
    return edit_distance(x, y, int((1 - threshold) * longer)) is not None


def similar_pairs(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """The (a, b) among ``pairs`` whose texts, given as (key, codes), are near duplicates."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32))
                      for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(codes.selectExpr("key a", "codes codes_a"), "a")
            .join(codes.selectExpr("key b", "codes codes_b"), "b")
            .select("a", "b", "codes_a", "codes_b").mapInArrow(check, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id) for every row; ``class_id`` is the smallest key among all texts linked to the row's text."""
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "digest", F.sha1(F.col("text").cast("binary")))

    def sketch_texts():
        coded = WordCodes()
        return lambda texts: [list(order_sketches([coded(t) for t in texts]))]

    # The smallest key of equal texts stands for all of them.
    keys = rows.select("key", "digest").checkpoint()
    equal = keys.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    copies = keys.join(equal.filter("n > 1"), "digest").select("key", "first").filter("key > first").distinct()
    sketched = map_texts(rows, "key", "text", "sketch array<long>", sketch_texts)
    sketches = (sketched.filter("key is not null and sketch[0] != 0").join(copies, "key", "left_anti")
                .withColumnRenamed("key", "text").checkpoint())
    candidates = candidate_pairs(sketches).checkpoint()
    pairs = candidates.filter("a < b").select("a", "b")
    # Only texts that have a candidate are read again, as word codes.
    wanted = candidates.selectExpr("a key").union(candidates.selectExpr("b key")).distinct()

    def code_texts():
        coded = WordCodes()
        return lambda texts: [[coded(t).tobytes() for t in texts]]

    codes = map_texts(rows.join(wanted, "key", "left_semi"), "key", "text", "codes binary", code_texts)
    codes = codes.dropDuplicates(["key"]).checkpoint()
    named = connected_components(similar_pairs(pairs, codes))
    # Crowded buckets whose texts are not all in one class may hide further links.
    crowded = (candidates.filter("a = b").select(F.col("a").alias("node"), "bucket").join(named, "node", "left")
               .select("node", "bucket", F.coalesce("component", "node").alias("class")).checkpoint())
    mixed = crowded.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    open_texts = crowded.join(mixed, "bucket", "left_semi").select(F.col("node").alias("key"), "class").distinct()
    more = rare_shingle_pairs(codes.join(open_texts, "key")).join(pairs, ["a", "b"], "left_anti")
    links = similar_pairs(more, codes).checkpoint()
    if not links.isEmpty():
        named = connected_components(links.union(named.select("node", "component")))
    first = keys.join(equal.filter("n > 1").select("digest", "first"), "digest", "left").select(
        "key", F.coalesce("first", "key").alias("node"))
    return first.join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("component", "node").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicate_classes(load_table(spark, data_dir, "documents"))
