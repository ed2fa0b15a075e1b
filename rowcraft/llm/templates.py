"""Finding benchmark questions in documents, also when they were edited or their numbers, units or names changed.

A text becomes a template: numbers, units and names turn into typed
placeholders, other words into lower case without punctuation. Windows of
neighbouring template words that a document shares with a benchmark item only
point to places where the item may stand. There the whole item is laid
beside the document, and the part of its words that fit decides. What the
placeholders stood for is compared within one such alignment: a
re-parameterised question replaces each value of the item by one other value
throughout, while a chance match mixes them up.

Windows made up mostly of placeholders would fit anywhere and are looked up by
their literal words. Items of fewer words than a window are found where exactly
their words stand. Every task holds the benchmark in memory, about 40 bytes a
word; a very large one is searched for in parts of bounded size, one after the
other. Defined results for odd rows: null and empty texts match nothing, and
items without words are not searched for; items with equal text are each reported.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rowcraft.deploy import ship_package
from rowcraft.llm.text_batches import text_slices
from rowcraft.sources.tables import load_table, work_dir

WINDOW = 5
# Characters of benchmark text that are searched for in one pass over the documents.
PART_CHARS = 100_000_000
LEAST_FITTING = 8
TABLE_BITS = 24

NUMBER, UNIT, NAME = 1, 2, 3
UNITS = frozenset(
    "% $ € £ percent dollar dollars euro euros pound pounds cent cents mm cm m km meter meters metre metres "
    "kilometer kilometers mile miles inch inches foot feet yard yards mg g kg gram grams kilogram kilograms ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years mph kmh degrees celsius fahrenheit watt watts volt volts".split())
PUNCTUATION = "\"'`.,;:!?()[]{}<>«»“”‘’…*_"
REMEMBERED = 400_000


class Templates:
    """Template codes of raw words; remembers the words it has seen, up to a fixed number."""

    def __init__(self) -> None:
        # The number of a raw word, and by number its codes: inside a sentence, at its start, whether a sentence
        # ends after it, and the literal code.
        self.known: dict[str, int] = {}
        self.codes = np.zeros((4, 1024), dtype=np.int64)

    def code(self, raw: str) -> tuple[int, int, int, int]:
        """Both codes of a raw word, whether a sentence ends with it, and the code of the word itself."""
        core = raw.strip(PUNCTUATION)
        word = core.lower()
        ends = int(raw.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":"))
        plain = zlib.crc32(word.encode("utf-8", "replace")) + 4
        if any(map(str.isdigit, core)):
            return NUMBER, NUMBER, ends, plain
        if word in UNITS:
            return UNIT, UNIT, ends, plain
        return (NAME if core[:1].isupper() and not core.isupper() else plain), plain, ends, plain

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Template codes and literal codes of a text's words."""
        words = text.split()
        if len(self.known) > REMEMBERED:
            # The words met last are mostly rare ones.
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = set(words).difference(self.known)
        if new:
            self.remember(new)
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        inside, start, ends, literal = (column[at] for column in self.codes)
        opens = np.concatenate(([True], ends[:-1] == 1))[:len(words)]
        return np.where(opens, start, inside), literal

    def remember(self, words: set[str]) -> None:
        """Give new words the next numbers."""
        first, last = len(self.known), len(self.known) + len(words)
        if last > self.codes.shape[1]:
            self.codes = np.concatenate((self.codes, np.zeros((4, last), dtype=np.int64)), axis=1)
        self.codes[:, first:last] = np.array([self.code(word) for word in words], dtype=np.int64).T
        self.known.update(zip(words, range(first, last), strict=True))


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes."""
    n = max(0, len(codes) - size + 1)
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[i:n + i]
    return hashes ^ hashes >> np.uint64(32)


def window_hashes(codes: np.ndarray, literals: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of every window: of its template, or of its literal words if most of them are placeholders."""
    if len(codes) < size:
        return np.zeros(0, dtype=np.uint64)
    filled = np.concatenate(([0], np.cumsum(codes > NAME)))
    return np.where((filled[size:] - filled[:-size]) * 2 >= size, run_hashes(codes, size), run_hashes(literals, size))


@dataclass
class Benchmark:
    """Codes of all items, and their windows (hash, item number, place) by hash."""

    names: list[Any]
    codes: list[np.ndarray]
    literals: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, dict[int, list[int]]]

    def stated(self, literals: np.ndarray) -> set[int]:
        """Numbers of the short items whose words stand in a text, given as literal codes."""
        found = set()
        for size, items in self.short.items():
            found.update(*map(items.__getitem__, items.keys() & set(run_hashes(literals, size).tolist())))
        return found

    def marked(self) -> np.ndarray:
        """Bit table of the hashes' first bits, which tells most other windows apart at once."""
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        table[self.hashes >> np.uint64(64 - TABLE_BITS)] = True
        return table


def read_benchmark(rows: list[tuple[Any, str | None]]) -> Benchmark:
    """The searchable form of (item, text) rows."""
    templates = Templates()
    coded = [(name, *templates(text or "")) for name, text in rows]
    short: dict[int, dict[int, list[int]]] = {}
    for number, (_, codes, literals) in enumerate(coded):
        if 0 < len(codes) < WINDOW:
            same = short.setdefault(len(codes), {}).setdefault(int(run_hashes(literals, len(codes))[0]), [])
            same.append(number)
    windows = [window_hashes(codes, literals) for _, codes, literals in coded]
    hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *windows])
    sizes = np.array([len(w) for w in windows], dtype=np.int64)
    item = np.repeat(np.arange(len(windows)), sizes)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(hashes, kind="stable")
    return Benchmark([c[0] for c in coded], [c[1] for c in coded], [c[2] for c in coded],
                     hashes[order], item[order], place[order], short)


def best_alignment(item: tuple[np.ndarray, np.ndarray], doc: tuple[np.ndarray, np.ndarray], place: np.ndarray,
                   item_place: np.ndarray, min_share: float) -> tuple[bool, float] | None:
    """(exact, share) of the best place of an item in a document, or None if it stands nowhere.

    Both texts are given as template and literal codes. The shared windows lie
    on diagonals (place in the document minus place in the item). Each diagonal
    is tried as the main one; words inserted or left out lead to others close by.
    """
    (codes, literals), (doc_codes, doc_literals) = item, doc
    n, best, words = len(codes), None, np.arange(len(codes))
    shift = place - item_place
    diagonals, counts = np.unique(shift, return_counts=True)
    for main in diagonals[np.argsort(-counts, kind="stable")]:
        away = np.abs(shift - main)
        near = np.flatnonzero(away <= max(2, n // 5))
        near = near[np.lexsort((away[near], item_place[near]))]
        starts, first = np.unique(item_place[near], return_index=True)
        lines = shift[near][first]
        before = np.searchsorted(starts, words, side="right") - 1
        left = lines[np.maximum(before, 0)]
        inside = (before >= 0) & (words - starts[before] < WINDOW)
        right = np.where(inside, left, lines[np.minimum(before + 1, len(lines) - 1)])

        def fits(line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Which words are equal and which fit the template on their diagonals, and the document's words there."""
            at = words + line
            there, at = (at >= 0) & (at < len(doc_codes)), np.clip(at, 0, len(doc_codes) - 1)
            return there & (doc_literals[at] == literals), there & (doc_codes[at] == codes), doc_literals[at]

        equal, alike, found = fits(left)
        same = equal | fits(right)[0]
        # Another value counts where the diagonal is certain: beside equal ordinary words.
        certain = np.convolve(equal & (codes > NAME), np.ones(5), "full")[2:n + 2] > 0
        swapped = alike & ~same & (left == right) & (inside | certain)
        valued = (codes <= NAME) & (same | swapped)
        pairs = set(zip(literals[valued].tolist(), np.where(same, literals, found)[valued].tolist(), strict=True))
        fitting = int((same | swapped).sum())
        if (fitting >= max(min_share * n, min(n, LEAST_FITTING))
                and len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)):
            best = max(best or (False, 0.0), (not swapped.any(), fitting / n))
            if best == (True, 1.0):
                break
    return best


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", question: str = "text", min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: (key, item, share, exact).

    ``share`` is the part of the item's words that fit the document in one
    alignment, at least ``min_share`` and ``LEAST_FITTING`` words (all, if the
    item has fewer). ``exact`` tells whether all placeholders that fit have the
    item's own values; if not, each value was replaced consistently.
    """
    size = benchmark.agg(F.sum(F.length(question))).first()[0] or 0
    parts = size // PART_CHARS + 1
    if parts == 1:
        return part_matches(docs, benchmark, key, text, item, question, min_share)
    work_dir(docs.sparkSession)
    place = F.pmod(F.xxhash64(question), F.lit(parts))
    # Each part is searched for before the next one is read.
    found = [part_matches(docs, benchmark.filter(place == number), key, text, item, question, min_share).checkpoint()
             for number in range(parts)]
    return reduce(DataFrame.union, found)


def part_matches(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, question: str,
                 min_share: float) -> DataFrame:
    """``benchmark_matches`` for a benchmark that fits in a task's memory."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_benchmark(
        [tuple(row) for row in benchmark.select(item, question).collect()]))
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([StructField(key, chosen.schema["key"].dataType),
                         StructField(item, benchmark.schema[item].dataType),
                         *StructType.fromDDL("share double, exact boolean").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, items = Templates(), shared.value
        marked = items.marked()
        for batch in batches:
            for keys, texts in text_slices(batch):
                found: list[tuple] = []
                for row, text in enumerate(texts):
                    doc = templates(text or "")
                    hashes = window_hashes(*doc)
                    found += [(row, items.names[number], 1.0, True) for number in items.stated(doc[1])]
                    at = np.flatnonzero(marked[hashes >> np.uint64(64 - TABLE_BITS)])
                    if not at.size:
                        continue
                    low = np.searchsorted(items.hashes, hashes[at], side="left")
                    sizes = np.searchsorted(items.hashes, hashes[at], side="right") - low
                    hits = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                    places, owners = np.repeat(at, sizes), items.item[hits]
                    for number in np.unique(owners).tolist():
                        own = owners == number
                        best = best_alignment((items.codes[number], items.literals[number]), doc, places[own],
                                              items.place[hits[own]], min_share)
                        if best:
                            found.append((row, items.names[number], best[1], best[0]))
                if found:
                    row, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(row)), *[pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:],
                                                                                       strict=True)]], schema=arrow)

    # Rows that repeat a key are one document.
    best = F.max(F.struct("exact", "share")).alias("best")
    return chosen.mapInArrow(run, schema).groupBy(key, item).agg(best).select(key, item, "best.share", "best.exact")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` that holds an item of ``benchmark``, with the item."""
    return benchmark_matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
