"""Quality rules on repetition inside a document, from a suffix array of its words.

A suffix array sorts the suffixes of a document's word sequence. Neighbours in
that order share the longest common prefixes, so the intervals of the array
with a common prefix of at least ``min_words`` are exactly the repeated word
sequences. The spans of all of them, united, are the repeated part of the
document; the rules limit its share of the document and the longest repeat.

Defined results for odd rows: a null or blank text has no words, no repeats
and is rejected; repeated rows each get their own equal result.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm.text_batches import SPACE, WORD_PATTERN, map_texts, segment_sums
from rowcraft.sources.tables import load_table

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, repeats array<struct<first_word: int, n_words: int>>")


def longest_matches(tokens: np.ndarray, docs: np.ndarray, min_words: int) -> np.ndarray:
    """For each word, the length of the longest word sequence starting there that its document repeats.

    ``tokens`` are word numbers of several documents one after the other and
    ``docs`` the ascending number of each word's document. Lengths below
    ``min_words`` are given as 0. The suffixes are sorted by prefix doubling;
    only suffixes that still tie are sorted again. The ranks kept for each
    doubling give the common prefix of two neighbours by binary steps.
    """
    n = len(tokens)
    best = np.zeros(n, dtype=np.int64)
    if n < 2:
        return best
    keys = docs * (int(tokens.max()) + 1) + tokens
    order = np.argsort(keys, kind="stable")
    slots = np.arange(n)
    levels: list[np.ndarray] = []
    rank = np.empty(n, dtype=np.int32)
    keys, width = keys[order], 1
    while True:
        opens = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank = rank.copy()
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))]
        levels.append(rank)
        tied = ~opens | ~np.concatenate((opens[1:], [True]))
        slots = slots[tied]
        if not slots.size:
            break
        after = order[slots] + width
        follow = np.where(after < n, rank[np.minimum(after, n - 1)].astype(np.int64) + 1, 0)
        keys = rank[order[slots]].astype(np.int64) * (n + 1) + follow
        again = np.argsort(keys, kind="stable")
        order[slots], keys, width = order[slots][again], keys[again], width * 2

    # Neighbours in suffix order that share at least the largest power of two within min_words.
    floor = min(len(levels) - 1, min_words.bit_length() - 1)
    same = np.flatnonzero(levels[floor][order[1:]] == levels[floor][order[:-1]])
    left, right = order[same], order[same + 1]
    shared = np.zeros(len(same), dtype=np.int64)
    for step in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < n
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
        shared += np.where(inside & (levels[step][a] == levels[step][b]), 1 << step, 0)
    shared[shared < min_words] = 0
    in_order = np.zeros(n + 1, dtype=np.int64)
    in_order[same + 1] = shared
    best[order] = np.maximum(in_order[:-1], in_order[1:])
    return best


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = REPEAT_WORDS) -> DataFrame:
    """Counts for the quality rules, and the repeated spans, of every document.

    Returns the key, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word equal to an earlier line),
    ``n_repeat_words`` (words inside a sequence of ``min_words`` or more words
    that the text holds at least twice), ``longest_repeat`` (in words) and
    ``repeats``, the united spans.
    """
    def make():
        find = re.compile(WORD_PATTERN).findall

        def report(texts: list[str | None]) -> list:
            texts = [t or "" for t in texts]
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            lengths, chars, tokens = [], [], []
            for t in texts:
                words = find(t)
                lengths.append(len(words))
                chars.append(len("".join(words)))
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            sizes = np.array(lengths, dtype=np.int64)
            doc = np.repeat(np.arange(len(texts)), sizes)
            best = longest_matches(np.concatenate(tokens), doc, min_words)
            # A word is covered when a repeat that starts at or before it reaches past it.
            at = np.flatnonzero(best)
            change = np.bincount(at, minlength=len(best) + 1) - np.bincount(at + best[at], minlength=len(best) + 1)
            covered = np.cumsum(change)[:-1] > 0
            longest = np.zeros(len(texts), dtype=np.int64)
            np.maximum.at(longest, doc[at], best[at])
            opens = covered & ~(np.concatenate(([False], covered[:-1]))
                                & np.concatenate(([False], doc[1:] == doc[:-1]))[:len(doc)])
            begins = np.flatnonzero(opens)
            first = begins - (np.cumsum(sizes) - sizes)[doc[begins]]
            span = np.bincount((np.cumsum(opens) - 1)[covered], minlength=len(begins))
            spans = pa.StructArray.from_arrays(
                [pa.array(first, pa.int32()), pa.array(span[:len(begins)], pa.int32())], ["first_word", "n_words"])
            ends = np.concatenate(([0], np.cumsum(np.bincount(doc[begins], minlength=len(texts)))))
            return [lengths, chars, [sum(map(t.count, SYMBOLS)) for t in texts],
                    [repeated_lines(t) for t in texts], segment_sums(covered.astype(np.int64), sizes),
                    longest, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)]

        return report

    return map_texts(docs, key, text, REPORT, make)


def repeated_lines(text: str) -> int:
    """How many lines that hold a word are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def with_verdict(report: DataFrame, min_words: int = 10, max_covered: float = 0.2,
                 max_repeat: int = 50) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a repetition report.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_covered``
    of them repeated. ``kept``: not failed, and no single repeat is longer than
    ``max_repeat`` words.
    """
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(max_covered * 100)))
    return report.withColumns({"base_failed": failed,
                               "kept": ~failed & (F.col("longest_repeat") <= max_repeat)})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every row of ``documents``."""
    return with_verdict(repetition_report(load_table(spark, data_dir, "documents")))
