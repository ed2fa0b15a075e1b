"""Personal data in documents: exact patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The same number often comes back in another form that no pattern covers. So
the words that hold a digit or an @ become nodes of a random field over the
labels of the pattern kinds; a number written in groups of digits is one node.
Neighbouring nodes are linked, and every node is linked to the first one with
the same final digits or the same address name (the skip links), however far
apart they are. Loopy message passing spreads what is known about one
occurrence to the others until it settles, and nodes with a clear label give
further spans.

Defined results for odd rows: null and empty texts have no spans; repeated rows
have equal results; without any pattern match to learn from, only the
patterns' spans are given.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rowcraft.llm.text_batches import hash_share, map_texts
from rowcraft.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9.]*")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]\S*")
# A group of digits that may be part of a number written with blanks.
DIGIT_GROUP = re.compile(r"[+(]*[0-9][0-9().-]*")
LAST_GROUP = re.compile(r"[(]*[0-9][0-9().-]*[,;:!?\"']*")
MOST_DIGITS = 19
FEATURES = 1 << 12
CLEAR = 0.9
# How many links between equal labels are taken as seen beforehand: words with the same final digits mean the same.
SAME_ENTITY = 100

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind number, start, end) of all pattern matches, by kind and start."""
    spans, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        after = match.end() if match else at + 1
        if match:
            spans.append((0, start, after))
        at = text.find("@", after)
    for run in NUMBERS.finditer(text):
        if run[0].count(".") >= 3:
            spans += [(1, *m.span()) for m in IP.finditer(text, *run.span())
                      if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() >= least:
                digits = re.sub("[^0-9]", "", match[0])
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    spans.append((kind, *match.span()))
    return spans


@dataclass
class Nodes:
    """Nodes of several texts: place, features, and links as (earlier node, later node, 0 near or 1 distant)."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    links: np.ndarray


def word_features(word: str) -> list[int]:
    """Hashed features of a word: its shape, the shape with runs shortened, digits, and marks."""
    shape = re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", word[:40]))
    digits = sum(map(str.isdigit, word))
    return [zlib.crc32(f"{i}{f}".encode("utf-8", "replace")) % FEATURES for i, f in enumerate(
        (shape, re.sub(r"(.)\1+", r"\1", shape), min(digits, 20), "".join(sorted(set(re.sub(r"\w", "", word))))))]


def skip_key(word: str) -> str | None:
    """What similar words have in common: the last seven digits, or the name before an @."""
    if "@" in word:
        return word.partition("@")[0].lower() or None
    digits = re.sub("[^0-9]", "", word)
    return digits[-7:] if len(digits) >= 7 else word.lower() if re.search("[A-Za-z]", word) else None


def marked_words(text: str) -> list[tuple[int, int]]:
    """(start, end) of all words with a digit or an @; digit groups one blank apart are one word.

    Longer runs of groups than any number has are lists, and stay apart.
    """
    words, after = [], 0
    for match in MARKED.finditer(text):
        start, end = match.span()
        while start > after and not text[start - 1].isspace():
            start -= 1
        words.append((start, end))
        after = end
    joined: list[tuple[int, int]] = []
    at = 0
    while at < len(words):
        last = at
        while (last + 1 < len(words) and words[last + 1][0] - words[last][1] == 1
               and DIGIT_GROUP.fullmatch(text, *words[last]) and LAST_GROUP.fullmatch(text, *words[last + 1])):
            last += 1
        run = (words[at][0], words[last][1])
        joined += [run] if sum(map(str.isdigit, text[slice(*run)])) <= MOST_DIGITS else words[at:last + 1]
        at = last + 1
    return joined


def text_nodes(texts: list[str], spans: list[list[Span]]) -> Nodes:
    """All nodes of the texts, labelled by the pattern spans (0: none)."""
    rows, features, links = [], [], []
    for number, (text, found) in enumerate(zip(texts, spans, strict=True)):
        last, seen = None, {}
        ordered, i = sorted(found, key=lambda s: s[1]), 0
        for start, end in marked_words(text):
            while i < len(ordered) and ordered[i][2] <= start:
                i += 1
            label = ordered[i][0] + 1 if i < len(ordered) and ordered[i][1] < end else 0
            word, node = text[start:end].strip(".,;:!?\"'"), len(rows)
            if last is not None and start - rows[last][2] <= 1:
                links.append((last, node, 0))
            key, last = skip_key(word), node
            if key is not None and seen.setdefault(key, node) != node:
                links.append((seen[key], node, 1))
            rows.append((number, start, end, label))
            features.append(word_features(word))
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return Nodes(*table.T[:3], np.array(features, dtype=np.int64).reshape(-1, 4), table[:, 3],
                 np.array(links, dtype=np.int64).reshape(-1, 3))


@dataclass
class SkipChainField:
    """Weights of the node features and potentials of near and distant links."""

    nodes: np.ndarray
    links: np.ndarray

    def marginals(self, nodes: Nodes, settled: float = 0.001, most: int = 1000) -> np.ndarray:
        """Label probabilities of every node once no message changes by more than ``settled``.

        Labels known from a pattern stay as they are. Messages that swing
        without end are stopped after ``most`` rounds.
        """
        n, size = len(nodes.text), len(KINDS) + 1
        own = self.nodes[nodes.features].sum(axis=1)
        own[nodes.labels > 0] = -50
        own[np.flatnonzero(nodes.labels), nodes.labels[nodes.labels > 0]] = 0
        a, b, kind = nodes.links.T
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        potential = np.concatenate((self.links[kind], self.links[kind].transpose(0, 2, 1)))
        back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
        messages = np.zeros((len(source), size))
        for _ in range(most if len(source) else 0):
            belief = own + gathered(messages, target, n)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potential, axis=1)
            sent = (messages + sent - sent.max(axis=1, keepdims=True)) / 2
            change, messages = np.abs(sent - messages).max(), sent
            if change <= settled:
                break
        belief = own + gathered(messages, target, n)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])


def gathered(messages: np.ndarray, target: np.ndarray, n: int) -> np.ndarray:
    """Sum of the messages to every node."""
    return np.stack([np.bincount(target, column, minlength=n) for column in messages.T], axis=1)


def fit_field(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 4000,
              steps: int = 150) -> SkipChainField | None:
    """Learn from the pattern matches in about ``sample`` documents chosen by key hash.

    Node weights come from logistic regression and link potentials from how
    often two labels meet on a link compared with chance, piece by piece.
    """
    def examples():
        def collect(texts: list[str | None]) -> list:
            columns = [[], [], []]
            for t in texts:
                nodes = text_nodes([t or ""], [pattern_spans(t or "")])
                met = np.column_stack((nodes.links[:, 2], nodes.labels[nodes.links[:, :2]]))
                # A repeat that no pattern matches is what the field is to label, not an example of harmless words.
                labels, ends = nodes.labels.copy(), nodes.links[(met[:, 0] == 1) & (met[:, 1:] > 0).any(axis=1), :2]
                labels[ends[labels[ends] == 0]] = -1
                for column, values in zip(columns, (nodes.features[labels >= 0], labels[labels >= 0], met), strict=True):
                    column.append(values.ravel().tolist())
            return columns
        return collect

    chosen = docs.filter(hash_share(key, sample / max(docs.count(), 1)))
    rows = map_texts(chosen, key, text, "features array<int>, labels array<int>, met array<int>", examples).collect()
    features = np.array([v for r in rows for v in r.features], dtype=np.int64).reshape(-1, 4)
    labels = np.array([v for r in rows for v in r.labels], dtype=np.int64)
    met = np.array([v for r in rows for v in r.met], dtype=np.int64).reshape(-1, 3)
    if not labels.any():
        return None
    size = len(KINDS) + 1
    weights, truth = np.zeros((FEATURES, size)), np.eye(size)[labels]
    counts = np.maximum(np.bincount(features.ravel(), minlength=FEATURES), 1)[:, None]
    for _ in range(steps):
        logits = weights[features].sum(axis=1)
        error = np.exp(logits - np.logaddexp.reduce(logits, axis=1)[:, None]) - truth
        step = np.stack([np.bincount(features.ravel(), np.repeat(column, 4), minlength=FEATURES)
                         for column in error.T], axis=1)
        weights -= 0.5 * step / (counts + 5)
    links = np.zeros((2, size, size))
    for kind in (0, 1):
        pairs = np.ones((size, size)) * 0.5 + np.eye(size) * (2, SAME_ENTITY)[kind]
        seen = met[met[:, 0] == kind][:, 1:]
        if kind:
            seen = seen[(seen[:, 0] > 0) == (seen[:, 1] > 0)]
        np.add.at(pairs, tuple(seen.T), 1)
        pairs = (pairs + pairs.T) / pairs.sum() / 2
        links[kind] = np.log(pairs / pairs.sum(axis=1)[:, None] / pairs.sum(axis=0)[None, :])
    return SkipChainField(weights, links)


def field_spans(model: SkipChainField, texts: list[str], spans: list[list[Span]]) -> list[list[Span]]:
    """Further spans per text: neighbouring words with the same clear label that no pattern matched."""
    nodes = text_nodes(texts, spans)
    out: list[list[Span]] = [[] for _ in texts]
    if not len(nodes.text):
        return out
    chances = model.marginals(nodes)
    labels = np.where((chances.max(axis=1) >= CLEAR) & (nodes.labels == 0), chances.argmax(axis=1), 0)
    at = 0
    while at < len(labels):
        end = at + 1
        while (end < len(labels) and labels[end] == labels[at] and nodes.text[end] == nodes.text[at]
               and nodes.start[end] - nodes.end[end - 1] <= 1):
            end += 1
        if labels[at]:
            number, start, stop = int(nodes.text[at]), int(nodes.start[at]), int(nodes.end[end - 1])
            word = texts[number][start:stop]
            start += len(word) - len(word.lstrip(".,;:!?\"'"))
            stop -= len(word) - len(word.rstrip(".,;:!?\"'"))
            # Fragments that could not identify anyone are left out.
            if "@" in word.strip("@") or sum(map(str.isdigit, word)) >= 7:
                out[number].append((int(labels[at]) - 1, start, stop))
        at = end
    return out


def spans_text(spans: Iterable[Span]) -> str:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, model: SkipChainField | None, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Pattern matches per kind and all spans of every whole text (offsets in code points, end exclusive)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def find(texts: list[str | None]) -> list:
            texts = [t or "" for t in texts]
            base = [pattern_spans(t) for t in texts]
            more = field_spans(shared.value, texts, base) if shared.value else [[] for _ in texts]
            counts = [[sum(s[0] == kind for s in spans) for spans in base] for kind in range(len(KINDS))]
            return [*counts, [hashlib.sha256(spans_text(s).encode()).hexdigest() for s in base],
                    [spans_text(s + m) for s, m in zip(base, more, strict=True)]]

        return find

    return map_texts(docs, key, text, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                      "spans string", make)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    docs = load_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_field(docs))
