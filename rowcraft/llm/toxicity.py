"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single terms. The factorization machine also learns a
short vector per term, and the product of two terms' vectors is the weight of
their meeting in one text, so an insult counts for more beside the mention of
a group than alone. The pairs' sum is divided by the number of terms, since a
long text has very many pairs that mean nothing.

Terms are a text's distinct lower-case words and their first letters, the
latter so that inflected forms share what is learned. Defined results for odd
rows: null and empty texts have no terms and get the score of the model's
constant; with no labelled rows, every score is 0.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm.text_batches import hash_share, map_texts, segment_sums
from rowcraft.sources.tables import load_table

BUCKETS = 1 << 18
STEM = 5
FACTORS = 4


@dataclass
class FactorizationMachine:
    """Constant, a weight per hashed term, and a factor vector per hashed term."""

    constant: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Logits of texts given as the hashed terms of one after the other."""
        sums = segment_sums(self.factors[terms], lengths)
        squares = segment_sums(self.factors[terms] ** 2, lengths)
        pairs = (sums ** 2 - squares).sum(axis=1) / 2 / np.maximum(lengths, 1)
        return self.constant + segment_sums(self.linear[terms], lengths) + pairs


class TermHasher:
    """Distinct hashed terms of texts; remembers the words it has seen, up to a fixed number."""

    def __init__(self, remembered: int = 300_000) -> None:
        self.known: dict[str, tuple[int, int]] = {}
        self.remembered = remembered
        self.find = re.compile(r"[^\W\d_]+").findall

    def __call__(self, text: str | None) -> np.ndarray:
        words = set(self.find((text or "").lower()))
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in [w for w in words if w not in self.known]:
            self.known[word] = (zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS,
                                zlib.crc32(b"^" + word[:STEM].encode("utf-8", "replace")) % BUCKETS)
        terms = np.array([self.known[word] for word in words], dtype=np.int32).reshape(-1)
        return np.unique(terms)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "toxic", sample: int = 8000, min_docs: int = 3, epochs: int = 4,
                       rate: float = 0.3, sparsity: float = 10.0, factor_rate: float = 0.01,
                       seed: int = 7) -> FactorizationMachine:
    """Learn from labelled rows, one small batch at a time.

    About ``sample`` rows of each label (0 and 1) are used, chosen by key hash
    (all, if there are fewer), and only terms that occur in ``min_docs`` of them. The
    linear weights follow the regularised leader, so that terms whose gradients
    stay below ``sparsity`` keep weight 0; ``factor_rate`` is the step of the
    factor vectors.
    """
    marked = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).alias("label"))
    found = {row.label: row["count"] for row in marked.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, sample / max(found.get(1, 0), 1)).otherwise(sample / max(found.get(0, 0), 1))
    # About 2 * sample rows by construction, so that the texts need not be shuffled to meet them.
    chosen = marked.filter(hash_share(key, share))
    rows = map_texts(docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key), "label", "text",
                     "terms binary", lambda: hashed_terms(TermHasher())).collect()
    model = FactorizationMachine(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    if not rows:
        model.constant = -np.inf
        return model
    rows.sort(key=lambda row: (row.label, row.terms))
    terms = [np.frombuffer(row.terms, dtype=np.int32) for row in rows]
    truth = np.array([row.label for row in rows], dtype=float)
    common = np.bincount(np.concatenate(terms), minlength=BUCKETS) >= min_docs
    terms = [t[common[t]] for t in terms]
    random = np.random.default_rng(seed)
    model.factors[common] = random.normal(0, 0.01, (int(common.sum()), FACTORS))
    gathered, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    factor_squares, constant_squares = np.full((BUCKETS, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 32)):
            lengths = np.array([len(terms[i]) for i in batch])
            at = np.concatenate([terms[i] for i in batch])
            error = 1 / (1 + np.exp(-np.clip(model.scores(at, lengths), -30, 30))) - truth[batch]
            each = np.repeat(error, lengths)
            sums = np.repeat(segment_sums(model.factors[at], lengths), lengths, axis=0)
            hit, where = np.unique(at, return_inverse=True)
            step = np.bincount(where, each, minlength=len(hit))
            grown = squares[hit] + step ** 2
            gathered[hit] += step - (np.sqrt(grown) - np.sqrt(squares[hit])) / rate * model.linear[hit]
            squares[hit] = grown
            model.linear[hit] = (np.maximum(np.abs(gathered[hit]) - sparsity, 0) * -np.sign(gathered[hit])
                                 * rate / (1 + np.sqrt(grown)))
            inner = (each / np.repeat(lengths, lengths))[:, None] * (sums - model.factors[at])
            turn = np.stack([np.bincount(where, column, minlength=len(hit)) for column in inner.T], axis=1)
            factor_squares[hit] += turn ** 2
            model.factors[hit] -= factor_rate * turn / np.sqrt(factor_squares[hit])
            constant_squares += error.mean() ** 2
            model.constant -= rate * error.mean() / np.sqrt(constant_squares)
    return model


def hashed_terms(hasher: TermHasher):
    """Function from texts to a single column with their hashed terms, as bytes."""
    return lambda texts: [[hasher(text).astype(np.int32).tobytes() for text in texts]]


def score_toxicity(docs: DataFrame, model: FactorizationMachine, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, score) for every row; the score is the probability of a toxic text."""
    shared = docs.sparkSession.sparkContext.broadcast(
        FactorizationMachine(model.constant, model.linear.astype(np.float32), model.factors.astype(np.float32)))

    def make():
        hasher, machine = TermHasher(), shared.value

        def score(texts: list[str | None]) -> list:
            terms = [hasher(t) for t in texts]
            logits = machine.scores(np.concatenate(terms), np.array([len(t) for t in terms]))
            with np.errstate(over="ignore"):
                return [1 / (1 + np.exp(-logits.astype(float)))]

        return score

    return map_texts(docs, key, text, "score double", make)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``.

    A fifth of the rows, chosen by a checksum of the id, is held out: their
    labels are never learned from, so quality can be measured on them.
    """
    def held_out(rows: DataFrame):
        return F.crc32(rows["doc_id"].cast("string").cast("binary")) % 5 == 0

    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    model = fit_toxicity_model(docs, labels.filter(~held_out(labels)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(scored), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
