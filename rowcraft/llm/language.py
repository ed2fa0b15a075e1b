"""Language identification: sparse multinomial logistic regression on character n-grams.

The features are hashed character n-grams weighted by TF-IDF. The weights are
learned one document at a time by the follow-the-regularised-leader rule with
an elastic-net penalty, which leaves most of them exactly 0. A temperature
fitted on documents kept back from training makes the scores calibrated.

Document frequencies are counted over all learnable documents; only the
weights are fitted on a bounded sample of each language. Defined results for odd rows: a null
text, or one without letters, has language ``und`` and score 0; with nothing
to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.deploy import ship_package
from rowcraft.llm.text_batches import hash_share, map_texts, segment_sums, text_slices
from rowcraft.sources.tables import load_table

UNKNOWN = "und"
BUCKETS = 1 << 15
GRAM_SIZES = (1, 2, 3)


@dataclass
class LanguageModel:
    """Weights per hashed n-gram (IDF included), one column per language, and the score temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of the texts one after the other, their count per text, and which texts have letters.

    Characters are lower-cased; everything but letters counts as one blank,
    and runs of blanks as a single one. The n-grams do not cross texts.
    """
    lowered = [" " + (t or "").lower() + " " for t in texts]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = LETTERS[np.minimum(code, len(LETTERS) - 1)]
    doc = np.repeat(np.arange(len(lowered), dtype=np.int32), sizes)
    has_letters = np.bincount(doc, weights=letter, minlength=len(lowered)) > 0
    first = np.concatenate(([True], doc[1:] != doc[:-1]))
    keep = letter | first | np.concatenate(([False], letter[:-1]))
    code, doc = np.where(letter, code, 32)[keep].astype(np.uint32), doc[keep]
    grams, owners, mixed = [], [], code * np.uint32(0x9E3779B1)
    for size in GRAM_SIZES:
        if size > 1:
            mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + code[size - 1:]
        inside = doc[size - 1:] == doc[:len(doc) - size + 1]
        grams.append(((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKETS.bit_length() + 1))[inside])
        owners.append(doc[size - 1:][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(grams)[order].astype(np.int64), np.bincount(owner, minlength=len(texts)), has_letters


# Whether a code point is a letter. No letters lie between the last ideographs and the end.
LETTERS = np.array([chr(c).isalpha() for c in range(0x33480)] + [False])


def gram_document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """In how many documents each hashed n-gram occurs: (bucket, n_docs), with bucket -1 for all documents."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for _, texts in text_slices(batch):
                grams, lengths, _ = gram_buckets(texts)
                seen = np.zeros(BUCKETS, dtype=bool)
                start = 0
                for length in lengths:
                    seen[:] = False
                    seen[grams[start:start + length]] = True
                    found += seen
                    start += length
                total += len(texts)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], total))],
                                         names=["bucket", "n_docs"])

    counts = docs.select(F.lit(0).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, "bucket long, n_docs long")
    return counts.groupBy("bucket").agg(F.sum("n_docs").alias("n_docs"))


# Term frequencies are shares of a text's n-grams; this brings them near 1 for the learner.
SCALE = 30.0


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                       sample: int = 1500, epochs: int = 2, rate: float = 0.5, l1: float = 0.02,
                       l2: float = 0.01,
                       seed: int = 7) -> LanguageModel:
    """Learn from rows with a language.

    The weights are fitted on about ``sample`` rows of each language, chosen by
    key hash (all, if there are fewer), so that a rare language is learned
    however many other rows there are. A fifth of them is for the temperature;
    document frequencies use all rows.
    """
    docs = docs.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    idf = np.zeros(BUCKETS)
    counts = {row.bucket: row.n_docs for row in gram_document_counts(docs, text).collect()}
    total = counts.pop(-1, 0)
    for bucket, found in counts.items():
        idf[bucket] = np.log((1 + total) / (1 + found)) + 1
    # The sampled texts arrive as n-gram numbers, not as text.
    named = docs.select(F.col(language).cast("string").alias("language"), F.col(key).alias("key"),
                        F.col(text).alias("text"))
    shares = named.groupBy("language").agg((F.lit(sample) / F.count(F.lit(1))).alias("share"))
    chosen = named.join(F.broadcast(shares), "language").filter(hash_share("key", F.col("share")))
    rows = map_texts(chosen, "language", "text", "grams binary, counts binary",
                     lambda: compact_grams).collect()
    rows.sort(key=lambda row: (row.language, row.grams, row.counts))
    np.random.default_rng(seed).shuffle(rows)
    languages = sorted({row.language for row in rows})
    n = len(languages)
    examples = []
    for row in rows:
        used, found = np.frombuffer(row.grams, np.uint16), np.frombuffer(row.counts, np.float32)
        if used.size:
            examples.append((used, (found * idf[used] * (SCALE / found.sum())).astype(np.float32),
                             languages.index(row.language)))
    held = examples[::5] if len(examples) >= 50 else examples
    learn = [e for i, e in enumerate(examples) if i % 5] if len(examples) >= 50 else examples

    # Per-coordinate state of the leader: z gathers gradients, squares their squares. The last row is the bias.
    z, squares = np.zeros((BUCKETS + 1, n)), np.zeros((BUCKETS + 1, n))

    def leader(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0) * -np.sign(z[at])
        return pull / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for used, values, label in learn:
            at, x = np.append(used.astype(np.int64), BUCKETS), np.append(values, 1.0)
            weights = leader(at)
            error = softmax((x @ weights)[None, :])[0]
            error[label] -= 1
            gradient = x[:, None] * error[None, :]
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    weights = leader(np.arange(BUCKETS + 1))
    model = LanguageModel(languages, idf, weights[:-1] * idf[:, None] * SCALE, weights[-1], 1.0)
    if held:
        logits = np.array([x @ weights[used] + weights[-1] for used, x, _ in held])
        labels = np.array([label for _, _, label in held])
        choices = np.geomspace(0.5, 20, 41)
        losses = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean()
                  for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def compact_grams(texts: list[str | None]) -> list:
    """Per text, its distinct hashed n-grams and how often each occurs, as bytes."""
    grams, lengths, _ = gram_buckets(texts)
    parts = [np.unique(part, return_counts=True) for part in np.split(grams, np.cumsum(lengths)[:-1])]
    return [[used.astype(np.uint16).tobytes() for used, _ in parts],
            [found.astype(np.float32).tobytes() for _, found in parts]]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Row-wise softmax."""
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def predict_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row: the likeliest language and its calibrated probability."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.weights.astype(np.float32), model.bias, model.temperature))

    def make():
        languages, weights, bias, temperature = shared.value

        def predict(texts: list[str | None]) -> list:
            if not languages:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            grams, lengths, has_letters = gram_buckets(texts)
            sums = np.stack([segment_sums(column[grams], lengths) for column in weights.T.copy()], axis=1)
            scores = softmax((sums / np.maximum(lengths, 1)[:, None] + bias) / temperature)
            best = scores.argmax(axis=1)
            return [[languages[b] if known else UNKNOWN for b, known in zip(best, has_letters, strict=True)],
                    np.where(has_letters, scores[np.arange(len(texts)), best], 0.0)]

        return predict

    return map_texts(docs, key, text, "lang_pred string, score double", make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``.

    A third of the rows, chosen by a checksum of the id, is held out: their
    languages are never learned from, so accuracy can be measured on them.
    """
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_language_model(docs.filter(~held_out))
    return (predict_language(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))
