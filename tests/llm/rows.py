"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"

# Null, empty and blank texts, symbols only, one very long word, and a repeated row.
ODD_TEXTS = [None, "", " \n\t ", "### $$$", "x" * 50_000, "Zoë saw 3 km.\n\nZoë saw 3 km.", "same row", "same row"]


def odd_documents(spark):
    """Odd rows, with a column named like a result column and null languages and sources."""
    return spark.createDataFrame([(i, t, None, None, -1) for i, t in enumerate(ODD_TEXTS)], SCHEMA)


def no_documents(spark):
    """An empty table of documents."""
    return spark.createDataFrame([], SCHEMA)


def prose(seed, n_words, vocabulary=4000):
    """Random words; two seeds share next to no five-word runs."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}x" for _ in range(n_words))


def documents(spark, texts, langs=None):
    """Documents numbered from 0."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", 0) for i, (t, lang) in enumerate(zip(texts, langs))],
                                 SCHEMA)
