"""Mapping text labels to flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_label_flag(text: Column, false_label: str, true_label: str) -> Column:
    """False for exactly ``false_label``, true for exactly ``true_label``, null otherwise."""
    return (F.when(text == F.lit(false_label), F.lit(False))
            .when(text == F.lit(true_label), F.lit(True))
            .otherwise(F.lit(None).cast("boolean")))
