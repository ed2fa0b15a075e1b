"""Jobs over embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcraft.operators.neighbours import nearest_neighbours
from rowcraft.sources.tables import load_table


def embedding_neighbours_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar other rows of every row of ``embeddings``."""
    return nearest_neighbours(load_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k)
