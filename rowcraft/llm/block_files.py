"""Binary files written and read by Spark, on any store that Spark can reach.

A file is a sequence of binary blocks. After each block comes a boundary that
is itself a valid Zstandard skippable frame with a random mark, so files whose
blocks are Zstandard frames stay readable by every Zstandard tool. Spark
splits the files at the boundaries, so large files are read in parallel and a
task holds one block at a time. Writing goes through Spark's committer: a
task that is run again never leaves partial files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.sources.tables import work_dir

# Magic number 0x184D2A50 of a skippable frame and its length 16, both little-endian.
BOUNDARY_HEAD = "P*M\x18\x10\x00\x00\x00"


def write_blocks(rows: DataFrame, path: str, block: str = "block") -> None:
    """Write the binary column ``block``, one file per partition with the blocks in row order."""
    mark = uuid.uuid4().hex[:16]
    (rows.select(F.col(block).cast("string").alias("value"))
     .write.option("lineSep", BOUNDARY_HEAD + mark).text(os.path.join(path, "data")))
    rows.sparkSession.range(1, numPartitions=1).select(F.lit(mark).alias("mark")).write.json(
        os.path.join(path, "mark"))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks under ``path`` as (block binary, file string)."""
    mark = spark.read.schema("mark string").json(os.path.join(path, "mark")).first()["mark"]
    return (spark.read.option("lineSep", BOUNDARY_HEAD + mark).text(os.path.join(path, "data"))
            .select(F.col("value").cast("binary").alias("block"), F.col("_metadata.file_path").alias("file")))


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, in the session's shared work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from a new table in the shared work folder.

    Spark then knows their size before it plans a join: a small table is
    broadcast to the other side's rows, and a large one is shuffled.
    """
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
