"""Loading the Parquet tables a job reads, and locating the session's work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and written result tables.

    The cluster names it in ``spark.checkpoint.dir``; it is also registered as
    the SparkContext's checkpoint directory for ``DataFrame.checkpoint``. Only
    when the session has none (a local run or a test) is a fresh local folder
    created and registered, so that later calls agree on it.
    """
    sc = spark.sparkContext
    key = "spark.checkpoint.dir"
    configured = sc.getConf().get(key, None) or spark.conf.get(key, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="rowcraft-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def result_path(spark: SparkSession, name: str, source: str = "") -> str:
    """Location of the written result table ``name`` computed from ``source``.

    The folder is named after the job and its input folder, so rerunning a
    job on the same input replaces its table whole while results computed
    from other inputs stay readable.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark), "tables", f"{name}-{tag}")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the new version of the table at ``path`` and return it read back.

    The version gets a folder of its own and is named in the table's list of
    versions only once it is complete. Until then, and if the write fails,
    readers go on with the version before it.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(os.path.join(path, version))
    spark = rows.sparkSession
    (spark.range(1, numPartitions=1).select(F.lit(version).alias("version"))
     .write.mode("append").json(os.path.join(path, "versions")))
    return read_table(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table written by ``replace_table``."""
    versions = spark.read.schema("version string").json(os.path.join(path, "versions"))
    return spark.read.parquet(os.path.join(path, versions.agg(F.max("version")).first()[0]))
