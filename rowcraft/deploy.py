"""Making the package importable by Spark's Python workers.

Jobs that run Python on the executors (the user-function operators) send
functions defined in this package; the workers must be able to import it. When
the package is not installed on the executors, it is zipped once per
SparkContext and added with ``SparkContext.addPyFile``, the programmatic form
of ``spark-submit --py-files``.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()
_lock = threading.Lock()


def _zip_package() -> str:
    target = os.path.join(tempfile.mkdtemp(prefix="rowcraft-pkg-"), "rowcraft.zip")
    parent = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    return target


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor, once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        sc.addPyFile(_zip_package())
        _shipped.add(app)
