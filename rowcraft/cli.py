"""Run a job from the command line and write its result as Parquet.

    spark-submit --py-files rowcraft.zip rowcraft/cli.py run customer_totals \\
        --data s3a://bucket/shop --out s3a://bucket/results/customer_totals

    python -m rowcraft.cli list

The jobs are the ``*_job(spark, data_dir)`` functions of ``rowcraft.plans``;
a job's name is the function name without the suffix. The session is built
here (this is the program that owns it); settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

import rowcraft.plans


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules by name."""
    found = {}
    for info in pkgutil.iter_modules(rowcraft.plans.__path__):
        module = importlib.import_module(f"rowcraft.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="rowcraft")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder the result is written to (replaced)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    builder = SparkSession.builder.appName(f"rowcraft-{args.job}")
    if not SparkConf().contains("spark.ui.enabled"):
        # A batch run needs no web UI; a submitter who wants it sets spark.ui.enabled.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    try:
        available[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
