"""Reading CSV and JSON Lines files under declared schemas.

Files are read as text lines (``spark.read.text``, split across tasks like any
text source) and parsed with the same line parsers as the feed tables, so the
malformed-record decision is the same whichever columns a later step reads.
Every file of a CSV folder may start with its own header line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcraft.sources.csv_lines import all_strings, apply_types, infer_types, parse_csv_lines
from rowcraft.sources.json_lines import parse_json_lines


def read_csv_files(spark: SparkSession, path: str | Sequence[str], schema: StructType, *,
                   header: bool = True, header_ignore_case: bool = False, null_value: str | None = None,
                   mode: str = "permissive", sep: str = ",") -> DataFrame:
    """CSV records of the files at ``path`` under ``schema`` (fields by position).

    With ``header`` every line equal to the column names (the header of each
    file, and repeats of it) gives no row. ``mode`` is ``permissive``,
    ``drop_malformed`` or ``fail_fast``.
    """
    lines = spark.read.text(path)
    names = [f.name for f in schema.fields] if header else None
    return parse_csv_lines(lines, schema, line_col="value", header=names,
                           header_ignore_case=header_ignore_case, null_value=null_value, mode=mode, sep=sep)


def read_csv_files_inferred(spark: SparkSession, path: str | Sequence[str], names: Sequence[str] | None = None, *,
                            header_ignore_case: bool = False, null_value: str | None = None,
                            sep: str = ",") -> DataFrame:
    """CSV records typed by inference: each column becomes the narrowest of int, bigint, double
    and string that holds all of its values (one aggregate pass).

    Empty fields and ``null_value`` are null and have no say in the type.
    Without ``names`` the columns are named by the header of the first file.
    """
    if names is None:
        names = spark.read.csv(path, header=True, sep=sep).columns
    texts = read_csv_files(spark, path, all_strings(names), header_ignore_case=header_ignore_case,
                           null_value=null_value, sep=sep)
    return apply_types(texts, infer_types(texts, names))


def read_json_files(spark: SparkSession, path: str | Sequence[str], schema: StructType, *,
                    mode: str = "permissive", keep_corrupt: bool = False) -> DataFrame:
    """JSON Lines records of the files at ``path`` under ``schema``; blank lines give no row."""
    return parse_json_lines(spark.read.text(path), schema, line_col="value", mode=mode,
                            keep_corrupt=keep_corrupt)
