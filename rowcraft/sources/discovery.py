"""Reading delimited files that nobody declared a schema for.

Names come from the header. All columns are examined in one pass: every field
becomes a (position, value) row, and what it could be is added up by position
before anything moves, so a file may have any number of columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.sources.csv_lines import (all_strings, fits_double, fits_int, fits_long, is_blank, line_text,
                                        parse_csv_lines)

TYPES = ("int", "bigint", "double", "string")


def header_fields(lines: DataFrame, sep: str = ",") -> list[str]:
    """Fields of the line with the smallest ``line_id``, as written; empty without lines."""
    first = lines.select("line_id", line_text(F.col("line")).alias("text")).orderBy("line_id").first()
    return next(csv.reader([first.text], delimiter=sep), []) if first else []


def undeclared_records(lines: DataFrame, names: list[str], null_value: str | None = None, sep: str = ",") -> DataFrame:
    """Every record of the files as text columns ``c1``, ``c2``, ... in header order.

    ``lines`` holds (source_file, line_id, line). A file's first line, lines
    equal to the header and blank lines are no records. Missing and empty
    fields and ``null_value`` are null; surplus fields are ignored.
    """
    text = line_text(F.col("line"))
    openings = lines.groupBy("source_file").agg(F.min("line_id").alias("line_id"))
    header = lines.orderBy("line_id").limit(1).select(text).scalar()
    records = lines.join(openings.select("line_id"), "line_id", "left_anti").where(~is_blank(text) & (text != header))
    return parse_csv_lines(records, all_strings([f"c{i + 1}" for i in range(len(names))]), null_value=null_value,
                           sep=sep)


def column_report(records: DataFrame, names: list[str]) -> DataFrame:
    """One row per column of text records: position, column_name, column_type, filled, missing.

    The type is the first of int, bigint, double and string that holds every
    non-null value; a column without values is text.
    """
    value = F.col("value")
    fields = records.select(F.posexplode(F.array(*records.columns)).alias("at", "value"))
    found = fields.groupBy("at").agg(
        F.count("value").alias("filled"), F.count_if(value.isNull()).alias("missing"),
        *[F.count_if(fits(value)).alias(kind) for kind, fits in zip(TYPES, (fits_int, fits_long, fits_double),
                                                                    strict=False)])
    kind = F.when(F.col("filled") == 0, "string")
    for name in TYPES[:3]:
        kind = kind.when(F.col(name) == F.col("filled"), name)
    # Files with a header only have columns, too.
    columns = records.sparkSession.createDataFrame(list(enumerate(names)), "at int, column_name string")
    return columns.join(found, "at", "left").select(
        (F.col("at") + 1).alias("position"), "column_name", F.coalesce(kind.otherwise("string"), F.lit("string"))
        .alias("column_type"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("filled", "missing")]).orderBy("position")


def typed_records(records: DataFrame, report: list) -> DataFrame:
    """Text records under the names and types of a collected ``column_report``.

    A name that comes back gets its position added, since a table needs names
    that differ; so does an empty one.
    """
    seen, columns = set(), []
    for source, row in zip(records.columns, report, strict=True):
        name = row.column_name
        if not name or name.lower() in seen:
            name = f"{name}_{row.position}"
        seen.add(name.lower())
        columns.append(F.col(source).cast(row.column_type).alias(name))
    return records.select(*columns)

