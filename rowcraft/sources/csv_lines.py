"""Parsing CSV files that arrive as a table of raw text lines.

A feed table holds one row per physical line (``line``), with the file it came
from and its position. Parsing happens in Spark with ``from_csv`` under a
declared schema, so there is no inference pass and no per-row Python.

Malformed records are found through the parser's corrupt-record column and
dropped (or reported) by a filter on that column. The parser runs once per
line inside a generator node, so the filter and the projection share one parse
and the decision cannot change with the columns a later step reads (the
optimizer never prunes the parsed record down to the columns in use).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"

# Text that reads as a whole number (optional sign, digits only).
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# Text that reads as a decimal number (optional sign, digits with optional point, optional exponent).
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

MODES = ("permissive", "drop_malformed", "fail_fast")


def line_text(line: Column) -> Column:
    """The line without a trailing carriage return (part of a CRLF line ending) and without a
    byte-order mark at its start (which some tools write before a file's first line)."""
    return F.regexp_replace(line, "^\ufeff|\r$", "")


def is_blank(text: Column) -> Column:
    """True for an empty line or one of white space only."""
    return text.rlike(r"^\s*$")


def is_header(text: Column, names: Sequence[str], sep: str = ",", ignore_case: bool = False) -> Column:
    """True when the line's fields are exactly the column names (quotes and
    trailing empty fields aside), optionally ignoring case."""
    bare = F.regexp_replace(F.regexp_replace(text, '"', ""), f"{re.escape(sep)}+$", "")
    expected = sep.join(names)
    if ignore_case:
        return F.lower(bare) == F.lit(expected.lower())
    return bare == F.lit(expected)


def _ddl(schema: StructType) -> str:
    """Fields to parse; doubles are read as text, since the parser takes '12d' or 'NaN' for numbers."""
    types = ["string" if isinstance(f.dataType, DoubleType) else f.dataType.simpleString() for f in schema.fields]
    fields = [f"`{f.name}` {t}" for f, t in zip(schema.fields, types, strict=True)]
    return ", ".join([*fields, f"`{CORRUPT}` string"])


def parse_csv_lines(lines: DataFrame, schema: StructType, *, line_col: str = "line",
                    header: Sequence[str] | None = None, header_ignore_case: bool = False,
                    null_value: str | None = None, mode: str = "permissive", sep: str = ",",
                    escape: str = '"', keep: Sequence[str] = (), keep_corrupt: bool = False) -> DataFrame:
    """Parse each non-blank, non-header line into one record of ``schema`` (fields by position).

    Separator ``sep``, double-quote quoting with a doubled quote standing for a
    quote inside a quoted field (``escape``, as in RFC 4180), an empty field
    (quoted or not) is null, and ``null_value`` (if given) is read as null too. A record is malformed when it
    has a different number of fields than the schema or a non-empty field that
    does not parse as its type. ``mode`` decides what happens to it:
    ``permissive`` keeps it (unreadable fields null), ``drop_malformed`` drops
    it, ``fail_fast`` makes the job fail. Columns in ``keep`` (such as the line
    number) are carried along.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    text = line_text(F.col(line_col))
    usable = ~is_blank(text)
    if header is not None:
        usable = usable & ~is_header(text, header, sep, header_ignore_case)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "sep": sep, "escape": escape}
    if null_value is not None:
        options["nullValue"] = null_value
    record = F.from_csv(text, _ddl(schema), options)
    carried = [F.col(c) for c in keep]
    parsed = (lines.where(usable)
              .select(*carried, text.alias("_text"), F.inline(F.array(record))))
    doubles = [F.nullif(F.col(f.name), F.lit("")) for f in schema.fields if isinstance(f.dataType, DoubleType)]
    if doubles:
        unreadable = reduce(or_, [F.coalesce(~c.rlike(DECIMAL_NUMBER_PATTERN), F.lit(False)) for c in doubles])
        parsed = parsed.withColumn(CORRUPT, F.coalesce(F.col(CORRUPT), F.when(unreadable, F.col("_text"))))
    if mode == "drop_malformed":
        parsed = parsed.where(F.col(CORRUPT).isNull())
    elif mode == "fail_fast":
        parsed = parsed.where(F.when(F.col(CORRUPT).isNotNull(),
                                     F.raise_error(F.concat(F.lit("malformed record: "), F.col(CORRUPT))))
                              .otherwise(F.lit(True)))
    fields = [_field(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    return parsed.select(*[F.col(c) for c in keep], *fields, *([F.col(CORRUPT)] if keep_corrupt else []))


def _field(value: Column, data_type: DataType) -> Column:
    """A parsed field as its declared type; empty text is null."""
    if isinstance(data_type, StringType):
        return F.nullif(value, F.lit(""))
    if isinstance(data_type, DoubleType):
        return F.when(value.rlike(DECIMAL_NUMBER_PATTERN), value.try_cast("double"))
    return value


def all_strings(names: Sequence[str]) -> StructType:
    """A schema of text columns with the given names."""
    return StructType([StructField(n, StringType()) for n in names])


def fits_int(c: Column) -> Column:
    """Whether a text is a 32-bit whole number."""
    return c.rlike(WHOLE_NUMBER_PATTERN) & c.try_cast("int").isNotNull()


def fits_long(c: Column) -> Column:
    """Whether a text is a 64-bit whole number."""
    return c.rlike(WHOLE_NUMBER_PATTERN) & c.try_cast("bigint").isNotNull()


def fits_double(c: Column) -> Column:
    """Whether a text is a decimal number."""
    return c.rlike(DECIMAL_NUMBER_PATTERN) & c.try_cast("double").isNotNull()


def infer_types(texts: DataFrame, columns: Sequence[str]) -> StructType:
    """Narrowest of int, bigint, double and string that holds every non-null value of each column.

    One aggregate pass (partial per partition, one row to the driver). A column
    with no values at all is text.
    """
    checks = []
    for name in columns:
        c = F.col(name)
        present = c.isNotNull()
        checks += [
            F.max(present.cast("int")).alias(f"{name}__any"),
            F.min(F.when(present, fits_int(c).cast("int"))).alias(f"{name}__int"),
            F.min(F.when(present, fits_long(c).cast("int"))).alias(f"{name}__long"),
            F.min(F.when(present, fits_double(c).cast("int"))).alias(f"{name}__double"),
        ]
    flags = texts.agg(*checks).first()
    fields = []
    for name in columns:
        if not flags[f"{name}__any"]:
            t = StringType()
        elif flags[f"{name}__int"]:
            t = IntegerType()
        elif flags[f"{name}__long"]:
            t = LongType()
        elif flags[f"{name}__double"]:
            t = DoubleType()
        else:
            t = StringType()
        fields.append(StructField(name, t))
    return StructType(fields)


def apply_types(texts: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to the inferred types (every value is known to fit)."""
    return texts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
