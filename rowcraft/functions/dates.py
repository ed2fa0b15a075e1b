"""Parsing text dates strictly and counting calendar days."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of 'yyyy MMM dd': four-digit year, three-letter month, two-digit day.
YEAR_MONTH_DAY_PATTERN = r"^[0-9]{4} [A-Za-z]{3} [0-9]{2}$"


def parse_year_month_day(text: Column) -> Column:
    """Date from 'yyyy MMM dd' text with an English month abbreviation in any case.

    Anything else gives null: one-digit days, full month names, impossible
    dates such as Feb 30, or a null. The shape is checked with a pattern first
    and the calendar by Spark's parser, which never raises here.
    """
    return F.when(text.rlike(YEAR_MONTH_DAY_PATTERN), F.try_to_date(text, "yyyy MMM dd"))


def date_from_us_text(text: str) -> Column:
    """A constant date given as MM/dd/yyyy text."""
    return F.lit(datetime.datetime.strptime(text, "%m/%d/%Y").date())


def age_in_days(as_of: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``as_of``; negative when ``start`` is later."""
    return F.datediff(as_of, start).cast("int")


# Shapes of a written date of birth and how each is read.
BIRTH_DATE_FORMS = (
    (r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$", "MMM d yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$", "d.M.yyyy"),
)


def parse_birth_date(text: Column) -> Column:
    """Date written in one of ``BIRTH_DATE_FORMS``, spaces around it ignored; null for anything else."""
    bare = F.trim(text)
    return F.coalesce(*[F.when(bare.rlike(shape), F.try_to_date(bare, form)) for shape, form in BIRTH_DATE_FORMS])
