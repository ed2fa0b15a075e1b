"""Money arithmetic and rounding as JVM-side column expressions.

Prices carry two decimals but are stored as doubles. Summing doubles depends on
the order rows arrive in, so money is summed as DECIMAL and converted to double
only at the end: the result is exact and the same for every partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_money(price: Column | str, scale: int = 2) -> Column:
    """A double price as an exact decimal with ``scale`` decimals (18 digits in all)."""
    value = F.col(price) if isinstance(price, str) else price
    return value.cast(f"decimal(18,{scale})")


def line_amount_exact(quantity: Column | str, price: Column | str, scale: int = 2) -> Column:
    """quantity * price as an exact decimal; null when either side is null."""
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return qty.cast("decimal(10,0)") * as_money(price, scale)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity * price as double; null when either side is null."""
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    prc = F.col(price) if isinstance(price, str) else price
    return (qty.cast("double") * prc).cast("double")


def round_half_up(value: Column) -> Column:
    """Round to a whole number with halves going toward positive infinity.

    2.5 becomes 3 and -2.5 becomes -2, unlike Spark's ``round`` (half away from
    zero) and ``bround`` (half to even). On a decimal input it is exact.
    """
    return F.floor(value + F.lit(Decimal("0.5")))


def whole_amount_as_double(exact_sum: Column) -> Column:
    """An exact decimal total rounded half-up and returned as double."""
    return round_half_up(exact_sum).cast("double")
