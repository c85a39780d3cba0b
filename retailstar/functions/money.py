"""Exact money arithmetic.

Prices carry two decimal places.  Aggregates run on whole cents held in
``bigint``: long arithmetic stays inside whole-stage code generation, while
wide decimals fall back to ``java.math.BigDecimal`` per row.  Under ANSI
mode a long overflow raises instead of wrapping, so sums are exact or fail.

Ratios are rounded half away from zero on the exact quotient.  Dividing two
Spark decimals keeps only six fractional digits, and rounding that result
again can be a cent off, so ratios are formed by integer division instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_cents(price: str | Column = "unit_price") -> Column:
    """A two-place decimal as whole cents (``bigint``)."""
    return (_col(price) * 100).cast("bigint")


def cents(amount: str | Column) -> Column:
    """Alias of :func:`price_cents` for any two-place money column."""
    return price_cents(amount)


def line_cents(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Revenue of a sales line, quantity times unit price, in whole cents."""
    return _col(quantity).cast("bigint") * price_cents(unit_price)


def line_total(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    precision: int = 12,
) -> Column:
    """Quantity times unit price as an exact ``decimal(precision, 2)``."""
    return (_col(quantity) * _col(unit_price)).cast(f"decimal({precision},2)")


def money_from_cents(amount_cents: str | Column, precision: int = 22) -> Column:
    """Whole cents back to an exact ``decimal(precision, 2)``."""
    return (_col(amount_cents).cast(f"decimal({precision},0)") / 100).cast(
        f"decimal({precision},2)"
    )


def _floor_div(a: Column, b: Column) -> Column:
    # a >= 0 and b > 0: a - a % b is an exact multiple of b, so the decimal
    # quotient is an integer and loses nothing.
    return ((a - a % b) / b).cast("decimal(38,0)")


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``round(scale * num / den / 100, 2)`` rounded half away from zero.

    ``num`` and ``den`` are integer-valued (cents or counts).  ``scale``
    picks the unit: 1 for cents over a count (an average in money), 100
    for a fraction of two cent amounts, 10000 for a percentage of two cent
    amounts or two counts.  The result is ``decimal(20,2)``, NULL when the
    denominator is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    abs_n = F.abs(n)
    abs_d = F.when(d == 0, F.lit(1).cast("decimal(38,0)")).otherwise(F.abs(d))
    q = _floor_div(abs_n * (2 * scale) + abs_d, abs_d * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / 100).cast("decimal(20,2)")
    return F.when(d != 0, value)
