"""Calendar expressions.

Spark's ``date_trunc`` returns a timestamp and ``dayofweek`` starts on
Sunday; the warehouse wants dates and ISO weekdays, so these helpers use
``trunc``, ``weekday`` and ``date_format`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """12 x year difference + month difference, as ``int``."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """The calendar attributes of a date: Monday is day 1, Saturday and
    Sunday are the weekend, month and day names are full English names."""
    c = _col(d)
    return {
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "month_name": F.date_format(c, "MMMM"),
        "day_of_month": F.dayofmonth(c),
        "day_of_week": (F.weekday(c) + 1).cast("int"),
        "day_name": F.date_format(c, "EEEE"),
        "is_weekend": F.weekday(c) >= 5,
    }
