"""Column expressions shared by the analyses: exact money, calendar, draws."""

from retailstar.functions.dates import calendar_columns, month_start, months_between_starts
from retailstar.functions.money import (
    cents,
    line_cents,
    line_total,
    money_from_cents,
    price_cents,
    rounded_ratio,
)

__all__ = [
    "calendar_columns",
    "cents",
    "line_cents",
    "line_total",
    "money_from_cents",
    "month_start",
    "months_between_starts",
    "price_cents",
    "rounded_ratio",
]
