"""Column expressions shared by every job."""

from orderlake.functions.dates import month_text, parse_order_date, parse_usual_or, parse_with_format
from orderlake.functions.measures import (
    exact_sum,
    is_missing,
    margin,
    margin_or_zero,
    money_text,
    percent_text,
    r2,
    ratio,
)

__all__ = [
    "exact_sum",
    "is_missing",
    "margin",
    "margin_or_zero",
    "money_text",
    "month_text",
    "parse_order_date",
    "parse_usual_or",
    "parse_with_format",
    "percent_text",
    "r2",
    "ratio",
]
