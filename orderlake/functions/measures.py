"""Money, ratio and rounding expressions shared by the reports.

All of them are plain Catalyst expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def r2(x: Column | str) -> Column:
    """Round half away from zero to two places.

    Written as ``round(x * 100) / 100`` rather than ``round(x, 2)``: rounding a
    double to whole units is the same in every engine (half away from zero on
    the binary value), while rounding to two places on the decimal text of a
    double is not. The quotient of an integer by 100 is the double nearest to
    the two-place decimal, as a literal would be.
    """
    return F.round(_c(x) * F.lit(100.0), 0) / F.lit(100.0)


def exact_sum(x: Column | str) -> Column:
    """The sum of money amounts, added as decimals and returned as a double.

    Sums of doubles depend on the order of the rows: equal customers would not
    tie, and a sale with its reversal would leave a tiny loss. NaN adds nothing.
    """
    return F.sum(_c(x).try_cast("decimal(30,10)")).cast("double")


def is_missing(x: Column | str) -> Column:
    """True when a numeric value is null or NaN (both mean "no value")."""
    c = _c(x)
    return c.isNull() | F.isnan(c)


def margin(profit: Column | str, sales: Column | str) -> Column:
    """Profit as a percentage of sales, null when sales are zero or missing.

    This is the report rule: a division by zero yields no value. Computed as
    profit / sales * 100, in that order.
    """
    p, s = _c(profit), _c(sales)
    return F.when(s != 0, p / s * F.lit(100.0))


def margin_or_zero(profit: Column | str, sales: Column | str) -> Column:
    """Profit as a percentage of sales, 0 when sales are zero.

    This is the load rule used for the stored Profit_Margin column and for the
    segment summary table.
    """
    p, s = _c(profit), _c(sales)
    return F.when(s == 0, F.lit(0.0)).otherwise(p / s * F.lit(100.0))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is zero or null."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def money_text(x: Column | str) -> Column:
    """Dashboard money text: '$' and the amount rounded half to even to whole
    units with thousands separators, so 1234.5 reads '$1,234' and a loss reads
    '$-7,270'."""
    return F.concat(F.lit("$"), F.format_number(_c(x), 0))


def percent_text(x: Column | str) -> Column:
    """Dashboard percentage text: the shortest decimal that reads back as the
    same double, with at least one digit after the point, then '%'."""
    return F.concat(_c(x).cast("string"), F.lit("%"))
