"""Transformations of the load: column names, dates, row margins, segment summary.

These are the steps between the quality gate and the writes. They are narrow
(row-by-row) except :func:`segment_summary`, which is one partially aggregated
shuffle keyed by (Category, Region).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import margin_or_zero, parse_order_date, parse_usual_or, parse_with_format

DATE_COLUMNS = ("Order_Date", "Ship_Date")


def quoted(name: str):
    """A column reference that works for names holding '.' or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace every '.' in a column name with '_' and change nothing else.

    Raises ValueError when two new names collide (for example 'a.b' and 'a_b').
    """
    names = [c.replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def coerce_dates(
    df: DataFrame, cols: Sequence[str] = DATE_COLUMNS, fmt: str | None = None, other: str | None = None
) -> DataFrame:
    """Parse date texts into TIMESTAMP_NTZ; unreadable text becomes null and
    the row stays. By default only 'yyyy-MM-dd' and 'yyyy-MM-dd HH:mm:ss'
    naming a real date and time are read; ``fmt`` reads another pattern instead,
    and ``other`` one more pattern for each text that the usual two do not fit."""
    out = df
    for c in cols:
        if fmt is not None:
            parsed = parse_with_format(quoted(c), fmt)
        else:
            parsed = parse_order_date(quoted(c)) if other is None else parse_usual_or(quoted(c), other)
        out = out.withColumn(c, parsed)
    return out


def row_margin(df: DataFrame) -> DataFrame:
    """Add Profit_Margin = Profit / Sales * 100, unrounded, 0 when Sales is 0."""
    return df.withColumn("Profit_Margin", margin_or_zero("Profit", "Sales"))


def segment_summary(df: DataFrame) -> DataFrame:
    """Sales and Profit summed per (Category, Region) with both keys present,
    and the segment's Profit_Margin as a ratio of the sums (0 on zero sales).

    Rows with a null key are left out, so these totals can be below the grand
    totals; keys compare exactly ('Central' and 'central' stay apart).
    """
    t = (
        df.where(F.col("Category").isNotNull() & F.col("Region").isNotNull())
        .groupBy("Category", "Region")
        .agg(F.sum("Sales").alias("Sales"), F.sum("Profit").alias("Profit"))
    )
    return t.select(
        "Category",
        "Region",
        F.col("Sales").cast("double").alias("Sales"),
        F.col("Profit").cast("double").alias("Profit"),
        margin_or_zero(F.col("Profit").cast("double"), F.col("Sales").cast("double")).alias("Profit_Margin"),
    )
