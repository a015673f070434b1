"""How discounting erodes profit: break-even rate and a least-squares fit.

Both are plain aggregations: the break-even search needs no ordering of the
discount levels, only two aggregates over the per-discount averages, and the
fit uses Spark's built-in regression and correlation aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import exact_sum


def discount_break_even(orders: DataFrame) -> DataFrame:
    """The smallest discount d such that every present discount e >= d loses
    money on average per line, with the lines and profit at or above it.

    With ``last_ok`` the largest discount whose average profit is not
    negative, the break-even rate is the smallest discount above ``last_ok``
    (or the smallest discount when none is non-negative). It is null when the
    largest discount itself is not loss-making, and so are the two totals.
    """
    levels = (
        orders.where(F.col("Discount").isNotNull())
        .groupBy("Discount")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            exact_sum("Profit").alias("_profit"),
            (exact_sum("Profit") / F.count("Profit")).alias("_avg"),
        )
    )
    last_ok = levels.agg(F.max(F.when(~(F.col("_avg") < 0), F.col("Discount")))).scalar()
    above = levels.where(last_ok.isNull() | (F.col("Discount") > last_ok))
    break_even = above.agg(F.min("Discount")).scalar()
    at_or_above = F.col("Discount") >= break_even
    return levels.agg(
        break_even.cast(T.DoubleType()).alias("break_even"),
        F.when(break_even.isNotNull(), F.coalesce(F.sum(F.when(at_or_above, F.col("_lines"))), F.lit(0)))
        .cast(T.LongType())
        .alias("lines_at_or_above"),
        F.sum(F.when(at_or_above, F.col("_profit"))).cast(T.DoubleType()).alias("profit_at_or_above"),
    )


def discount_profit_fit(orders: DataFrame) -> DataFrame:
    """Ordinary least-squares line Profit = intercept + slope * Discount over
    rows where both are present, with the Pearson correlation r. slope,
    intercept and r are null when fewer than two rows are used or all
    discounts are equal."""
    x, y = F.col("Discount").cast("double"), F.col("Profit").cast("double")
    used = orders.where(x.isNotNull() & y.isNotNull())
    agg = used.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("_vx"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.corr(x, y).alias("_r"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        F.col("n").cast(T.LongType()),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
        F.when(ok, F.col("_r")).alias("r"),
    )


def discount_cap_effect(orders: DataFrame, cap: float = 0.4) -> DataFrame:
    """Each segment's profit as it was, and as it would be had no line been discounted
    by more than ``cap``: the same units at the capped price, for the same cost.

    Lines discounted above the cap and below 1 gain as much profit as sales; all
    others stay as they are. One row per (Category, Region), null being a value."""
    capped = (F.col("Discount") > cap) & (F.col("Discount") < 1)
    gain = F.when(capped, F.col("Sales") / (1 - F.col("Discount")) * (1 - cap) - F.col("Sales")).otherwise(0.0)
    return orders.groupBy("Category", "Region").agg(
        F.count_if(capped).alias("lines_capped"),
        F.sum("Profit").alias("actual_profit"),
        F.sum(F.col("Profit") + gain).alias("capped_profit"),
    )
