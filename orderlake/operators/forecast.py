"""Monthly sales forecasts from a trend and a seasonal pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sales_forecast(orders: DataFrame, months: int = 12) -> DataFrame:
    """Each category's expected sales in the ``months`` after the latest month.

    Monthly sales are fitted by least squares as a level for each calendar month plus
    one slope over time. Centring months and sales within their calendar month
    leaves the slope as a ratio of two sums, and each level as the mean's distance
    from the trend, so the fit is grouped aggregation. A month without lines is left
    out, not zero; undated lines are too. The forecast is null where the past does
    not determine it: for a calendar month that the category never had, or when no
    calendar month of it lies in two years. A null Category is one of its own.
    """
    dated = orders.where("Order_Date is not null")
    at = F.year("Order_Date") * 12 + F.month("Order_Date") - 1
    monthly = dated.groupBy("Category", at.alias("t")).agg(F.sum("Sales").alias("y"))
    # From here on, one row for each category and month.
    latest = F.max("t").over(Window.partitionBy(F.lit(0)))
    seasons = (
        monthly.withColumn("latest", latest)
        .groupBy("Category", "latest", (F.col("t") % 12).alias("season"))
        .agg(F.regr_sxy("y", "t").alias("sxy"), F.regr_sxx("y", "t").alias("sxx"), F.avg("y").alias("y"), F.avg("t").alias("t"))
    )
    fits = seasons.groupBy("Category", "latest").agg(
        F.when(F.sum("sxx") > 0, F.sum("sxy") / F.sum("sxx")).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("t", "y")))).alias("means"),
    )
    ahead = fits.withColumn("t", F.explode(F.sequence(F.lit(1), F.lit(months)))).withColumn("t", F.col("t") + F.col("latest"))
    mean = F.try_element_at("means", F.col("t") % 12)
    return ahead.select(
        "Category",
        F.format_string("%04d-%02d", F.floor(F.col("t") / 12), F.col("t") % 12 + 1).alias("month"),
        (mean["y"] + F.col("slope") * (F.col("t") - mean["t"])).alias("forecast"),
    )
