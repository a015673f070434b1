"""Datasets behind the dashboard charts.

Each chart's data is a DataFrame; drawing is left to the caller's tool. Several
datasets look like a report but differ from it on purpose (the chart Pareto
uses only the top customers, the margin bars keep every sub-category), so they
are built here rather than reused blindly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import exact_sum, margin, money_text, percent_text, r2, ratio
from orderlake.operators import reports

#: Number of customers on the Pareto chart.
TOP_CUSTOMERS = 20


def kpi_cards(orders: DataFrame) -> DataFrame:
    """The three headline figures as display text, in card order:
    'Total Sales' and 'Total Profit' as '$1,234', 'Margin %' as '8.0%'."""
    summary = reports.executive_summary(orders)
    def card(i, label, value):
        return F.struct(F.lit(i).alias("i"), F.lit(label).alias("label"), value.alias("value"))

    cards = summary.select(
        F.array(
            card(0, "Total Sales", money_text("total_sales")),
            card(1, "Total Profit", money_text("total_profit")),
            card(2, "Margin %", percent_text("margin_pct")),
        ).alias("cards")
    )
    return cards.select(F.inline("cards")).orderBy("i").select("label", "value")


def yoy_series(orders: DataFrame) -> DataFrame:
    """Yearly sales with growth against the previous year present."""
    return reports.yoy_growth(orders).select("year", "total_sales", "yoy_growth_pct")


def _customer_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy("Customer_Name").agg(r2(exact_sum("Sales")).alias("total_sales"))


def top_customers(orders: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` customers with the largest rounded sales, ties broken by name
    (null first). A top-k: each task keeps its own best ``n`` and only those
    are merged."""
    return (
        _customer_sales(orders)
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("Customer_Name").asc_nulls_first())
        .limit(n)
    )


def top_customers_cumulative(orders: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """Top ``n`` customers with each one's running share of the top ``n``'s
    combined rounded sales, row by row (tied rows do not share a value); the
    last row is 100. The window runs over at most ``n`` rows."""
    top = top_customers(orders, n)
    order = [F.col("total_sales").desc_nulls_last(), F.col("Customer_Name").asc_nulls_first()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return top.select(
        "Customer_Name",
        "total_sales",
        (ratio(F.sum("total_sales").over(running), F.sum("total_sales").over(whole)) * 100.0).alias(
            "cumulative_pct"
        ),
    ).orderBy(*order)


def segment_profitability(orders: DataFrame) -> DataFrame:
    """Profit and margin of every (Category, Region) segment present, null keys
    included as their own groups; no threshold and no fixed order."""
    t = orders.groupBy("Category", "Region").agg(
        exact_sum("Sales").alias("_S"), exact_sum("Profit").alias("_P")
    )
    return t.select(
        "Category", "Region", r2("_P").alias("total_profit"), r2(margin("_P", "_S")).alias("margin_pct")
    )


def profit_matrix(orders: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Category x Region matrix of total profit for the heatmap.

    One row per Category (sorted, null first) with a map from Region to profit,
    sorted by name; a pair without rows is absent, and so is the null region.
    With ``regions``, there is a column for each of them instead, null for a
    pair without rows. Region names may differ in case only, which a map can
    hold and columns cannot.
    """
    segments = segment_profitability(orders)
    if regions is None:
        pairs = F.collect_list(F.when(F.col("Region").isNotNull(), F.struct("Region", "total_profit")))
        return (
            segments.groupBy("Category")
            .agg(F.map_from_entries(F.sort_array(pairs)).alias("profit_by_region"))
            .orderBy(F.col("Category").asc_nulls_first())
        )
    return (
        segments.groupBy("Category")
        .pivot("Region", list(regions))
        .agg(F.first("total_profit"))
        .orderBy(F.col("Category").asc_nulls_first())
    )


def region_series(orders: DataFrame) -> DataFrame:
    """Regions compared by distinct orders, sales and profit per order."""
    return reports.region_performance(orders).select(
        "Region", "order_count", "total_sales", "avg_profit_per_order"
    )


def subcategory_margins(orders: DataFrame) -> DataFrame:
    """Margin of every sub-category with a flag for a negative rounded margin.

    A missing margin (zero sales) is not flagged, and a margin that rounds to
    0.00 is not negative. Sorted by margin ascending with null first."""
    t = orders.groupBy("Sub_Category").agg(exact_sum("Sales").alias("_S"), exact_sum("Profit").alias("_P"))
    m = r2(margin("_P", "_S"))
    return (
        t.select("Sub_Category", m.alias("margin_pct"))
        .select("Sub_Category", "margin_pct", F.coalesce(F.col("margin_pct") < 0, F.lit(False)).alias("is_negative"))
        .orderBy(F.col("margin_pct").asc_nulls_first(), F.col("Sub_Category").asc_nulls_first())
    )


def discount_series(orders: DataFrame) -> DataFrame:
    """Each discount rate with its line count and average profit per line."""
    return reports.discount_impact(orders).select("Discount", "order_count", "avg_profit")
