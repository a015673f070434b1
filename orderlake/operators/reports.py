"""The nine business reports over the fact table, plus a case-folded Pareto.

Every report takes the fact table as a DataFrame and returns a small, ordered
result. Money columns are summed unrounded and rounded only for display
(:func:`orderlake.functions.r2`). Group margins are ratios of sums, never
averages of row margins. Group keys compare exactly and a null key forms its
own group, as SQL ``GROUP BY`` does.

Plans: each report is one scan with pruned columns, a partial (map-side)
aggregation, one shuffle of the partial results and a final aggregation, so a
customer or region holding a large share of the rows is pre-summed in every
task before anything moves. Only region_performance needs a second shuffle
(distinct orders), and customer_pareto uses a range-bucketed running total
instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import exact_sum, margin, month_text, r2, ratio
from orderlake.functions.text import fold_name
from orderlake.operators.running import running_total
from orderlake.session import materialize

#: Default thresholds of the reports.
PARETO_BAND_PCT = 85.0
SIGNIFICANT_MIN_SALES = 100_000.0


def _sales_sum():
    return exact_sum("Sales").alias("_S")


def _profit_sum():
    return exact_sum("Profit").alias("_P")


#: Column of a report cube holding how many order lines each row stands for.
LINES = "_lines"


def _line_count(df: DataFrame):
    """Order lines behind the rows being aggregated: one per row of the fact
    table, or the stored count per row of a report cube."""
    return F.sum(LINES) if LINES in df.columns else F.count(F.lit(1))


def report_cube(orders: DataFrame) -> DataFrame:
    """Sales, profit and line counts per (order month, Category, Region,
    Sub_Category, Discount), with Order_Date cut to the first of its month.

    Every report that groups only by these keys (or by the month or year of
    Order_Date) gives the same result on the cube as on the fact table, so a
    batch can scan the fact table once for all of them. The cube's size is
    bounded by the business dimensions (months x categories x regions x
    sub-categories x discount rates), not by the number of order lines.
    """
    return orders.groupBy(
        F.date_trunc("month", F.col("Order_Date")).cast("timestamp_ntz").alias("Order_Date"),
        "Category",
        "Region",
        "Sub_Category",
        "Discount",
    ).agg(
        exact_sum("Sales").alias("Sales"),
        exact_sum("Profit").alias("Profit"),
        F.count(F.lit(1)).alias(LINES),
    )


def executive_summary(orders: DataFrame) -> DataFrame:
    """Grand totals: total_sales, total_profit and margin_pct in one row (all
    null on an empty table)."""
    t = orders.agg(_sales_sum(), _profit_sum())
    return t.select(
        r2("_S").alias("total_sales"),
        r2("_P").alias("total_profit"),
        r2(margin("_P", "_S")).alias("margin_pct"),
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Sales and profit per 'yyyy-MM' month of Order_Date, months ascending and
    undated rows first as the null month. Months without rows are absent."""
    t = orders.groupBy(month_text("Order_Date").alias("month")).agg(_sales_sum(), _profit_sum())
    return t.select(
        "month", r2("_S").alias("total_sales"), r2("_P").alias("total_profit")
    ).orderBy(F.col("month").asc_nulls_first())


def yoy_growth(orders: DataFrame) -> DataFrame:
    """Sales per order year with the change against the previous year present.

    The previous year is the previous row in year order (gaps are skipped and
    undated rows form a null year that sorts first), and the change is taken
    on unrounded sums. Growth is null when the previous total is zero.
    The window runs over one row per calendar year, so it is tiny.
    """
    yearly = orders.groupBy(F.year("Order_Date").alias("year")).agg(_sales_sum())
    w = Window.orderBy(F.col("year").asc_nulls_first())
    prev = F.lag("_S").over(w)
    t = yearly.select("year", "_S", prev.alias("_prev"))
    return t.select(
        F.col("year").cast(T.IntegerType()).alias("year"),
        r2("_S").alias("total_sales"),
        r2(F.col("_S") - F.col("_prev")).alias("yoy_diff"),
        r2(F.when(F.col("_prev") != 0, (F.col("_S") - F.col("_prev")) / F.col("_prev") * 100.0)).alias(
            "yoy_growth_pct"
        ),
    ).orderBy(F.col("year").asc_nulls_first())


def _pareto(customers: DataFrame, key: str, band_pct: float, buckets: int | None) -> DataFrame:
    """Shared body of the Pareto reports over one row per customer (key, _S)."""
    ranked = running_total(
        customers, "_S", "_S", "_C", descending=True, total_out="_T", buckets=buckets
    )
    out = ranked.select(
        key,
        "_S",
        r2("_S").alias("total_sales"),
        r2(F.when(F.col("_T") != 0, F.col("_S") / F.col("_T") * 100.0)).alias("pct_of_total"),
        r2(F.when(F.col("_T") != 0, F.col("_C") / F.col("_T") * 100.0)).alias("cumulative_pct"),
    )
    return (
        out.where(F.col("cumulative_pct") <= F.lit(float(band_pct)))
        .orderBy(F.col("_S").desc_nulls_last(), F.col(key).asc_nulls_first())
        .drop("_S")
    )


def customer_pareto(
    orders: DataFrame, band_pct: float = PARETO_BAND_PCT, buckets: int | None = None
) -> DataFrame:
    """Customers who together make up the top ``band_pct`` percent of sales.

    Per Customer_Name (exact text; namesakes merge): total_sales, the share of
    all sales and the running share in descending sales order, where tied
    customers share one running value. Keeps rows whose rounded running share
    is at most ``band_pct``, so the customer who crosses the line is left out.
    """
    customers = orders.groupBy("Customer_Name").agg(_sales_sum())
    return _pareto(customers, "Customer_Name", band_pct, buckets)


def significant_segments(orders: DataFrame, min_sales: float = SIGNIFICANT_MIN_SALES) -> DataFrame:
    """(Category, Region) segments whose unrounded sales are strictly above
    ``min_sales``, largest first, with profit and margin."""
    t = (
        orders.groupBy("Category", "Region")
        .agg(_sales_sum(), _profit_sum())
        .where(F.col("_S") > F.lit(float(min_sales)))
    )
    return t.select(
        "Category",
        "Region",
        r2("_S").alias("total_sales"),
        r2("_P").alias("total_profit"),
        r2(margin("_P", "_S")).alias("margin_pct"),
    ).orderBy(
        F.col("total_sales").desc_nulls_last(),
        F.col("Category").asc_nulls_first(),
        F.col("Region").asc_nulls_first(),
    )


def region_totals(orders: DataFrame) -> DataFrame:
    """Per Region: exact distinct non-null orders, sales and profit (unrounded).

    Counted in two aggregation steps instead of ``COUNT(DISTINCT)``: first one
    row per (Region, Order_ID) with its sums, then one row per region. This is
    one shuffle keyed by (Region, Order_ID), which spreads a large region over
    many tasks, followed by a partially aggregated shuffle by region; Spark's
    own distinct plan would instead duplicate every row through an Expand.
    """
    per_order = orders.groupBy("Region", "Order_ID").agg(_sales_sum(), _profit_sum())
    return per_order.groupBy("Region").agg(
        F.count("Order_ID").alias("order_count"),
        exact_sum("_S").alias("_S"),
        exact_sum("_P").alias("_P"),
    )


def region_performance(orders: DataFrame) -> DataFrame:
    """Per region: distinct orders, sales, profit and profit per order, largest
    sales first. An order whose lines span regions counts in each."""
    t = region_totals(orders)
    return t.select(
        "Region",
        F.col("order_count").cast(T.LongType()).alias("order_count"),
        r2("_S").alias("total_sales"),
        r2("_P").alias("total_profit"),
        r2(ratio("_P", "order_count")).alias("avg_profit_per_order"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("Region").asc_nulls_first())


def negative_margin_subcategories(orders: DataFrame) -> DataFrame:
    """Sub-categories whose unrounded profit / sales is below zero, worst margin
    first. A group with zero sales is left out even at a loss; a margin that
    rounds to 0.00 still qualifies."""
    t = orders.groupBy("Sub_Category").agg(_sales_sum(), _profit_sum()).where(margin("_P", "_S") < 0)
    return t.select(
        "Sub_Category",
        r2("_S").alias("total_sales"),
        r2("_P").alias("total_profit"),
        r2(margin("_P", "_S")).alias("margin_pct"),
    ).orderBy(F.col("margin_pct").asc_nulls_first(), F.col("Sub_Category").asc_nulls_first())


def discount_impact(orders: DataFrame) -> DataFrame:
    """Per exact Discount value: line count, sales, profit and average profit
    per line, discount ascending with the null discount first."""
    t = orders.groupBy("Discount").agg(_line_count(orders).alias("_n"), _sales_sum(), _profit_sum())
    return t.select(
        "Discount",
        F.col("_n").cast(T.LongType()).alias("order_count"),
        r2("_S").alias("total_sales"),
        r2("_P").alias("total_profit"),
        r2(ratio("_P", "_n")).alias("avg_profit"),
    ).orderBy(F.col("Discount").asc_nulls_first())


def loss_making_segments(orders: DataFrame) -> DataFrame:
    """(Category, Region) segments whose unrounded profit is below zero, worst
    loss first, whatever their sales."""
    t = orders.groupBy("Category", "Region").agg(_sales_sum(), _profit_sum()).where(F.col("_P") < 0)
    return t.select(
        "Category", "Region", r2("_S").alias("total_sales"), r2("_P").alias("total_profit")
    ).orderBy(
        F.col("total_profit").asc_nulls_first(),
        F.col("Category").asc_nulls_first(),
        F.col("Region").asc_nulls_first(),
    )


def customer_pareto_folded(
    orders: DataFrame, band_pct: float = PARETO_BAND_PCT, buckets: int | None = None
) -> DataFrame:
    """The Pareto report with customers keyed by a folded name: the name in
    Unicode compatibility decomposition, combining marks removed, lower-cased
    (white space kept). 'Zoë X', 'ZOË X' and a decomposed 'Zoë X' merge.

    Sales are first summed per exact name, so the Python folding runs once per
    distinct name rather than once per order line.
    """
    per_name = materialize(orders.groupBy("Customer_Name").agg(_sales_sum()))
    keyed = per_name.select(fold_name(F.col("Customer_Name")).alias("customer_key"), "_S")
    customers = keyed.groupBy("customer_key").agg(exact_sum("_S").alias("_S"))
    return _pareto(customers, "customer_key", band_pct, buckets)
