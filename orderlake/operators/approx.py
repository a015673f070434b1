"""Approximate variants of the reports, for very large fact tables.

* :func:`approx_region_orders` counts distinct orders with HyperLogLog++
  sketches (``approx_count_distinct``), so no (Region, Order_ID) pairs are
  shuffled. Regions whose estimate is small are recounted exactly, which is
  cheap because they hold few orders.
* :func:`approx_top_customers` finds the largest customers from per-task
  summaries instead of a full shuffle of per-customer totals, then computes
  the listed customers' totals exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import r2, ratio
from orderlake.session import materialize

#: Relative standard deviation of the distinct-order sketches.
DISTINCT_RSD = 0.01
#: Below this estimate a region's distinct orders are counted exactly.
EXACT_BELOW = 1000


def approx_region_orders(orders: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """region_performance with estimated distinct order counts.

    Sales and profit are exact. ``order_count`` is a HyperLogLog++ estimate
    (about ``rsd`` relative error), replaced by the exact count for regions
    whose estimate is under ``exact_below``; the profit per order uses it.
    """
    t = orders.groupBy("Region").agg(
        F.approx_count_distinct("Order_ID", rsd).alias("_est"),
        F.sum("Sales").alias("_S"),
        F.sum("Profit").alias("_P"),
    )
    small = t.where(F.col("_est") < exact_below).select("Region")
    exact = (
        orders.join(small, orders["Region"].eqNullSafe(small["Region"]), "left_semi")
        .groupBy("Region", "Order_ID")
        .agg(F.lit(1).alias("_one"))
        .groupBy("Region")
        .agg(F.count("Order_ID").alias("_exact"))
    )
    joined = t.join(exact, t["Region"].eqNullSafe(exact["Region"]), "left").select(
        t["Region"], "_S", "_P", F.coalesce(F.col("_exact"), F.col("_est")).alias("order_count")
    )
    return joined.select(
        "Region",
        F.col("order_count").cast(T.LongType()).alias("order_count"),
        r2("_S").alias("total_sales"),
        r2("_P").alias("total_profit"),
        r2(ratio("_P", "order_count")).alias("avg_profit_per_order"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("Region").asc_nulls_first())


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("Customer_Name", T.StringType()),
        T.StructField("_est", T.DoubleType()),
        T.StructField("_floor", T.DoubleType()),
    ]
)


def _task_heavy_hitters(capacity: int):
    """Per task: exact partial sales per customer over the task's rows, of
    which only the ``capacity`` largest are emitted. The first emitted row also
    carries, as ``_floor``, the task's (capacity + 1)-th largest sum: the most
    any customer left out of this task's list can have in it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [
            pdf.groupby("Customer_Name", dropna=False, sort=False)["Sales"].sum() for pdf in batches if len(pdf)
        ]
        if not parts:
            return
        sums = pd.concat(parts).groupby(level=0, dropna=False, sort=False).sum()
        ordered = sums.sort_values(ascending=False, kind="stable")
        floor = float(ordered.iloc[capacity]) if len(ordered) > capacity else 0.0
        top = ordered.iloc[:capacity]
        names = [None if (isinstance(k, float) and pd.isna(k)) else k for k in top.index]
        floors = [floor] + [None] * (len(top) - 1)
        yield pd.DataFrame({"Customer_Name": names, "_est": top.to_numpy(dtype="float64"), "_floor": floors})

    return run


def approx_top_customers(orders: DataFrame, n: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``n`` largest customers by sales found from per-task summaries, with
    exact totals for those listed.

    Every task keeps its ``capacity`` largest partial customer sums. Summed
    over tasks, a customer's estimate undershoots its true total by at most the
    sum of the floors of the tasks that left it out, and that sum is at most
    total sales / (capacity + 1), and a customer on no list has at most that
    bound in all. Candidates are the customers whose estimate plus the bound
    reaches the n-th largest estimate; when the bound alone reaches it, every
    customer is a candidate. Candidates' exact totals come from a semi-join
    against the fact table, so the result is the exact top ``n``; only the
    work saved depends on the data. Sales must not be negative (they are net
    revenue).
    """
    sales = orders.select("Customer_Name", F.col("Sales").cast("double").alias("Sales")).where(
        F.col("Sales").isNotNull() & ~F.isnan("Sales")
    )
    summaries = sales.mapInPandas(_task_heavy_hitters(capacity), _SUMMARY_SCHEMA)
    summaries = materialize(summaries)
    slack = summaries.agg(F.coalesce(F.sum("_floor"), F.lit(0.0))).first()[0]
    estimates = summaries.groupBy("Customer_Name").agg(F.sum("_est").alias("_est"))
    nth = estimates.orderBy(F.col("_est").desc()).limit(n).agg(F.min("_est")).first()[0]
    if nth is None or slack >= nth:
        # A customer missing from every list may still reach the top: total
        # every customer exactly.
        kept = orders
    else:
        candidates = estimates.where(F.col("_est") + F.lit(slack) >= F.lit(nth)).select("Customer_Name")
        kept = orders.join(
            candidates, orders["Customer_Name"].eqNullSafe(candidates["Customer_Name"]), "left_semi"
        )
    exact = kept.groupBy("Customer_Name").agg(F.sum("Sales").alias("_S"))
    return (
        exact.orderBy(F.col("_S").desc_nulls_last(), F.col("Customer_Name").asc_nulls_first())
        .limit(n)
        .select("Customer_Name", r2("_S").alias("total_sales"))
    )
