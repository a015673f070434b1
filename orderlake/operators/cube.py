"""Totals for every drill-down of the fact table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("order_year", "Category", "Region", "Segment")


def sales_cube(orders: DataFrame) -> DataFrame:
    """Distinct orders, sales and profit for every subset of order year, category,
    region and segment, the grand total included.

    ``split_by`` names the subset; dimensions outside it are null, and a null within
    it is a value like any other. An order with lines in several combinations counts
    once in each.

    Sums start from those of the full combinations. Orders are dealt out once, each with
    the combinations that its lines are in, and are counted from there in all sixteen
    subsets, so that no shuffle carries an order more than once and no task holds the
    orders of a large combination.
    """
    lines = orders.withColumn("order_year", F.year("Order_Date"))
    subsets = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]

    def as_seen(subset: tuple[str, ...], of: Callable[[str], Column]) -> Column:
        kept = [(of(d) if d in subset else F.lit(None).cast(lines.schema[d].dataType)).alias(d) for d in DIMENSIONS]
        return F.struct(F.lit(",".join(subset)).alias("split_by"), *kept)

    keys = ["split_by", *DIMENSIONS]
    full = lines.groupBy(*DIMENSIONS).agg(F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit"))
    sums = full.select("sales", "profit", F.inline(F.array(*[as_seen(s, F.col) for s in subsets])))

    by_order = lines.where("Order_ID is not null").groupBy("Order_ID").agg(F.collect_set(F.struct(*DIMENSIONS)).alias("seen"))

    def distinct(subset: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("seen", lambda line: as_seen(subset, line.getField)))

    counts = by_order.select(F.inline(F.flatten(F.array(*map(distinct, subsets))))).groupBy(*keys).agg(F.count("*").alias("orders"))

    return sums.unionByName(counts, allowMissingColumns=True).groupBy(*keys).agg(
        F.coalesce(F.sum("orders"), F.lit(0).cast("long")).alias("orders"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )
