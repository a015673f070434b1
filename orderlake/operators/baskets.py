"""Which sub-categories are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of different sub-categories that an order holds together, with the
    orders holding both, each of them, and the lift: how many times more often than by
    chance the two meet.

    A sub-category counts once an order, so repeated lines change nothing; lines
    without Order_ID or Sub_Category are left out. Each order becomes the sorted set
    of its sub-categories, and its pairs come from that set, never from a join of
    order lines. A sub-category paired with itself counts its orders, and a pair of
    nulls all orders, so one grouped count answers everything.
    """
    sets = (
        orders.where("Order_ID is not null and Sub_Category is not null")
        .groupBy("Order_ID")
        .agg(F.sort_array(F.collect_set("Sub_Category")).alias("held"))
    )
    nobody = F.lit(None).cast("string")
    pairs = F.flatten(
        F.transform("held", lambda a, at: F.transform(F.slice("held", at + 1, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    one = F.array(F.struct(nobody.alias("a"), nobody.alias("b")))
    counts = sets.select(F.inline(F.concat(pairs, one))).groupBy("a", "b").agg(F.count("*").alias("n"))
    # The windows run over one row for each pair of sub-categories.
    alone = F.when(F.col("a").eqNullSafe(F.col("b")), F.col("n"))
    known = counts.select(
        F.col("a").alias("sub_category_a"),
        F.col("b").alias("sub_category_b"),
        F.col("n").alias("orders_with_both"),
        F.max(alone).over(Window.partitionBy("a")).alias("orders_with_a"),
        F.max(alone).over(Window.partitionBy("b")).alias("orders_with_b"),
        F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy(F.lit(0))).alias("orders"),
    )
    lift = F.col("orders_with_both").cast("double") * F.col("orders") / (F.col("orders_with_a").cast("double") * F.col("orders_with_b"))
    return known.where("sub_category_a < sub_category_b").withColumn("lift", lift).drop("orders")
