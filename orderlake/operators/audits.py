"""Data audits of the fact table that explain what the reports see.

* :func:`ship_date_anomalies` counts, per market, lines shipped before they
  were ordered and lines missing a date: both distort delivery figures and
  both come from the source system.
* :func:`customer_name_variants` lists customer names that differ only in
  case, accents or compatibility forms, the spellings the case-folded Pareto
  report merges, so an account manager can see which accounts were joined.

Both are grouped aggregations; the name folding runs on distinct names only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import r2, ratio
from orderlake.functions.text import fold_name


def ship_date_anomalies(orders: DataFrame) -> DataFrame:
    """Per Market (null is one group): lines, lines whose Ship_Date is before
    their Order_Date, lines missing either date, and the share of dated lines
    shipped early, as a rounded percentage. Sorted by Market, null first."""
    both = F.col("Order_Date").isNotNull() & F.col("Ship_Date").isNotNull()
    t = orders.groupBy("Market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(both & (F.col("Ship_Date") < F.col("Order_Date"))).alias("shipped_before_order"),
        F.count_if(~both).alias("missing_date"),
        F.count_if(both).alias("_dated"),
    )
    return t.select(
        "Market",
        F.col("lines").cast(T.LongType()),
        F.col("shipped_before_order").cast(T.LongType()),
        F.col("missing_date").cast(T.LongType()),
        r2(ratio("shipped_before_order", "_dated") * 100.0).alias("early_pct"),
    ).orderBy(F.col("Market").asc_nulls_first())


def customer_name_variants(orders: DataFrame) -> DataFrame:
    """Every exact customer name whose folded key (compatibility
    decomposition, combining marks removed, lower case) is shared with at
    least one other exact name: customer_key, Customer_Name, its lines and
    total_sales. Sorted by customer_key, then Customer_Name."""
    names = orders.where(F.col("Customer_Name").isNotNull()).groupBy("Customer_Name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Sales").alias("_S")
    )
    keyed = names.withColumn("customer_key", fold_name(F.col("Customer_Name")))
    shared = keyed.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1)
    return (
        keyed.join(shared, "customer_key", "left_semi")
        .select(
            "customer_key",
            "Customer_Name",
            F.col("lines").cast(T.LongType()),
            r2("_S").alias("total_sales"),
        )
        .orderBy("customer_key", "Customer_Name")
    )
