"""Customer scores and the risk of losses, on hand-worked rows and held-out lines."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.operators.customers import customer_rfm, loss_risk
from orderlake.sources.tables import warehouse_orders


def test_scores_of_a_few_customers(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    rows = [("a", day(1), "1", 5.0), ("b", day(2), "2", 5.0), ("b", day(2), "2", 0.0), ("c", day(3), "3", 7.0), ("c", day(1), "4", 1.0)]
    rows += [("d", None, None, None), ("e", day(3), "5", 20.0), ("e", day(3), "5", 20.0), (None, day(9), "6", 99.0)]
    found = customer_rfm(spark.createDataFrame(rows, "Customer_ID string, Order_Date timestamp_ntz, Order_ID string, Sales double"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "a": (day(1), 1, 5.0, 2, 2, 2), "b": (day(2), 1, 5.0, 3, 2, 2), "c": (day(3), 2, 8.0, 4, 5, 4),
        "d": (None, 0, None, 1, 1, 1), "e": (day(3), 1, 40.0, 4, 2, 5),
    }
    assert customer_rfm(found.selectExpr("Customer_ID", "last_order Order_Date", "'' Order_ID", "total_sales Sales").where("false")).count() == 0


def test_risk_of_the_latest_year_as_earlier_ones_teach(spark, sf001):
    orders = warehouse_orders(spark, sf001)
    year = orders.agg(F.max(F.year("Order_Date"))).first()[0]
    latest = F.year("Order_Date") == year
    risks = loss_risk(orders)
    lines = risks.join(orders.where(latest).groupBy("Row_ID").agg(F.max(F.col("Profit") < 0).alias("lost")), "Row_ID").toPandas()
    assert risks.count() == orders.where(latest).count() and lines.loss_risk.between(0, 1).all()
    lost = lines.lost.fillna(False).astype(bool)
    losing, others = lines.loss_risk[lost].to_numpy(), np.sort(lines.loss_risk[~lost].to_numpy())
    below = np.searchsorted(others, losing) + np.searchsorted(others, losing, side="right")
    assert below.mean() / 2 / len(others) >= 0.93 and abs(lines.loss_risk.mean() - lost.mean()) < 0.04
    changed = orders.withColumn("Profit", F.when(latest, -F.col("Profit")).otherwise(F.col("Profit")))
    assert sorted(loss_risk(changed).collect()) == sorted(risks.collect())


def test_risk_of_unseen_and_missing_values(spark):
    schema = "Row_ID long, Order_Date timestamp_ntz, Sub_Category string, Discount double, Profit double"
    old, new = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)
    rows = [(1, old, "a", 0.5, -1.0), (2, old, "a", 0.0, 1.0), (3, old, None, None, 1.0), (4, old, "a", 0.5, -1.0), (5, None, "a", 0.5, 1.0)]
    asked = [(6, new, "z", 0.9, -1.0), (7, new, "a", float("nan"), 1.0), (8, new, "b", 0.52, None), (9, new, None, None, 1.0), (10, new, "a", 0.5, 1.0)]
    found = dict(map(tuple, loss_risk(spark.createDataFrame(rows + asked, schema), weight=2).collect()))
    half = (2 + 2 * 0.5) / 4  # two losing lines, and two with the share of all lines
    assert found == {
        6: 0.5, 7: pytest.approx(2 * (2 * 0.5 / 3) / 3), 8: half, 9: pytest.approx(8 / 27 * 0.5),
        10: pytest.approx((2 + 2 * (2 + 2 * half) / 4) / 4),
    }
    alone = spark.createDataFrame(asked, schema)
    assert {r[1] for r in loss_risk(alone).collect()} == {0.5} and loss_risk(alone.where("false")).count() == 0
