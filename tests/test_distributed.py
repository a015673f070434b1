"""Distributed building blocks against plain single-machine answers.

Inputs are small rows built here, with ties, nulls and one dominant key, and
the distributed operators are forced to use several ranges so the cross-range
offsets are exercised.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.functions.text import fold_text
from orderlake.operators import approx, dashboard, profile, reports
from orderlake.operators.running import running_total
from orderlake.sources.tables import warehouse_orders

values = st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, descending=st.booleans(), buckets=st.integers(min_value=1, max_value=7))
def test_running_total_equals_global_window(spark, vals, descending, buckets):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, v double")
    got = running_total(df, "v", "v", "run", descending=descending, total_out="tot", buckets=buckets)
    order = F.col("v").desc() if descending else F.col("v").asc()
    w = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("v").over(w))
    g = {r["id"]: (r["run"], r["tot"]) for r in got.collect()}
    total = float(sum(vals))
    for r in want.collect():
        assert g[r["id"]] == (r["run"], total)


def test_running_total_per_group_with_nulls(spark):
    data = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", None), ("b", 5.0), ("b", 1.0), (None, 3.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = running_total(df.withColumn("one", F.lit(1)), "v", "one", "upto", descending=False, by="g", buckets=3)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("upto", F.count(F.lit(1)).over(w))
    assert sorted(map(tuple, got.select("g", "v", "upto").collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=40))
def test_exact_quartiles_match_numpy(spark, vals):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "x double")
    got = profile.numeric_profile(df, cols=["x"], buckets=3).collect()[0]
    present = np.array([v for v in vals if v is not None], dtype=float)
    assert got["count"] == len(present)
    if len(present) == 0:
        assert got["median"] is None and got["mean"] is None
        return
    for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        assert got[name] == pytest.approx(float(np.quantile(present, p)), abs=1e-9)
    assert got["mean"] == pytest.approx(present.mean())
    if len(present) >= 2:
        assert got["std"] == pytest.approx(present.std(ddof=1))
    else:
        assert got["std"] is None


def test_nan_is_not_a_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,), (None,)], "x double")
    got = profile.numeric_profile(df, cols=["x"]).collect()[0]
    assert (got["count"], got["median"], got["max"]) == (2, 2.0, 3.0)


def _pareto_brute(pdf: pd.DataFrame, key: pd.Series, band: float = 85.0):
    sums = pdf.assign(k=key).groupby("k", dropna=False)["Sales"].sum()
    total = sums.sum()
    out = []
    for k, s in sums.items():
        c = sums[sums >= s].sum()
        cum = round(c / total * 100 * 100) / 100
        if cum <= band:
            out.append((None if pd.isna(k) else k, round(s * 100) / 100, round(s / total * 100 * 100) / 100, cum))
    return sorted(out, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))


def test_folded_pareto_matches_brute_force(spark, sf001):
    orders = warehouse_orders(spark, sf001)
    pdf = orders.select("Customer_Name", "Sales").toPandas()
    key = pdf["Customer_Name"].map(lambda s: None if s is None else fold_text(s))
    want = _pareto_brute(pdf, key)
    got = [tuple(r) for r in reports.customer_pareto_folded(orders, buckets=5).collect()]
    assert [r[0] for r in got] == [r[0] for r in want]
    for g, w in zip(got, want):
        assert g[1:] == pytest.approx(w[1:], abs=0.0100001)


def test_fold_text_merges_spellings():
    decomposed = "Zoe\u0308 X"
    assert fold_text("Zoë X") == fold_text("ZOË X") == fold_text(decomposed) == "zoe x"
    assert fold_text("Zoë X ") != fold_text("Zoë X")


def test_customer_pareto_ties_share_running_share(spark):
    # Two tied customers straddle the band: both pass or both fail together.
    data = [("a", 50.0), ("b", 20.0), ("c", 20.0), ("d", 10.0)]
    df = spark.createDataFrame(data, "Customer_Name string, Sales double")
    got = [tuple(r) for r in reports.customer_pareto(df, buckets=3).collect()]
    assert got == [("a", 50.0, 50.0, 50.0)]
    got = [tuple(r) for r in reports.customer_pareto(df, band_pct=90, buckets=3).collect()]
    assert got == [("a", 50.0, 50.0, 50.0), ("b", 20.0, 20.0, 90.0), ("c", 20.0, 20.0, 90.0)]


@pytest.mark.parametrize("capacity", [3, 10, 60, 2000])
def test_approx_top_customers_is_exact_top(spark, sf001, capacity):
    orders = warehouse_orders(spark, sf001).repartition(6, "Row_ID")
    want = [tuple(r) for r in dashboard.top_customers(orders).collect()]
    got = [tuple(r) for r in approx.approx_top_customers(orders, capacity=capacity).collect()]
    assert got == want


def test_approx_region_orders_within_tolerance(spark, sf001):
    orders = warehouse_orders(spark, sf001)
    exact = {r["Region"]: r["order_count"] for r in reports.region_performance(orders).collect()}
    got = approx.approx_region_orders(orders, exact_below=100).collect()
    assert {r["Region"] for r in got} == set(exact)
    for r in got:
        e = exact[r["Region"]]
        if e < 100:
            assert r["order_count"] == e
        else:
            assert abs(r["order_count"] - e) <= 0.05 * e


def test_approx_profile_quartiles_near_exact(spark, sf001):
    orders = warehouse_orders(spark, sf001)
    exact = {r["column"]: r for r in profile.numeric_profile(orders).collect()}
    got = {r["column"]: r for r in profile.approx_numeric_profile(orders).collect()}
    pdf = orders.select("Sales", "Profit", "Quantity", "Discount").toPandas()
    for col, r in got.items():
        assert r["count"] == exact[col]["count"]
        vals = np.sort(pdf[col].dropna().to_numpy(dtype=float))
        n = len(vals)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            lo = np.searchsorted(vals, r[name], side="left")
            hi = np.searchsorted(vals, r[name], side="right") - 1
            target = (n - 1) * p
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_join_by_blocks_matches_plain_join_and_spreads_a_hot_key(spark):
    from orderlake.operators.keyed_join import join_per_key

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made-up lines: file "hot" holds a third of them.
        lines = spark.createDataFrame(
            [("hot" if i % 3 == 0 else f"f{i % 50}", i) for i in range(3000)], "file_name string, line_no long"
        )
        heads = spark.createDataFrame([(f"f{i}", i) for i in range(50)] + [("hot", 99)], "file_name string, width int")
        # One file with far-off and missing numbers, one without a head.
        lines = lines.unionAll(
            spark.createDataFrame([("odd", 10**15), ("odd", None), ("odd", 3), ("none", 1)], lines.schema)
        )
        heads = heads.unionAll(spark.createDataFrame([("odd", 7)], heads.schema))
        columns = ["file_name", "line_no", "width"]
        for how in ("inner", "left"):
            joined = join_per_key(lines, heads, "file_name", "line_no", how, rows_per_task=1000)
            plain = lines.join(heads, "file_name", how)
            assert Counter(map(tuple, joined.select(columns).collect())) == Counter(
                map(tuple, plain.select(columns).collect())
            )
        tasks = joined.where(F.col("file_name") == "hot").select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
