"""Laws the results obey whatever the data: monthly totals add up to the grand
total, results do not depend on how the input is partitioned, de-duplication
is idempotent, and the gate accounts for every row read."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import month_text
from orderlake.operators import dashboard, quality, reports
from orderlake.plans import batches
from orderlake.sources.tables import order_extract, warehouse_orders


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _flat(row):
    """The values of a row by place, those of a map by place and key."""
    found = {}
    for i, v in enumerate(row):
        found |= {f"{i}.{k}": x for k, x in v.items()} if isinstance(v, dict) else {str(i): v}
    return found


def test_monthly_sums_add_up_to_grand_total(spark, odd_dir):
    orders = warehouse_orders(spark, odd_dir)
    monthly = orders.groupBy(month_text("Order_Date")).agg(F.sum("Sales").alias("s"), F.sum("Profit").alias("p"))
    m = monthly.agg(F.sum("s"), F.sum("p")).collect()[0]
    t = orders.agg(F.sum("Sales"), F.sum("Profit")).collect()[0]
    assert m[0] == pytest.approx(t[0], rel=1e-12) and m[1] == pytest.approx(t[1], rel=1e-12)


@pytest.mark.parametrize(
    "report",
    [
        reports.executive_summary, reports.monthly_trend, reports.yoy_growth, reports.customer_pareto,
        reports.region_performance, reports.discount_impact, reports.loss_making_segments,
        dashboard.top_customers, dashboard.subcategory_margins,
    ],
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, report):
    orders = warehouse_orders(spark, odd_dir)
    one = _rows(report(orders.coalesce(1)))
    many = _rows(report(orders.repartition(7, "Row_ID")))
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a == pytest.approx(b, abs=0.0100001)


def test_dedup_is_idempotent_and_gate_accounts_for_rows(spark, odd_dir):
    extract = order_extract(spark, odd_dir)
    once = quality.drop_duplicates(extract)
    assert quality.drop_duplicates(once).count() == once.count()
    assert quality.duplicate_count(once).collect()[0][0] == 0
    kept = quality.drop_critical_nulls(once).count()
    dups = quality.duplicate_count(extract).collect()[0][0]
    missing = once.where(quality.is_missing("Sales") | quality.is_missing("Profit")).count()
    assert extract.count() == dups + missing + kept


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c", None]),
            st.sampled_from([0.0, 1.5, 2.0, -3.0, None, float("nan")]),
            st.sampled_from([1.0, -1.0, None]),
        ),
        max_size=25,
    )
)
def test_gate_laws_on_generated_rows(spark, rows):
    df = spark.createDataFrame(rows, "Customer_Name string, Sales double, Profit double")
    once = quality.drop_duplicates(df)
    assert quality.drop_duplicates(once).count() == once.count()
    dups = quality.duplicate_count(df).collect()[0][0]
    gated = quality.drop_critical_nulls(once)
    dropped = once.count() - gated.count()
    assert df.count() == dups + dropped + gated.count()
    assert gated.where(quality.is_missing("Sales") | quality.is_missing("Profit")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_batches_read_the_same_through_the_report_cube(spark, request, tmp_path, folder):
    orders = warehouse_orders(spark, request.getfixturevalue(folder))
    runs = ((batches.run_reports, batches.BUSINESS_REPORTS), (batches.build_datasets, batches.CHART_DATASETS))
    for runner, items in runs:
        shared, plain = tmp_path / f"{runner.__name__}_shared", tmp_path / f"{runner.__name__}_plain"
        a = _rows(runner(spark, orders, str(shared), items, share_scans=True))
        b = _rows(runner(spark, orders, str(plain), items, share_scans=False))
        assert a == b
        for name, _ in items:
            x = _rows(spark.read.parquet(str(shared / name)))
            y = _rows(spark.read.parquet(str(plain / name)))
            assert len(x) == len(y), name
            for r, s in zip(x, y):
                assert _flat(r) == pytest.approx(_flat(s), abs=0.0100001), name
