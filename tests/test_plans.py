"""Physical plans: column pruning, no per-row Python, no window over fact rows
or over all customers in a single partition."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from orderlake.operators import cube
from orderlake.plans import drop_jobs, incremental, warehouse_reports
from orderlake.sources.tables import warehouse_orders

WAREHOUSE_JOBS = [
    "executive_summary", "monthly_trend", "yoy_growth", "customer_pareto", "significant_segments",
    "region_performance", "negative_margin_subcategories", "discount_impact", "loss_making_segments",
    "kpi_cards", "top_customers", "top_customers_cumulative", "segment_profitability", "subcategory_margins",
    "numeric_profile", "constraint_check", "discount_break_even", "discount_profit_fit", "approx_region_orders",
]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_no_python_in_report_plans(spark, sf001, capsys, name):
    text = plan_text(getattr(warehouse_reports, name)(spark, sf001), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_folded_names_run_python_only_on_distinct_names(spark, sf001, capsys):
    text = plan_text(warehouse_reports.customer_pareto_folded(spark, sf001), capsys)
    assert "warehouse_orders" not in text.split("ArrowEvalPython")[-1]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("executive_summary", {"Sales", "Profit"}),
        ("region_performance", {"Region", "Order_ID", "Sales", "Profit"}),
        ("discount_impact", {"Discount", "Sales", "Profit"}),
    ],
)
def test_scans_read_only_needed_columns(spark, sf001, capsys, name, columns):
    text = plan_text(getattr(warehouse_reports, name)(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        assert {f.split(":")[0] for f in schema.split(",")} == columns


def test_pareto_window_is_partitioned_by_range(spark, sf001, capsys):
    text = plan_text(warehouse_reports.customer_pareto(spark, sf001), capsys)
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: \[([^\]]*)\]\nArguments: \[(.*)\], \[(.*)\], \[(.*)\]", text)
    assert windows
    for inputs, _, partition, _ in windows:
        if "_bucket_total" in inputs:
            continue  # one row per range
        assert "_range_bucket" in partition


def test_drop_file_header_join_is_by_file(spark, sf001, capsys):
    text = plan_text(drop_jobs.drop_file_ingest(spark, sf001), capsys)
    assert "Join LeftOuter" in text or "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in text


def test_cutoff_filter_reaches_the_scan(spark, sf001, capsys):
    appended = incremental.after_cutoff(warehouse_orders(spark, sf001), dt.datetime(2024, 6, 1))
    text = plan_text(appended, capsys)
    assert "GreaterThan(Order_Date,2024-06-01T00:00)" in text


def test_sales_cube_deals_each_order_out_once(spark):
    """Orders are shuffled by their number alone, not once for every drill-down."""
    rows = [("A", "2024-01-01", "x", "East", None, 1.0), ("A", "2024-01-02", "y", "East", None, 2.0), (None, "2024-01-02", "z", None, "s", 4.0)]
    lines = spark.createDataFrame(rows, "Order_ID string, day string, Category string, Region string, Segment string, Sales double")
    found = cube.sales_cube(lines.selectExpr("*", "cast(day as timestamp_ntz) as Order_Date", "-Sales as Profit"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\((Order_ID[^)]*)\)", plan)
    assert dealt and not any("split_by" in keys for keys in dealt)
    got = {(r["split_by"], r["Category"], r["Region"]): (r["orders"], r["total_sales"], r["total_profit"]) for r in found.collect()}
    assert got["", None, None] == (1, 7.0, -7.0)
    assert got["Category", "x", None] == (1, 1.0, -1.0) and got["Category", "z", None] == (0, 4.0, -4.0)
    assert got["Region", None, "East"] == (1, 3.0, -3.0) and got["Region", None, None] == (0, 4.0, -4.0)
