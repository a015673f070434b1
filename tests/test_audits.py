"""Audits and the discount fit on a few hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.operators.audits import ship_date_anomalies
from orderlake.operators.discounts import discount_profit_fit
from orderlake.operators.quality import constraint_check, unparsed_dates
from orderlake.plans import extract_jobs
from orderlake.plans.incremental import cutoff_audit

JAN, FEB, MAR = (dt.datetime(2024, m, 1) for m in (1, 2, 3))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_each_constraint_counts_its_own_rows(spark):
    nan = float("nan")
    rows = [
        (1, 10.0, 1.0, 0.0, 10.0), (1, 10.0, 1.0, 0.0, 10.0), (1, 10.0, 1.0, 0.0, 10.0),  # two copies
        (2, None, 1.0, None, None), (3, nan, nan, 1.0, None), (4, -5.0, 1.0, 1.5, -20.0), (5, 0.0, 3.0, -0.1, 0.0), (6, 10.0, 1.0, 0.0, 10.02),
    ]
    found = constraint_check(spark.createDataFrame(rows, "Row_ID long, Sales double, Profit double, Discount double, Profit_Margin double"))
    counts = {r["rule"]: r["violations"] for r in found.collect()}
    assert counts == {
        "sales_present": 2, "profit_present": 1, "sales_non_negative": 1, "discount_fraction": 2, "rows_distinct": 2, "margin_matches": 1,
    }
    assert all(r["passed"] == (r["violations"] == 0) for r in found.collect())


def test_unparsed_dates_by_column_and_text(spark):
    rows = [("bad", "2024-01-01"), ("bad", None), ("2023-02-30", "bad"), ("2024-02-29 10:00:00", "2024-2-9")]
    found = unparsed_dates(spark.createDataFrame(rows, "Order_Date string, Ship_Date string"))
    assert set(_rows(found)) == {
        ("Order_Date", "bad", 2), ("Order_Date", "2023-02-30", 1), ("Ship_Date", None, 1), ("Ship_Date", "bad", 1), ("Ship_Date", "2024-2-9", 1),
    }


def test_cutoff_audit(spark):
    kinds = "Order_Date timestamp_ntz, Sales double"
    new = spark.createDataFrame([(FEB, 1.0), (MAR, 2.0), (MAR, 3.0), (JAN, 4.0), (None, 5.0)], kinds)
    held = spark.createDataFrame([(FEB, 0.0), (None, 0.0)], kinds)
    assert _rows(cutoff_audit(held, new)) == [("appended", 2, 5.0, FEB), ("same_day_or_earlier", 2, 5.0, FEB), ("no_date", 1, 5.0, FEB)]
    assert _rows(cutoff_audit(held.where("false"), new))[0] == ("appended", 5, 15.0, None)


def test_a_line_through_three_discounts(spark):
    rows = [(0.0, 10.0), (0.5, 0.0), (0.5, 2.0), (1.0, -8.0), (None, 99.0)]
    n, slope, intercept, r = _rows(discount_profit_fit(spark.createDataFrame(rows, "Discount double, Profit double")))[0]
    assert (n, slope, intercept) == (4, pytest.approx(-18), pytest.approx(10)) and r == pytest.approx(-9 / (0.5 * 164) ** 0.5)


def test_lines_shipped_before_they_were_ordered(spark):
    rows = [("US", FEB, JAN), ("US", JAN, FEB), ("US", JAN, JAN), ("US", None, JAN), ("EU", JAN, None)]
    found = ship_date_anomalies(spark.createDataFrame(rows, "Market string, Order_Date timestamp_ntz, Ship_Date timestamp_ntz"))
    assert _rows(found) == [("EU", 1, 0, 1, None), ("US", 4, 1, 1, 33.33)]


@pytest.fixture
def small_tables(spark, tmp_path):
    """A made-up extract and warehouse: one line without a region, one month that only one of them has."""
    fields = "Row_ID long, Category string, Region string, Sales double, Profit double, Quantity long, Discount double, Order_Date {0}, Ship_Date {0}"
    extract = [(1, "A", "N", 10.0, 1.0, 1, 0.0, "2024-01-05", None), (1, "A", "N", 10.0, 1.0, 1, 0.0, "2024-01-05", None)]
    extract += [(2, "A", None, 5.0, 2.0, 1, 0.0, "2024-02-05", None), (3, "A", "N", None, 2.0, 1, 0.0, "2024-03-05", None)]
    spark.createDataFrame(extract, fields.format("string")).write.parquet(str(tmp_path / "order_extract.parquet"))
    held = [(1, "A", "N", 4.0, 1.0, 1, 0.0, JAN, None), (2, "A", "N", 6.0, 1.0, 1, 0.0, MAR, None)]
    spark.createDataFrame(held, fields.format("timestamp_ntz")).write.parquet(str(tmp_path / "warehouse_orders.parquet"))
    return str(tmp_path)


def test_months_of_a_reload_against_the_warehouse(spark, small_tables):
    assert _rows(extract_jobs.reload_month_diff(spark, small_tables)) == [
        ("2024-01", 4.0, 10.0, 6.0), ("2024-02", None, 5.0, 5.0), ("2024-03", 6.0, None, -6.0),
    ]


def test_what_the_summary_leaves_out(spark, small_tables):
    found = extract_jobs.summary_reconciliation(spark, small_tables).first().asDict()
    assert found == {
        "fact_rows": 2, "fact_sales": 15.0, "fact_profit": 3.0, "summary_sales": 10.0, "summary_profit": 1.0,
        "unsummarized_rows": 1, "gap_sales": 5.0, "gap_profit": 2.0,
    }
