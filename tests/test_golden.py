"""A ten-row dirty CSV carried from ingest through the load to every report.

The rows are made up for the test. They hold an exact repeat (100 vs 100.0),
a quoted name with a comma and doubled quotes, an unreadable ship date, an
impossible order date, zero sales, a missing region and missing measures
('', NA, NaN). Expected values were worked out by hand.
"""

from __future__ import annotations

import math

import pytest

from orderlake.operators import dashboard, profile, quality, reports, transform
from orderlake.plans import etl
from orderlake.sources.csv_ingest import csv_ingest

GOLDEN_CSV = '''Order.ID,Order.Date,Ship.Date,Customer.Name,Region,Category,Sub.Category,Sales,Profit,Quantity,Discount
A1,2021-01-05,2021-01-08,Ada,East,Furniture,Chairs,100,20,2,0.0
A1,2021-01-05,2021-01-08,Ada,East,Furniture,Chairs,100.0,20,2,0
A1,2021-01-05,2021-01-08,Ada,East,Furniture,Tables,300,-60,1,0.4
A2,2021-02-10,bad,"Bo, ""B""",West,Technology,Phones,200,50,1,0.0
A3,2023-03-15,2023-03-18,Zoë,West,Technology,Phones,200,40,3,0.2
A4,2023-03-20,2023-03-22,Dee,East,Technology,Cables,0,-5,1,0.4
A5,2023-02-30,2023-03-02,Dee,West,Furniture,Chairs,150,30,1,0.2
A6,2023-04-01,2023-04-03,Eli,,Technology,Phones,50,5,1,0.0
A7,2023-05-01,2023-05-03,Eli,East,Furniture,Chairs,,10,1,0.0
A8,2023-05-02,2023-05-04,Eli,East,Furniture,Chairs,NA,NaN,1,0.0
'''

BO = 'Bo, "B"'


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "orders.csv"
    path.write_text(GOLDEN_CSV, encoding="utf-8")
    return csv_ingest(spark, str(path))


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory):
    out = tmp_path_factory.mktemp("golden_load")
    return etl.run_etl(spark, raw, str(out / "fact"), str(out / "summary"))


@pytest.fixture(scope="module")
def fact(spark, loaded):
    return spark.read.parquet(loaded.fact_path)


def test_gate_counts(raw):
    renamed = transform.normalize_columns(raw)
    assert rows(quality.duplicate_count(renamed)) == [(1,)]
    assert rows(quality.null_counts(quality.drop_duplicates(renamed))) == [("Sales", 2), ("Profit", 1)]


def test_load_audit(spark, loaded):
    audit = dict(rows(loaded.audit(spark)))
    assert audit == {
        "rows_read": 10,
        "columns_read": 11,
        "rows_after_dedup": 9,
        "rows_after_null_drop": 7,
        "fact_rows": 7,
        "summary_rows": 4,
    }


def test_stage_row_audit_matches_load(spark, raw, loaded):
    assert dict(rows(quality.stage_row_audit(raw))) == loaded.counts


def test_dates_and_margins(fact):
    by_id = {}
    for r in fact.collect():
        by_id.setdefault(r["Order_ID"], []).append(r)
    assert by_id["A2"][0]["Ship_Date"] is None
    assert by_id["A5"][0]["Order_Date"] is None
    margins = sorted(r["Profit_Margin"] for r in fact.collect())
    assert margins == sorted([20.0, -20.0, 25.0, 20.0, 0.0, 20.0, 10.0])


def test_summary_table(spark, loaded):
    got = sorted(rows(spark.read.parquet(loaded.summary_path)))
    assert got == [
        ("Furniture", "East", 400.0, -40.0, -10.0),
        ("Furniture", "West", 150.0, 30.0, 20.0),
        ("Technology", "East", 0.0, -5.0, 0.0),
        ("Technology", "West", 400.0, 90.0, 22.5),
    ]


def test_reports(fact):
    assert rows(reports.executive_summary(fact)) == [(1000.0, 80.0, 8.0)]
    assert rows(reports.monthly_trend(fact)) == [
        (None, 150.0, 30.0),
        ("2021-01", 400.0, -40.0),
        ("2021-02", 200.0, 50.0),
        ("2023-03", 200.0, 35.0),
        ("2023-04", 50.0, 5.0),
    ]
    assert rows(reports.yoy_growth(fact)) == [
        (None, 150.0, None, None),
        (2021, 600.0, 450.0, 300.0),
        (2023, 250.0, -350.0, -58.33),
    ]
    assert rows(reports.customer_pareto(fact)) == [
        ("Ada", 400.0, 40.0, 40.0),
        (BO, 200.0, 20.0, 80.0),
        ("Zoë", 200.0, 20.0, 80.0),
    ]
    assert rows(reports.customer_pareto(fact, band_pct=70)) == [("Ada", 400.0, 40.0, 40.0)]
    assert rows(reports.significant_segments(fact)) == []
    assert rows(reports.significant_segments(fact, min_sales=150)) == [
        ("Furniture", "East", 400.0, -40.0, -10.0),
        ("Technology", "West", 400.0, 90.0, 22.5),
    ]
    assert rows(reports.region_performance(fact)) == [
        ("West", 3, 550.0, 120.0, 40.0),
        ("East", 2, 400.0, -45.0, -22.5),
        (None, 1, 50.0, 5.0, 5.0),
    ]
    assert rows(reports.negative_margin_subcategories(fact)) == [("Tables", 300.0, -60.0, -20.0)]
    assert rows(reports.discount_impact(fact)) == [
        (0.0, 3, 350.0, 75.0, 25.0),
        (0.2, 2, 350.0, 70.0, 35.0),
        (0.4, 2, 300.0, -65.0, -32.5),
    ]
    assert rows(reports.loss_making_segments(fact)) == [
        ("Furniture", "East", 400.0, -40.0),
        ("Technology", "East", 0.0, -5.0),
    ]


def test_dashboard(fact):
    assert rows(dashboard.kpi_cards(fact)) == [
        ("Total Sales", "$1,000"),
        ("Total Profit", "$80"),
        ("Margin %", "8.0%"),
    ]
    assert rows(dashboard.top_customers_cumulative(fact, n=3)) == [
        ("Ada", 400.0, 50.0),
        (BO, 200.0, 75.0),
        ("Zoë", 200.0, 100.0),
    ]
    seg = rows(dashboard.segment_profitability(fact))
    assert len(seg) == 5
    assert ("Technology", "East", -5.0, None) in seg
    assert ("Technology", None, 5.0, 10.0) in seg
    assert rows(dashboard.profit_matrix(fact, regions=["East", "West"])) == [
        ("Furniture", -40.0, 30.0),
        ("Technology", -5.0, 90.0),
    ]
    assert rows(dashboard.subcategory_margins(fact)) == [
        ("Cables", None, False),
        ("Tables", -20.0, True),
        ("Chairs", 20.0, False),
        ("Phones", 21.11, False),
    ]


def test_sales_profile(fact):
    sales = rows(profile.numeric_profile(fact, cols=["Sales"]))[0]
    name, count, mean, std, lo, q25, median, q75, hi = sales
    assert (name, count, lo, q25, median, q75, hi) == ("Sales", 7, 0.0, 75.0, 150.0, 200.0, 300.0)
    assert math.isclose(mean, 1000 / 7)
    assert round(std, 2) == 101.77


def test_reload_from_csv_path(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(GOLDEN_CSV, encoding="utf-8")
    result = etl.reload_from_csv(spark, str(path), str(tmp_path / "warehouse"))
    assert result.counts["fact_rows"] == 7 and result.counts["summary_rows"] == 4
    assert spark.read.parquet(str(tmp_path / "warehouse" / "fact")).count() == 7
