"""Edge cases of the reports and the gate, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import dashboard, quality, reports, transform
from orderlake.plans import batches

FACT_DDL = (
    "Order_ID string, Order_Date timestamp_ntz, Customer_Name string, Region string, Category string, "
    "Sub_Category string, Sales double, Profit double, Discount double"
)


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT_DDL)


def row(order="O1", date=dt.datetime(2021, 1, 1), name="A", region="East", cat="Furniture", sub="Chairs",
        sales=10.0, profit=1.0, discount=0.0):
    return (order, date, name, region, cat, sub, sales, profit, discount)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_empty_table(spark):
    empty = fact(spark, [])
    assert collect(reports.executive_summary(empty)) == [(None, None, None)]
    for report in (reports.monthly_trend, reports.yoy_growth, reports.customer_pareto, reports.region_performance,
                   reports.discount_impact, reports.loss_making_segments):
        assert collect(report(empty)) == []
    assert collect(quality.duplicate_count(empty)) == [(0,)]


def test_identical_rows_with_null(spark):
    df = fact(spark, [row(region=None)] * 3)
    assert collect(quality.duplicate_count(df)) == [(2,)]
    assert quality.drop_duplicates(df).count() == 1


def test_rows_differing_only_in_bad_date_text_both_survive(spark):
    schema = "Order_ID string, Order_Date string, Sales double, Profit double"
    df = spark.createDataFrame([("A", "bad", 1.0, 1.0), ("A", "??", 1.0, 1.0)], schema)
    gated = quality.drop_critical_nulls(quality.drop_duplicates(df))
    out = transform.coerce_dates(gated, cols=["Order_Date"])
    assert out.count() == 2 and out.where(F.col("Order_Date").isNull()).count() == 2


def test_date_formats(spark):
    df = spark.createDataFrame(
        [("1/7/2021",), ("2021-01-07",), ("2021-01-07 13:45:10",), ("2023-02-30",), ("0000-00-00",), ("2204-05-01",),
         ("",), (None,), ("2021-1-7",), ("2021-01-07T10:00:00",)],
        "d string",
    )
    got = [r[0] for r in transform.coerce_dates(df, cols=["d"]).collect()]
    assert got == [None, dt.datetime(2021, 1, 7), dt.datetime(2021, 1, 7, 13, 45, 10), None, None,
                   dt.datetime(2204, 5, 1), None, None, None, None]
    first = transform.coerce_dates(df.limit(1), cols=["d"], fmt="M/d/yyyy").collect()[0][0]
    assert first == dt.datetime(2021, 1, 7)


def test_normalize_columns_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(ValueError):
        transform.normalize_columns(df)
    ok = transform.normalize_columns(spark.createDataFrame([(1,)], "`Row.ID` int"))
    assert ok.columns == ["Row_ID"]


def test_require_columns_names_every_absent_column(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "Sales double, Profit double")
    with pytest.raises(ValueError) as err:
        quality.require_columns(df)
    assert "Quantity" in str(err.value) and "Discount" in str(err.value)


def test_region_without_order_ids(spark):
    df = fact(spark, [row(order=None, region="North"), row(order=None, region="North")])
    assert collect(reports.region_performance(df)) == [("North", 0, 20.0, 2.0, None)]


def test_year_after_zero_sales_has_no_growth(spark):
    df = fact(spark, [row(date=dt.datetime(2020, 5, 1), sales=0.0), row(date=dt.datetime(2021, 5, 1), sales=50.0)])
    assert collect(reports.yoy_growth(df)) == [(2020, 0.0, None, None), (2021, 50.0, 50.0, None)]


def test_pareto_band_edges(spark):
    df = fact(spark, [row(name="A", sales=85004.0), row(name="B", sales=14996.0)])
    assert [r[0] for r in collect(reports.customer_pareto(df))] == ["A"]
    df = fact(spark, [row(name="A", sales=90.0), row(name="B", sales=10.0)])
    assert collect(reports.customer_pareto(df)) == []


def test_tiny_loss_margin(spark):
    df = fact(spark, [row(sub="Paper", sales=100000.0, profit=-1.0)])
    assert collect(reports.negative_margin_subcategories(df)) == [("Paper", 100000.0, -1.0, 0.0)]
    assert collect(dashboard.subcategory_margins(df)) == [("Paper", 0.0, False)]


def test_top_customers_ties_by_name(spark):
    df = fact(spark, [row(name=f"C{i:02d}", sales=5.0) for i in range(21)])
    got = [r[0] for r in collect(dashboard.top_customers(df))]
    assert got == [f"C{i:02d}" for i in range(20)]


def test_names_compare_exactly_unless_folded(spark):
    df = fact(spark, [row(name="José"), row(name="jose"), row(name="JOSE")])
    assert reports.customer_pareto(df, band_pct=100).count() == 3
    assert collect(reports.customer_pareto_folded(df, band_pct=100)) == [("jose", 30.0, 100.0, 100.0)]


def test_profit_matrix_missing_pair_is_null(spark):
    df = fact(spark, [row(cat="Furniture", region="East"), row(cat="Furniture", region="West"),
                      row(cat="Technology", region="East")])
    got = collect(dashboard.profit_matrix(df, regions=["East", "West"]))
    assert got == [("Furniture", 1.0, 1.0), ("Technology", 1.0, None)]
    assert collect(dashboard.profit_matrix(df)) == [("Furniture", {"East": 1.0, "West": 1.0}), ("Technology", {"East": 1.0})]


def test_batch_continues_after_a_failing_report(spark, tmp_path):
    df = fact(spark, [row()])
    items = [
        ("summary", reports.executive_summary),
        ("broken", "SELECT no_such_column FROM warehouse_orders"),
        ("trend", reports.monthly_trend),
    ]
    status = collect(batches.run_reports(spark, df, str(tmp_path / "out"), items))
    assert status == [("summary", 1, "ok", 1), ("broken", 2, "failed", None), ("trend", 3, "ok", 1)]
    assert spark.read.parquet(str(tmp_path / "out" / "trend")).count() == 1


def test_caller_rules_count_each_copy(spark):
    df = fact(spark, [row(sales=-1.0), row(sales=-1.0), row(sales=5.0, discount=None), row(sales=None)])
    rules = {"negative_sales": F.col("Sales") < 0, "no_discount": F.col("Discount").isNull()}
    got = collect(quality.check_constraints(df, rules))
    assert got == [("negative_sales", 2, False), ("no_discount", 1, False), ("rows_distinct", 1, False)]


def test_customer_name_variants_match_brute_force(spark, sf001):
    from orderlake.functions.text import fold_text
    from orderlake.operators import audits
    from orderlake.sources.tables import warehouse_orders

    orders = warehouse_orders(spark, sf001)
    pdf = orders.select("Customer_Name", "Sales").toPandas().dropna(subset=["Customer_Name"])
    per_name = pdf.groupby("Customer_Name").agg(lines=("Sales", "size"), s=("Sales", "sum")).reset_index()
    per_name["key"] = per_name["Customer_Name"].map(fold_text)
    spellings = per_name.groupby("key")["Customer_Name"].transform("size")
    want = sorted(
        (r.key, r.Customer_Name, int(r.lines), round(r.s * 100) / 100)
        for r in per_name[spellings > 1].itertuples()
    )
    got = [tuple(r) for r in audits.customer_name_variants(orders).collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) <= 0.0100001 for g, w in zip(got, want))
    assert got, "the tables hold second accounts spelled differently"


def test_explicit_format_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([("3/26/2023 02:30",), ("13/1/2023 00:00",)], "d string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on this day does not exist in Berlin (clocks jump to 03:00).
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = [r[0] for r in transform.coerce_dates(df, cols=["d"], fmt="M/d/yyyy HH:mm").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2023, 3, 26, 2, 30), None]
