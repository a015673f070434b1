"""Small made-up inputs on which loads, reports and parsers once went wrong."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools

import pytest
from pyspark.sql import functions as F

from orderlake.functions import parse_order_date
from orderlake.operators import dashboard, discounts, reports
from orderlake.plans import batches, incremental
from orderlake.sources.csv_ingest import csv_ingest
from orderlake.sources.drop_files import split_fields, to_long, unquote
from orderlake.sources.tables import FACT_COLUMNS, warehouse_orders
from tests.test_edges import fact, row


def test_fields_agree_with_the_csv_module(spark):
    kinds = ["", "East", '"Bo"', '"Bo, Ann"', '"a ""b"""', '""']
    lines = [",".join(p) for p in itertools.product(kinds, repeat=3)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r[0]: r[1] for r in df.select("line", F.transform(split_fields(F.col("line")), unquote)).collect()}
    assert got == {x: next(csv.reader(io.StringIO(x))) for x in lines}


def test_large_whole_numbers_survive(spark):
    texts = ["9100000000000000.0", "9223372036854775807.0", "12.0", "12.5", "x", "9223372036854775808.0"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [r[0] for r in df.select(to_long(F.col("v"))).collect()] == [9100000000000000, 2**63 - 1, 12, None, None, None]


@pytest.mark.parametrize("end", ["\n", "\r", " "])
def test_a_line_break_after_a_date_is_no_date(spark, end):
    df = spark.createDataFrame([("2021-01-05" + end,), ("2021-01-05",)], "d string")
    assert [r[0] for r in df.select(parse_order_date("d")).collect()] == [None, dt.datetime(2021, 1, 5)]


def test_equal_lines_in_any_order_tie(spark):
    amounts = [0.1, 0.2, 0.3, 1e7, 0.7]
    rows = [row(name="A", sales=s) for s in amounts] + [row(name="B", sales=s) for s in reversed(amounts)]
    found = reports.customer_pareto(fact(spark, rows).coalesce(1), band_pct=100).collect()
    assert [r["cumulative_pct"] for r in found] == [100.0, 100.0]


def test_a_reversed_sale_is_no_loss(spark):
    rows = [row(profit=p, sales=10.0, discount=0.1) for p in (0.1, 0.2, -0.3)]
    df = fact(spark, rows).coalesce(1)
    assert reports.loss_making_segments(df).count() == 0
    assert reports.negative_margin_subcategories(df).count() == 0
    assert discounts.discount_break_even(df).first()["break_even"] is None


def test_one_missing_column_fails_one_report(spark, tmp_path):
    df = fact(spark, [row()]).drop("Discount")
    status = [r["status"] for r in batches.run_reports(spark, df, str(tmp_path)).collect()]
    assert sorted(status) == ["failed"] + ["ok"] * 8


def test_regions_that_differ_in_case_can_be_written(spark, tmp_path):
    df = fact(spark, [row(region="Africa"), row(region="africa")])
    dashboard.profit_matrix(df).write.parquet(str(tmp_path / "m"))
    assert spark.read.parquet(str(tmp_path / "m")).first()["profit_by_region"] == {"Africa": 1.0, "africa": 1.0}


def test_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Sales,Profit\n1,2\n")
    (tmp_path / "b.csv").write_text("Profit,Sales\n2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_ingest(spark, str(tmp_path)).collect()


@pytest.fixture
def dated(spark, sf0001):
    """Makes fact rows ordered on the given days of January 2024."""
    schema = warehouse_orders(spark, sf0001).select(*FACT_COLUMNS).schema

    def make(*days):
        known = {"Sales": 1.0, "Profit": 1.0, "Row_ID": 1, "Profit_Margin": 100.0}
        rows = [known | {"Order_ID": f"o{d}", "Order_Date": dt.datetime(2024, 1, d)} for d in days]
        return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], schema)

    return make


def test_a_later_extract_keeps_the_earlier_one(spark, dated, tmp_path):
    dated(1).write.parquet(str(tmp_path / "base"))
    table = incremental.GrowingTable([str(tmp_path / "base")], str(tmp_path / "inc")).create(spark)
    assert incremental.append_after_cutoff(spark, table, dated(1, 2), "extract").count() == 1
    assert incremental.append_after_cutoff(spark, table, dated(2, 3), "extract").count() == 1
    assert table.read(spark).count() == 3


def test_resuming_with_only_a_later_file_published(spark, dated, tmp_path):
    dated(1).write.parquet(str(tmp_path / "base"))
    parsed = (
        dated(2, 3)
        .withColumns({"source_file": F.when(F.col("Order_ID") == "o2", "a").otherwise("b"), "line_no": F.lit(2)})
        .withColumns({c: F.date_format(c, "yyyy-MM-dd") for c in ("Order_Date", "Ship_Date")})
    )
    files = spark.createDataFrame([("a", 1), ("b", 2)], "file_name string, received_at int")
    table = incremental.GrowingTable([str(tmp_path / "base")], str(tmp_path / "inc")).create(spark)
    table.append(dated(3), "b")
    incremental.apply_drop_files(spark, table, parsed, files)
    assert sorted(r[0] for r in table.read(spark).select("Order_ID").collect()) == ["o1", "o2", "o3"]
