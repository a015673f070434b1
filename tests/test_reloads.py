"""Loads that replace or complete the fact table, on hand-made rows and against
plain readings of the drop files."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from orderlake.functions import parse_usual_or
from orderlake.operators import quality
from orderlake.plans import drop_jobs, incremental, reloads
from orderlake.plans.drop_jobs import arrivals
from orderlake.sources import drop_files
from orderlake.sources.tables import EXTRACT_COLUMNS, FACT_COLUMNS, extract_lines, table_path, warehouse_orders
from orderlake.sources.versions import WarehouseVersions

LINE = [c for c in FACT_COLUMNS if c != "Profit_Margin"]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    found = WarehouseVersions(spark, str(tmp_path / "warehouse"))
    found.publish({reloads.FACT: table_path(odd_dir, "warehouse_orders")})
    return found


# Versions


def test_a_stopped_run_leaves_the_old_tables(warehouse, monkeypatch):
    before = warehouse.paths()

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(reloads, "segment_summary", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        reloads.repair_warehouse(warehouse)
    assert warehouse.paths() == before and warehouse.read(reloads.FACT).count() > 0
    monkeypatch.undo()
    new = warehouse.begin()
    new.write(reloads.FACT, warehouse.read(reloads.FACT).limit(3))
    assert warehouse.paths() == before  # written but not published
    new.publish()
    assert warehouse.read(reloads.FACT).count() == 3


def test_repairing_again_changes_nothing(warehouse):
    reloads.repair_warehouse(warehouse)
    once, summary = _sorted(warehouse.read(reloads.FACT)), _sorted(warehouse.read(reloads.SUMMARY))
    reloads.repair_warehouse(warehouse)
    assert _sorted(warehouse.read(reloads.FACT)) == once
    again = _sorted(warehouse.read(reloads.SUMMARY))
    assert [r[:2] for r in again] == [r[:2] for r in summary]
    assert [r[2] for r in again] == pytest.approx([r[2] for r in summary])
    checks = {r["rule"]: r["violations"] for r in quality.constraint_check(warehouse.read(reloads.FACT)).collect()}
    assert checks["rows_distinct"] == checks["margin_matches"] == 0


def test_copies_with_other_margins_are_one_line(spark):
    rows = [(1, 50.0, 10.0, 20.0), (1, 50.0, 10.0, 20.004), (1, 50.0, 5.0, 10.0), (2, 0.0, -1.0, None), (2, 0.0, -1.0, 7.0), (None, 3.0, 1.0, 33.33)]
    found = reloads.repaired_lines(spark.createDataFrame(rows, "Row_ID long, Sales double, Profit double, Profit_Margin double"))
    assert _sorted(found) == [(1, 50.0, 10.0, 20.0), (1, 50.0, 5.0, 10.0), (2, 0.0, -1.0, 0.0), (None, 3.0, 1.0, 1 / 3 * 100)]


def test_repair_deals_lines_to_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(reloads, "LINES_PER_TASK", 500)
    lines = [(i, 50.0, i % 2 * 0.0, 1.0) for i in range(3000)]
    copies = [(i, 50.0, -0.0, 2.0) for i in range(3000)] + [(7, 50.0, 0.0, None)] * 3000  # one line repeated most often
    rows = spark.createDataFrame(lines + copies, "Row_ID long, Sales double, Profit double, Profit_Margin double")
    found = reloads.repaired_lines(rows)
    assert _sorted(found) == _sorted(rows.select("Row_ID", "Sales", F.lit(0.0), F.lit(0.0)).distinct())
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 500


# Validated reload


def test_rows_go_to_the_fact_table_or_the_quarantine(spark, warehouse):
    nan = float("nan")
    fields = ("Sales", "Profit", "Quantity", "Discount", "Order_Date", "Ship_Date", "Category", "Region")
    rows = [
        (10.0, 2.0, 1, 0.0, "2024-02-29", None, "A", "N"),
        (10.0, 2.0, 1, 0.0, "2024-02-29", None, "A", "N"),
        (None, nan, 1, 2.0, "2023-02-29", "", "A", "N"),
        (-1.0, 2.0, None, nan, None, "2024-01-01 10:00:00", "A", None),
        (0.0, -2.0, 1, 1.0, None, None, None, "N"),
        (nan, 1.0, 1, -0.1, "2/1/2024", None, "A", "N"),
    ]
    kinds = "Sales double, Profit double, Quantity long, Discount double, Order_Date string, Ship_Date string, Category string, Region string"
    extract = spark.createDataFrame(rows, kinds)
    reloads.validated_reload(warehouse, extract)
    held = warehouse.read(reloads.QUARANTINE)
    assert held.columns == [*fields, "broken_rules"]
    assert sorted(r["broken_rules"] for r in held.collect()) == [
        ["sales_non_negative"],
        ["sales_present", "discount_fraction", "order_date_readable"],
        ["sales_present", "profit_present", "discount_fraction", "order_date_readable", "ship_date_readable"],
    ]
    fact = warehouse.read(reloads.FACT)
    assert _sorted(fact.select("Sales", "Order_Date", "Profit_Margin")) == [(0.0, None, 0.0), (10.0, dt.datetime(2024, 2, 29), 20.0)]
    assert _sorted(warehouse.read(reloads.SUMMARY)) == [("A", "N", 10.0, 2.0, 20.0)]
    assert fact.count() + held.count() == extract.distinct().count()


# Archive of drop files


def test_either_date_layout_is_read(spark):
    texts = {
        "2024-02-29": dt.datetime(2024, 2, 29), "2024-02-29 01:02:03": dt.datetime(2024, 2, 29, 1, 2, 3), "2/9/2024": dt.datetime(2024, 2, 9),
        "02/09/2024": dt.datetime(2024, 2, 9), "12/31/1999": dt.datetime(1999, 12, 31), "2/30/2024": None, "13/1/2024": None, "2/9/24": None,
        "002/9/2024": None, "2/9/2024 ": None, "2-9-2024": None, "": None, "bad": None, "2/9/02024": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", parse_usual_or("t", "M/d/yyyy")).collect()} == texts
    other = spark.createDataFrame([("09.02.2024",), ("9.2.2024",)], "t string")
    assert [r[0] for r in other.select(parse_usual_or("t", "dd.MM.yyyy")).collect()] == [dt.datetime(2024, 2, 9), None]


def test_archive_reload_keeps_each_line_once(spark, odd_dir):
    found = drop_jobs.archive_reload(spark, odd_dir)
    parsed = drop_files.parse_drop_files(extract_lines(spark, odd_dir)).drop("source_file", "line_no").toPandas().astype(object)
    parsed = parsed.where(parsed.notna(), None)

    def date(text):
        for layout in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
            try:
                return dt.datetime.strptime(text or "", layout)
            except ValueError:
                pass
        return None

    want = set()
    for row in set(parsed.itertuples(index=False, name=None)):
        r = dict(zip(EXTRACT_COLUMNS, row))
        if r["Sales"] is not None and r["Profit"] is not None:
            r |= {c: date(r[c]) for c in ("Order_Date", "Ship_Date")}
            want.add((tuple(r[c] for c in EXTRACT_COLUMNS), r["Profit"] / r["Sales"] * 100 if r["Sales"] else 0.0))
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == list(FACT_COLUMNS) and {(r[:-1], r[-1]) for r in rows} == want
    assert any(r["Order_Date"] is None for r in found.collect()) or len(rows) == len(want)


def test_types_and_tokens_are_options_of_the_parser(spark):
    # Made-up lines of a file that writes a missing value as '-' and counts in fractions.
    lines = [("f", 1, "Sales,Profit,Quantity,Discount,Order.ID"), ("f", 2, "1.50,-,2.5,NA,-"), ("f", 3, "x,2,3,0.1,A1")]
    df = spark.createDataFrame([(*r, None) for r in lines], "file_name string, line_no long, line string, received_at timestamp_ntz")
    columns = ("Sales", "Profit", "Quantity", "Discount", "Order_ID")
    types = {"Sales": "decimal(10,2)", "Quantity": "double", "Profit": "bigint"}
    found = drop_files.parse_drop_files(df, columns, null_tokens=["-"], types=types).orderBy("line_no")
    assert [tuple(map(str, r))[:5] for r in found.collect()] == [("1.50", "None", "2.5", "NA", "None"), ("None", "2", "3.0", "0.1", "A1")]


# Lines that loading by date left out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_backfill_completes_the_fact_table(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    lines = extract_lines(spark, data_dir)
    table = incremental.GrowingTable([table_path(data_dir, "warehouse_orders")], str(tmp_path / "inc")).create(spark)
    parsed = drop_files.parse_drop_files(lines)
    incremental.apply_drop_files(spark, table, parsed, arrivals(lines))
    before = table.read(spark).count()
    held = {tuple(r) for r in table.read(spark).select(*LINE).collect()}
    candidates = incremental.file_fact_rows(parsed)
    want = {tuple(r) for r in candidates.select(*LINE).collect()} - held
    found = incremental.append_missing_lines(spark, table, candidates)
    rows = [tuple(r) for r in found.select(*LINE).collect()]
    assert rows and len(rows) == len(set(rows)) and set(rows) == want
    assert table.read(spark).count() == before + len(rows)
    assert incremental.append_missing_lines(spark, table, candidates).count() == 0
    assert found.columns == list(FACT_COLUMNS)


def test_missing_lines_compare_nulls_and_keep_hash_mates_apart(spark, odd_dir):
    fact = warehouse_orders(spark, odd_dir).limit(40)
    moved = fact.withColumn("Region", F.lit(None).cast("string")).withColumn("Market", F.lit("x"))
    swapped = moved.withColumn("Region", F.col("Market")).withColumn("Market", F.lit(None).cast("string"))  # the same digest
    assert incremental.missing_lines(fact.unionAll(fact), fact).count() == 0
    assert incremental.missing_lines(swapped, moved).count() == swapped.select(*LINE).distinct().count()


# Time zones


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def driver_zone(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield request.param
    monkeypatch.undo()
    time.tzset()


def test_cutoffs_do_not_move_with_the_drivers_zone(spark, driver_zone):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC" and os.environ["TZ"] == driver_zone
    at = dt.datetime(2024, 6, 30)
    hours = spark.sql("select id, timestamp_ntz'2024-06-30 00:00:00' + make_interval(0, 0, 0, 0, id) as Order_Date from range(-3, 4)")
    assert sorted(r["id"] for r in incremental.after_cutoff(hours, at).collect()) == [1, 2, 3]
    files = spark.createDataFrame([("a", dt.datetime(2024, 7, 1))], "file_name string, received_at timestamp_ntz")
    latest = files.select(F.col("file_name").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("_latest"))
    assert incremental.file_cutoffs(latest, files, at).select(F.col("_cutoff").cast("string")).first()[0] == "2024-06-30 00:00:00"


# Gaps filled from other lines


def test_gaps_are_filled_only_where_lines_agree(spark):
    rows = [
        ("1", "p", "N", "A", 1), ("1", "p", None, None, 2), ("1", "q", None, "B", 3), ("2", "q", "N", None, 4), ("2", "q", "S", "C", 5),
        ("2", "r", None, None, 6), (None, "p", None, None, 7), ("1", None, None, None, 8), ("1", "p", "N", "A", 2),
    ]
    fact = spark.createDataFrame(rows, "Order_ID string, Product_ID string, Region string, Category string, Row_ID int")
    found = reloads.gaps_filled(fact, {"Order_ID": ("Region",), "Product_ID": ("Category",)})
    want = {
        ("1", "p", "N", "A", 1), ("1", "p", "N", "A", 2), ("1", "q", "N", "B", 3), ("2", "q", "N", None, 4), ("2", "q", "S", "C", 5),
        ("2", "r", None, None, 6), (None, "p", None, "A", 7), ("1", None, "N", None, 8),
    }
    assert found.count() == len(want) and set(map(tuple, found.collect())) == want
