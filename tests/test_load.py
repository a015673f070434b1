"""Writing tables: replace semantics, validation before writing, incremental
appends and the clustered layout."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.plans import etl, incremental
from orderlake.sources.sinks import replace_clustered
from orderlake.sources.tables import FACT_COLUMNS, order_extract, table_path


def test_reload_replaces_tables_and_schema(spark, sf0001, tmp_path):
    extract = order_extract(spark, sf0001)
    fact, summary = str(tmp_path / "fact"), str(tmp_path / "summary")
    first = etl.run_etl(spark, extract, fact, summary)
    second = etl.run_etl(spark, extract, fact, summary)
    assert first.counts == second.counts
    assert spark.read.parquet(fact).count() == first.counts["fact_rows"]
    assert spark.read.parquet(fact).columns == list(FACT_COLUMNS)
    wider = extract.withColumn("Channel", F.lit("web")).limit(50)
    third = etl.run_etl(spark, wider, fact, summary)
    back = spark.read.parquet(fact)
    assert "Channel" in back.columns and back.count() == third.counts["fact_rows"]


def test_validation_failure_writes_nothing(spark, sf0001, tmp_path):
    extract = order_extract(spark, sf0001).drop("Quantity", "Discount")
    with pytest.raises(ValueError) as err:
        etl.run_etl(spark, extract, str(tmp_path / "fact"), str(tmp_path / "summary"))
    assert "Quantity" in str(err.value) and "Discount" in str(err.value)
    assert not os.path.exists(tmp_path / "fact") and not os.path.exists(tmp_path / "summary")


def test_audit_law(spark, sf001):
    extract = order_extract(spark, sf001)
    audit = dict(tuple(r) for r in quality.stage_row_audit(extract).collect())
    dups = quality.duplicate_count(extract).collect()[0][0]
    dropped = audit["rows_after_dedup"] - audit["rows_after_null_drop"]
    assert audit["rows_read"] == dups + dropped + audit["fact_rows"]


def test_incremental_load_twice_appends_once(spark, sf001, tmp_path):
    table = incremental.GrowingTable([table_path(sf001, "warehouse_orders")], str(tmp_path / "inc")).create(spark)
    new = quality.fact_rows(order_extract(spark, sf001)).select(*FACT_COLUMNS)
    first = incremental.append_after_cutoff(spark, table, new, "extract").count()
    assert first > 0
    base = spark.read.parquet(table_path(sf001, "warehouse_orders")).count()
    assert table.read(spark).count() == base + first
    again = incremental.append_after_cutoff(spark, table, new, "extract").count()
    assert again == 0 and table.read(spark).count() == base + first
    later = incremental.append_after_cutoff(spark, table, new, "extract-rerun").count()
    assert later == 0


def test_clustered_layout_prunes_years(spark, sf001, tmp_path, capsys):
    fact = etl.build_fact(etl.checked_extract(order_extract(spark, sf001)))
    path = str(tmp_path / "clustered")
    written = replace_clustered(fact, path, partitions=4)
    back = spark.read.parquet(path)
    assert written == back.count() == fact.count()
    years = sorted(os.listdir(path))
    assert "order_year=__HIVE_DEFAULT_PARTITION__" in years and "order_year=2021" in years
    capsys.readouterr()
    back.where(F.col("order_year") == 2021).explain()
    assert "PartitionFilters: [isnotnull(order_year" in capsys.readouterr().out
    rows = back.where(F.col("order_year") == 2021).select(F.input_file_name().alias("f")).distinct().collect()
    assert rows and all("order_year=2021" in r["f"] for r in rows)


def test_incremental_selection_matches_literal_cutoff(spark, sf001):
    existing = spark.read.parquet(table_path(sf001, "warehouse_orders"))
    new = quality.fact_rows(order_extract(spark, sf001)).select(*FACT_COLUMNS)
    cutoff = existing.agg(F.max("Order_Date")).first()[0]
    assert incremental.incremental_load(new, existing).count() == incremental.after_cutoff(new, cutoff).count()
    empty = existing.limit(0)
    assert incremental.incremental_load(new, empty).count() == new.count()


def test_clustered_layout_splits_a_hot_customer(spark, tmp_path):
    # Made-up rows: one customer holds a third of them, all in one year.
    rows = [
        (i, dt.datetime(2021, 1 + i % 12, 1), "HOT" if i % 3 == 0 else f"C{i % 500:03d}", float(i))
        for i in range(3000)
    ]
    df = spark.createDataFrame(rows, "Row_ID long, Order_Date timestamp_ntz, Customer_Name string, Sales double")
    path = str(tmp_path / "hot")
    replace_clustered(df, path, partitions=8)
    back = spark.read.parquet(path)
    hot_files = back.where(F.col("Customer_Name") == "HOT").select(F.input_file_name()).distinct().count()
    assert hot_files > 1
    assert back.count() == 3000
