"""Readers for the warehouse's Parquet tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only declare the scan; Catalyst prunes columns and pushes filters into
it, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Column order of the loaded fact table (the extract's columns plus Profit_Margin).
FACT_COLUMNS = (
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID",
    "Customer_Name", "Segment", "Market", "Region", "Product_ID", "Category",
    "Sub_Category", "Product_Name", "Sales", "Quantity", "Discount", "Profit",
    "Shipping_Cost", "Order_Priority", "Profit_Margin",
)

#: Column order of the raw order extract, with '.' already replaced by '_'.
EXTRACT_COLUMNS = FACT_COLUMNS[:-1]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded fact table: one row per order line."""
    return read_table(spark, data_dir, "warehouse_orders")


def order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export a full reload reads; dates are still text."""
    return read_table(spark, data_dir, "order_extract")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CSV drop files, one row per physical line."""
    return read_table(spark, data_dir, "extract_lines")
