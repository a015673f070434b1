"""Report jobs over the loaded fact table of a data folder.

Each function takes a session and the folder holding ``warehouse_orders.parquet``
and returns the report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import approx, audits, baskets, cube, customers, dashboard, discounts, forecast, histories
from orderlake.operators import profile, quality, reports
from orderlake.plans import batches, reloads
from orderlake.session import run_folder
from orderlake.sources.tables import read_table, table_path, warehouse_orders
from orderlake.sources.versions import WarehouseVersions


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(warehouse_orders(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(warehouse_orders(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_growth(warehouse_orders(spark, data_dir))


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_pareto(warehouse_orders(spark, data_dir))


def customer_pareto_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_pareto_folded(warehouse_orders(spark, data_dir))


def significant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.significant_segments(warehouse_orders(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_performance(warehouse_orders(spark, data_dir))


def negative_margin_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_margin_subcategories(warehouse_orders(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_impact(warehouse_orders(spark, data_dir))


def loss_making_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_making_segments(warehouse_orders(spark, data_dir))


# Dashboard datasets


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_cards(warehouse_orders(spark, data_dir))


def yoy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.yoy_series(warehouse_orders(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_customers(warehouse_orders(spark, data_dir))


def top_customers_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_customers_cumulative(warehouse_orders(spark, data_dir))


def segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_profitability(warehouse_orders(spark, data_dir))


def profit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.profit_matrix(warehouse_orders(spark, data_dir))


def region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.region_series(warehouse_orders(spark, data_dir))


def subcategory_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.subcategory_margins(warehouse_orders(spark, data_dir))


def discount_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.discount_series(warehouse_orders(spark, data_dir))


# Profiles, checks and discount analyses


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(warehouse_orders(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_numeric_profile(warehouse_orders(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_check(warehouse_orders(spark, data_dir))


def discount_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_break_even(warehouse_orders(spark, data_dir))


def discount_profit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_profit_fit(warehouse_orders(spark, data_dir))


def approx_region_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_region_orders(warehouse_orders(spark, data_dir))


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_customers(warehouse_orders(spark, data_dir))


# Batches and ad-hoc SQL

#: The ad-hoc query the warehouse_query job runs: sales, profit and order
#: lines per market and segment.
MARKET_SEGMENT_SQL = """
SELECT Market, Segment, count(*) AS order_lines,
       round(sum(Sales), 2) AS total_sales, round(sum(Profit), 2) AS total_profit
FROM warehouse_orders
GROUP BY Market, Segment
ORDER BY total_sales DESC, Market, Segment
"""


def warehouse_query(spark: SparkSession, data_dir: str, sql: str = MARKET_SEGMENT_SQL) -> DataFrame:
    return batches.warehouse_query(spark, {"warehouse_orders": warehouse_orders(spark, data_dir)}, sql)


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine reports over the fact table and write each result under a
    fresh folder below the session's checkpoint folder."""
    out = run_folder(spark, "report_batch")
    return batches.run_reports(spark, warehouse_orders(spark, data_dir), out)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine chart datasets under a fresh folder below the session's
    checkpoint folder."""
    out = run_folder(spark, "dashboard_refresh")
    return batches.build_datasets(spark, warehouse_orders(spark, data_dir), out)


# Audits


def ship_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ship_date_anomalies(warehouse_orders(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.customer_name_variants(warehouse_orders(spark, data_dir))


# Customers, products and visits over time


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.bought_together(warehouse_orders(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sales_forecast(warehouse_orders(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.price_history(warehouse_orders(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.customer_cohorts(warehouse_orders(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(warehouse_orders(spark, data_dir))


def loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.loss_risk(warehouse_orders(spark, data_dir))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the web shop's users, from its table of events."""
    return histories.event_sessions(read_table(spark, data_dir, "events"))


# Drill-downs and pricing policy


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals of every drill-down as a table and read it back."""
    warehouse = WarehouseVersions(spark, run_folder(spark, "sales_cube"))
    new = warehouse.begin()
    new.write("sales_cube", cube.sales_cube(warehouse_orders(spark, data_dir)))
    new.publish()
    return warehouse.read("sales_cube")


def discount_cap_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_cap_effect(warehouse_orders(spark, data_dir))


# Repair


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the fact table (repeated lines, rounded margins), rebuild its summary and
    read the fact table back. The given table is only read: the repaired one is
    its next version, in a folder of this run."""
    warehouse = WarehouseVersions(spark, run_folder(spark, "warehouse_repair"))
    warehouse.publish({reloads.FACT: table_path(data_dir, "warehouse_orders")})
    reloads.repair_warehouse(warehouse)
    return warehouse.read(reloads.FACT)
