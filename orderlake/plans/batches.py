"""Batches of reports and chart datasets, each result written as its own table.

A batch runs its items in order. Spark is lazy, so each item's action (its
write) runs inside the item's own error handler: a failing report is recorded
as 'failed' and the next one still runs.

Most reports group only by order month or year, category, region,
sub-category or discount. A batch scans the fact table once for all of them:
it builds a report cube (sums and line counts at that grain, see
:func:`orderlake.operators.reports.report_cube`), caches it for the length of
the batch and runs those reports on it. The cube's size is bounded by the
business dimensions, so caching it is safe at any data volume; the fact table
itself is never cached. Reports that need customers or order ids read the
fact table themselves, with Parquet column pruning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators import dashboard, reports
from orderlake.sources.sinks import replace_table

log = logging.getLogger(__name__)

Item = Callable[[DataFrame], DataFrame] | str

#: The nine business reports, in the order they are run and numbered.
BUSINESS_REPORTS: tuple[tuple[str, Item], ...] = (
    ("executive_summary", reports.executive_summary),
    ("monthly_trend", reports.monthly_trend),
    ("yoy_growth", reports.yoy_growth),
    ("customer_pareto", reports.customer_pareto),
    ("significant_segments", reports.significant_segments),
    ("region_performance", reports.region_performance),
    ("negative_margin_subcategories", reports.negative_margin_subcategories),
    ("discount_impact", reports.discount_impact),
    ("loss_making_segments", reports.loss_making_segments),
)

#: The datasets behind the nine dashboard charts, in chart order.
CHART_DATASETS: tuple[tuple[str, Item], ...] = (
    ("kpi_cards", dashboard.kpi_cards),
    ("monthly_trend", reports.monthly_trend),
    ("yoy_series", dashboard.yoy_series),
    ("top_customers_cumulative", dashboard.top_customers_cumulative),
    ("profit_matrix", dashboard.profit_matrix),
    ("region_series", dashboard.region_series),
    ("subcategory_margins", dashboard.subcategory_margins),
    ("discount_series", dashboard.discount_series),
    ("loss_making_segments", reports.loss_making_segments),
)

#: Items that group only by month, year, Category, Region, Sub_Category or
#: Discount, and so give the same result on a report cube.
CUBE_ITEMS = frozenset(
    {
        reports.executive_summary,
        reports.monthly_trend,
        reports.yoy_growth,
        reports.significant_segments,
        reports.negative_margin_subcategories,
        reports.discount_impact,
        reports.loss_making_segments,
        dashboard.kpi_cards,
        dashboard.yoy_series,
        dashboard.segment_profitability,
        dashboard.profit_matrix,
        dashboard.subcategory_margins,
        dashboard.discount_series,
    }
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

DATASET_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())]
)


def warehouse_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run a caller's Spark SQL over ``tables``, each visible under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _result(spark: SparkSession, orders: DataFrame, item: Item, cube: DataFrame | None = None) -> DataFrame:
    if isinstance(item, str):
        return warehouse_query(spark, {"warehouse_orders": orders}, item)
    if cube is not None and item in CUBE_ITEMS:
        return item(cube)
    return item(orders)


def _shared_cube(orders: DataFrame, items: Sequence[tuple[str, Item]]) -> DataFrame | None:
    """One cached report cube when an item can use it. The cube is small and one
    aggregation away from the fact table, so a lost executor's share is simply
    recomputed. A table without all of the cube's columns has no cube; its items
    then read the table itself, and only those that lack a column fail."""
    if not any(not isinstance(item, str) and item in CUBE_ITEMS for _, item in items):
        return None
    try:
        return reports.report_cube(orders).persist()
    except AnalysisException as err:
        log.warning("reports run without a shared cube: %s", err)
        return None


def _release(cube: DataFrame | None) -> None:
    if cube is not None:
        cube.unpersist()


def run_reports(
    spark: SparkSession,
    orders: DataFrame,
    out_dir: str,
    items: Sequence[tuple[str, Item]] = BUSINESS_REPORTS,
    share_scans: bool = True,
) -> DataFrame:
    """Run each (name, report) in order over ``orders`` and write its result to
    ``out_dir/<name>``, replacing an earlier result. A report is a function of
    the fact table or a SQL text over the view ``warehouse_orders``.

    With ``share_scans``, the reports that only group by month, year,
    category, region, sub-category or discount read one report cube built by
    a single scan of the fact table, instead of scanning it each.

    Returns one (report, seq, status, row_count) row per item; row_count is
    null for a failed report.
    """
    cube = _shared_cube(orders, items) if share_scans else None
    status = []
    try:
        for seq, (name, item) in enumerate(items, start=1):
            try:
                rows = replace_table(_result(spark, orders, item, cube), f"{out_dir.rstrip('/')}/{name}")
                status.append((name, seq, "ok", rows))
            except Exception as err:
                log.warning("report %s failed: %s", name, err)
                status.append((name, seq, "failed", None))
    finally:
        _release(cube)
    return spark.createDataFrame(status, STATUS_SCHEMA)


def build_datasets(
    spark: SparkSession,
    orders: DataFrame,
    out_dir: str,
    items: Sequence[tuple[str, Item]] = CHART_DATASETS,
    share_scans: bool = True,
) -> DataFrame:
    """Write each chart dataset to ``out_dir/<name>``, replacing the previous
    version, and return one (dataset, row_count) row per dataset. With
    ``share_scans``, datasets that a report cube can answer read one cube
    built by a single scan of the fact table."""
    cube = _shared_cube(orders, items) if share_scans else None
    written = []
    try:
        for name, item in items:
            rows = replace_table(_result(spark, orders, item, cube), f"{out_dir.rstrip('/')}/{name}")
            written.append((name, rows))
    finally:
        _release(cube)
    return spark.createDataFrame(written, DATASET_SCHEMA)
