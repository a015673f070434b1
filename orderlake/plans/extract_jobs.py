"""Jobs over the raw order extract: the quality gate step by step, the full
reload and its audits.

Each function takes a session and the folder holding ``order_extract.parquet``
(and ``warehouse_orders.parquet`` where a comparison needs it). Jobs that write
tables do so under a fresh folder below the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import month_text
from orderlake.operators import profile, quality, transform
from orderlake.plans import batches, etl, incremental, reloads, star
from orderlake.session import run_folder
from orderlake.sources.sinks import replace_clustered
from orderlake.sources.tables import FACT_COLUMNS, order_extract, table_path, warehouse_orders
from orderlake.sources.versions import WarehouseVersions


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.normalize_columns(order_extract(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_count(order_extract(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_duplicates(order_extract(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(quality.drop_duplicates(order_extract(spark, data_dir)))


def drop_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_critical_nulls(quality.drop_duplicates(order_extract(spark, data_dir)))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.require_columns(order_extract(spark, data_dir))


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_row_audit(order_extract(spark, data_dir))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.coerce_dates(transform.normalize_columns(order_extract(spark, data_dir)))


def row_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    gated = quality.gate(order_extract(spark, data_dir))
    return transform.row_margin(gated).select("Row_ID", "Sales", "Profit", "Profit_Margin")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.segment_summary(quality.gate(order_extract(spark, data_dir)))


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsed_dates(quality.gate(order_extract(spark, data_dir)))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the raw extract's measures, before any gate."""
    return profile.numeric_profile(order_extract(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_rows(order_extract(spark, data_dir))


def etl_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reload into fresh fact and summary folders; returns the audit."""
    out = run_folder(spark, "etl_full_load")
    result = etl.run_etl(spark, order_extract(spark, data_dir), f"{out}/fact", f"{out}/summary")
    return result.audit(spark)


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a fact table with the cleaned extract and read it back."""
    out = run_folder(spark, "load_fact")
    result = etl.run_etl(spark, order_extract(spark, data_dir), f"{out}/fact", f"{out}/summary")
    return spark.read.parquet(result.fact_path)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the summary table, built from the freshly written fact table,
    and read it back."""
    out = run_folder(spark, "load_summary")
    result = etl.run_etl(spark, order_extract(spark, data_dir), f"{out}/fact", f"{out}/summary")
    return spark.read.parquet(result.summary_path)


def etl_and_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload, then run the nine reports over the fact table just written."""
    out = run_folder(spark, "etl_and_report_refresh")
    result = etl.run_etl(spark, order_extract(spark, data_dir), f"{out}/fact", f"{out}/summary")
    fact = spark.read.parquet(result.fact_path)
    return batches.run_reports(spark, fact, f"{out}/reports")


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact totals against segment-summary totals, and what the summary leaves out."""
    fact = _fact(spark, data_dir)
    summary = transform.segment_summary(fact)
    s = summary.agg(F.sum("Sales").alias("s"), F.sum("Profit").alias("p"))
    summary_sales = s.select("s").scalar()
    summary_profit = s.select("p").scalar()
    unsummarized = F.col("Category").isNull() | F.col("Region").isNull()
    t = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("Sales").alias("fact_sales"),
        F.sum("Profit").alias("fact_profit"),
        F.count_if(unsummarized).alias("unsummarized_rows"),
    )
    return t.select(
        "fact_rows",
        F.col("fact_sales").cast("double"),
        F.col("fact_profit").cast("double"),
        summary_sales.cast("double").alias("summary_sales"),
        summary_profit.cast("double").alias("summary_profit"),
        "unsummarized_rows",
        (F.col("fact_sales") - summary_sales).cast("double").alias("gap_sales"),
        (F.col("fact_profit") - summary_profit).cast("double").alias("gap_profit"),
    )


def reload_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of the warehouse against those a full reload would give."""
    wh = warehouse_orders(spark, data_dir)
    re = _fact(spark, data_dir)
    a = wh.groupBy(month_text("Order_Date").alias("month")).agg(F.sum("Sales").alias("warehouse_sales"))
    b = re.groupBy(month_text("Order_Date").alias("month")).agg(F.sum("Sales").alias("reload_sales"))
    j = a.alias("a").join(b.alias("b"), F.col("a.month").eqNullSafe(F.col("b.month")), "full_outer")
    return j.select(
        F.coalesce(F.col("a.month"), F.col("b.month")).alias("month"),
        "warehouse_sales",
        "reload_sales",
        (F.coalesce("reload_sales", F.lit(0.0)) - F.coalesce("warehouse_sales", F.lit(0.0))).alias("diff"),
    ).orderBy(F.col("month").asc_nulls_first())


def incremental_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.cutoff_audit(warehouse_orders(spark, data_dir), _fact(spark, data_dir))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract's fact rows dated after the warehouse's latest order
    date. The warehouse folder is read-only input, so the appended rows go to
    an increments folder of this run that, together with it, forms the table."""
    out = run_folder(spark, "incremental_load")
    table = incremental.GrowingTable([table_path(data_dir, "warehouse_orders")], f"{out}/increments").create(spark)
    return incremental.append_after_cutoff(spark, table, _fact(spark, data_dir).select(*FACT_COLUMNS), "extract")


def clustered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reload's fact rows partitioned by order year and clustered by
    customer name, then read the table back."""
    out = run_folder(spark, "clustered_load")
    fact = etl.build_fact(etl.checked_extract(order_extract(spark, data_dir)))
    replace_clustered(fact, f"{out}/fact")
    back = spark.read.parquet(f"{out}/fact")
    return back.select(*FACT_COLUMNS, F.col("order_year").cast("int").alias("order_year"))


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload fact table and summary from the extract's valid rows and return the
    quarantine: all other rows, each with the rules that it breaks."""
    warehouse = WarehouseVersions(spark, run_folder(spark, "validated_load"))
    reloads.validated_reload(warehouse, order_extract(spark, data_dir))
    return warehouse.read(reloads.QUARANTINE)


def gap_filled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload fact table and summary with missing dates, names, regions and categories
    taken from other lines of the order or product; returns the fact table."""
    warehouse = WarehouseVersions(spark, run_folder(spark, "gap_filled_load"))
    reloads.gap_filled_reload(warehouse, order_extract(spark, data_dir))
    return warehouse.read(reloads.FACT)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract as customers, products, places and a slim fact table, and
    return the fact table joined with them."""
    warehouse = WarehouseVersions(spark, run_folder(spark, "star_schema_load"))
    star.load_star_schema(warehouse, _fact(spark, data_dir))
    return star.star_lines(warehouse)
