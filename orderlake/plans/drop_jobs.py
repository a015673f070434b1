"""Jobs over the daily drop files (``extract_lines.parquet`` of a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import incremental, reloads
from orderlake.session import materialize, run_folder
from orderlake.sources import drop_files
from orderlake.sources.tables import extract_lines, table_path
from orderlake.sources.versions import WarehouseVersions


def drop_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.parse_drop_files(extract_lines(spark, data_dir))


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.drop_file_audit(extract_lines(spark, data_dir))


def drop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_files.drop_quarantine(extract_lines(spark, data_dir))


def arrivals(lines: DataFrame) -> DataFrame:
    """One row per drop file with its arrival time."""
    return lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))


def drop_files_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the drop files in arrival order onto the warehouse fact table.

    The warehouse folder is read-only input, so appended rows go to this
    run's increments folder, which together with it forms the fact table.
    """
    lines = extract_lines(spark, data_dir)
    table = _growing_warehouse(spark, data_dir, "drop_files_incremental")
    return incremental.apply_drop_files(spark, table, drop_files.parse_drop_files(lines), arrivals(lines))


def _growing_warehouse(spark: SparkSession, data_dir: str, job: str) -> incremental.GrowingTable:
    increments = f"{run_folder(spark, job)}/increments"
    return incremental.GrowingTable([table_path(data_dir, "warehouse_orders")], increments).create(spark)


def late_line_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the drop files by date, then append the lines that this left out: those
    dated on or before the latest order date of their moment, or without a date."""
    lines = extract_lines(spark, data_dir)
    table = _growing_warehouse(spark, data_dir, "late_line_backfill")
    parsed = materialize(drop_files.parse_drop_files(lines))
    incremental.apply_drop_files(spark, table, parsed, arrivals(lines))
    return incremental.append_missing_lines(spark, table, incremental.file_fact_rows(parsed))


def archive_reload(spark: SparkSession, data_dir: str, date_format: str = "M/d/yyyy") -> DataFrame:
    """Rebuild fact table, summary and quarantine from all drop files and read the
    fact table back. Dates in ``date_format`` are read besides the usual ones."""
    classified = drop_files.classify_lines(extract_lines(spark, data_dir))
    warehouse = WarehouseVersions(spark, run_folder(spark, "archive_reload"))
    parsed, held = drop_files.typed_rows(classified), drop_files.held_lines(classified)
    reloads.archive_reload(warehouse, parsed, held, date_format)
    return warehouse.read(reloads.FACT)
