"""The full reload: validate and clean the raw extract, then replace the fact
table and the segment summary table.

Plan of :func:`run_etl`:

1. check names (before anything runs): dotted names become underscore names
   and every column the load needs must exist, else ValueError and no write;
2. one shuffle keyed by every column keeps each distinct row once and counts
   its copies; in the same final stage the gate drops rows missing Sales or
   Profit, dates are parsed, Profit_Margin is added and the fact table is
   written. The audit counts are observed in that last stage, so they cost no
   extra job and a retried map stage cannot count twice;
3. the summary is built from the fact table as written (a scan, a partial
   aggregation and a small shuffle) and replaces the summary table.

The two writes are not one transaction. Validation happens before either, and
a run that stops half-way is repaired by running it again: both writes replace
their table whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import is_missing
from orderlake.operators.quality import LOAD_COLUMNS
from orderlake.operators.transform import coerce_dates, normalize_columns, quoted, row_margin, segment_summary
from orderlake.sources.csv_ingest import csv_ingest
from orderlake.sources.sinks import replace_table

AUDIT_METRICS = (
    "rows_read",
    "columns_read",
    "rows_after_dedup",
    "rows_after_null_drop",
    "fact_rows",
    "summary_rows",
)


@dataclass(frozen=True)
class LoadResult:
    """Counts of one reload, and where its tables are."""

    fact_path: str
    summary_path: str
    counts: dict[str, int]

    def audit(self, spark: SparkSession) -> DataFrame:
        """The counts as a (metric, value) table in stage order."""
        schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())])
        return spark.createDataFrame([(m, int(self.counts[m])) for m in AUDIT_METRICS], schema)


def checked_extract(extract: DataFrame, required: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """Normalized names, after checking every required column exists."""
    renamed = normalize_columns(extract)
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    return renamed


def build_fact(
    extract: DataFrame, observation: Observation | None = None, date_format: str | None = None
) -> DataFrame:
    """The fact rows of ``extract`` (already checked): distinct rows kept once,
    rows missing Sales or Profit dropped, dates parsed, Profit_Margin added.

    With an ``observation``, it receives rows_read, rows_after_dedup and
    rows_after_null_drop when an action runs the returned plan.
    """
    cols = extract.columns
    grouped = extract.groupBy(*[quoted(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    valid = ~is_missing("Sales") & ~is_missing("Profit")
    if observation is not None:
        grouped = grouped.observe(
            observation,
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
            F.count(F.lit(1)).alias("rows_after_dedup"),
            F.count_if(valid).alias("rows_after_null_drop"),
        )
    kept = grouped.where(valid).select(*[quoted(c) for c in cols])
    return row_margin(coerce_dates(kept, fmt=date_format))


def run_etl(
    spark: SparkSession, extract: DataFrame, fact_path: str, summary_path: str, date_format: str | None = None
) -> LoadResult:
    """Run the full reload of ``extract`` into the two table folders. Dates are
    read as ``date_format`` (a Spark pattern such as ``M/d/yyyy``) when given."""
    checked = checked_extract(extract)
    obs = Observation()
    fact_written = replace_table(build_fact(checked, obs, date_format), fact_path)
    counts = {k: int(v) for k, v in obs.get.items()}
    fact = spark.read.parquet(fact_path)
    summary_written = replace_table(segment_summary(fact), summary_path)
    counts.update(
        columns_read=len(extract.columns),
        fact_rows=fact_written,
        summary_rows=summary_written,
    )
    return LoadResult(fact_path, summary_path, counts)


def reload_from_csv(
    spark: SparkSession, path: str, target: str, date_format: str | None = None, **reading: Any
) -> LoadResult:
    """The full reload from a CSV export at ``path`` into ``target/fact`` and
    ``target/summary``: read with :func:`orderlake.sources.csv_ingest.csv_ingest`,
    to which ``reading`` passes column types and missing-value tokens, then
    :func:`run_etl`."""
    root = target.rstrip("/")
    return run_etl(spark, csv_ingest(spark, path, **reading), f"{root}/fact", f"{root}/summary", date_format)
