"""Each report job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from orderlake.plans import drop_jobs, extract_jobs, warehouse_reports
from orderlake.plans.sql import jobs_with_reference_sql, reference_sql
from tests.compare import assert_same, duckdb_for

JOB_MODULES = (warehouse_reports, extract_jobs, drop_jobs)
#: Jobs whose rows come in no particular order.
UNORDERED = {
    "segment_profitability",
    "normalize_columns",
    "drop_duplicates",
    "drop_critical_nulls",
    "coerce_dates",
    "row_margin",
    "segment_summary",
    "load_summary",
    "load_fact",
    "unparsed_dates",
    "incremental_load",
    "clustered_load",
    "drop_file_audit",
    "drop_quarantine",
    "bought_together",
    "warehouse_repair",
    "validated_load",
    "sales_forecast",
    "customer_cohorts",
    "customer_rfm",
    "event_sessions",
    "sales_cube",
    "discount_cap_effect",
    "gap_filled_load",
}


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", jobs_with_reference_sql())
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = _job(name)(spark, data_dir).toPandas()
    want = duckdb_for(data_dir).execute(reference_sql(name)).df()
    assert_same(got, want, ordered=name not in UNORDERED)
