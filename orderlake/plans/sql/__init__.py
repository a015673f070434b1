"""Reference SQL for the report jobs, in the DuckDB dialect.

Each ``<job>.sql`` file states in plain SQL what the job of the same name in
:mod:`orderlake.plans` returns, over views named after the input tables. The
tests run both and compare them. ``r2`` is written out as
``round(x * 100) / 100 + 0.0`` (the ``+ 0.0`` turns a negative zero into zero).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_reference_sql() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
