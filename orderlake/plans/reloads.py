"""Loads that replace the fact table, its summary and the quarantine together.

Every load writes new versions of its tables and publishes them at the end (see
:mod:`orderlake.sources.versions`), so a run that stops half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import is_missing, parse_order_date
from orderlake.operators.quality import drop_critical_nulls
from orderlake.operators.transform import DATE_COLUMNS, coerce_dates, row_margin, segment_summary
from orderlake.plans.etl import build_fact, checked_extract
from orderlake.session import materialize
from orderlake.sources.versions import NewVersion, WarehouseVersions

FACT, SUMMARY, QUARANTINE = "fact", "summary", "quarantine"


def write_fact_and_summary(new: NewVersion, fact: DataFrame) -> None:
    """Write the fact rows, and the segment summary from them as written."""
    new.write(FACT, fact)
    new.write(SUMMARY, segment_summary(new.read(FACT)))


# Repair

#: About how many lines a task compares, all of which it keeps in memory. Up to so many
#: tasks, Spark deals rows out without gathering them first; a table that is too large for
#: these takes more tasks, with this many lines at most in each.
LINES_PER_TASK, UNBUFFERED_TASKS, MOST_LINES_PER_TASK = 50_000, 200, 750_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each row of the table ``lines`` once, with bounded memory for each task.

    A plain ``distinct`` also gathers whole rows in the tasks that read them. Here
    rows are dealt out by a digest first, to more tasks the more rows there are. A row
    that makes up over a hundredth of the table would crowd one task: the few such
    rows are found beforehand, and their copies combined where they are read."""
    digest = F.xxhash64(*lines.columns)
    frequent = digest.isin(lines.select(digest.alias("line")).stat.freqItems(["line"], 0.01).first()[0])
    others = lines.where(~frequent).withColumn("_line", digest)
    n = lines.count()
    tasks = max(min(n // LINES_PER_TASK + 1, UNBUFFERED_TASKS), n // MOST_LINES_PER_TASK)
    return others.repartition(tasks, "_line").distinct().drop("_line").union(lines.where(frequent).distinct())


def repaired_lines(fact: DataFrame) -> DataFrame:
    """Each line of ``fact`` once, with its margin computed anew and unrounded.

    Lines are copies when they agree in all columns but Profit_Margin, null equal
    to null; a shared Row_ID alone makes none."""
    return row_margin(distinct_lines(fact.drop("Profit_Margin"))).select(fact.columns)


def repair_warehouse(warehouse: WarehouseVersions) -> None:
    """Replace the fact table by its repaired lines and rebuild the summary."""
    new = warehouse.begin()
    write_fact_and_summary(new, repaired_lines(warehouse.read(FACT)))
    new.publish()


# Validated reload


def row_rules() -> dict[str, Column]:
    """What every row of an extract must keep, by name, in report order."""
    readable = {f"{c.lower()}_readable": F.col(c).isNull() | parse_order_date(c).isNotNull() for c in DATE_COLUMNS}
    return {
        "sales_present": ~is_missing("Sales"),
        "profit_present": ~is_missing("Profit"),
        "sales_non_negative": is_missing("Sales") | (F.col("Sales") >= 0),
        "discount_fraction": is_missing("Discount") | F.col("Discount").between(0, 1),
        **readable,
    }


def with_broken_rules(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rows`` with ``broken_rules``: the names of the rules that a row breaks, in
    the order of ``rules``; empty if it keeps them all."""
    broken = F.array_compact(F.array(*[F.when(~kept, F.lit(name)) for name, kept in rules.items()]))
    return rows.withColumn("broken_rules", broken)


def validated_reload(warehouse: WarehouseVersions, extract: DataFrame, rules: dict[str, Column] | None = None) -> None:
    """Reload the warehouse from ``extract``: distinct rows that keep every rule become
    the fact table and its summary, all others the quarantine, unchanged and with
    their reasons. Rows are compared and judged once for both."""
    judged = materialize(with_broken_rules(checked_extract(extract).distinct(), rules or row_rules()))
    valid = F.size("broken_rules") == 0
    new = warehouse.begin()
    new.write(QUARANTINE, judged.where(~valid))
    write_fact_and_summary(new, row_margin(coerce_dates(judged.where(valid).drop("broken_rules"))))
    new.publish()


# Reload that fills gaps

#: Which columns a line can take from other lines with the same key.
SHARED_BY = {
    "Order_ID": ("Order_Date", "Ship_Date", "Customer_Name", "Region"),
    "Product_ID": ("Category", "Sub_Category"),
}


def gaps_filled(fact: DataFrame, shared_by: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``fact`` with nulls filled from other lines of the same order or product, and
    rows that are then equal kept once.

    A null is filled only where those lines agree on one value; a null key matches
    nothing. Values are read as they were before any filling. Only keys with a gap
    that can be filled are joined, so a product that a third of all lines share
    meets its lines in no single task: its few values are broadcast, or its lines split.
    """
    filled = fact
    for key, columns in (shared_by or SHARED_BY).items():
        agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in columns]
        gap = F.max(F.array_contains(F.array(*[F.col(c).isNull() for c in columns]), True)).alias("_gap")
        known = fact.where(F.col(key).isNotNull()).groupBy(key).agg(gap, *agreed).where("_gap").drop("_gap")
        found = {c: F.coalesce(c, f"_{c}").alias(c) for c in columns}
        filled = filled.join(known, key, "left").select(*[found.get(c, F.col(c)) for c in fact.columns])
    return filled.distinct()


def gap_filled_reload(warehouse: WarehouseVersions, extract: DataFrame) -> None:
    """Reload the warehouse from ``extract`` with the gaps of its lines filled."""
    new = warehouse.begin()
    write_fact_and_summary(new, gaps_filled(materialize(build_fact(checked_extract(extract)))))
    new.publish()


# Reload from the archive of drop files


def archive_reload(warehouse: WarehouseVersions, parsed: DataFrame, held: DataFrame, date_format: str | None = None) -> None:
    """Rebuild the warehouse from all drop files ever received.

    ``parsed`` are the typed rows of the accepted files and ``held`` the lines held
    back, which become the quarantine. A row that several files or lines repeat
    counts once. Dates that are not in the usual layouts are tried as
    ``date_format``."""
    rows = drop_critical_nulls(parsed.drop("source_file", "line_no").distinct())
    new = warehouse.begin()
    new.write(QUARANTINE, held)
    write_fact_and_summary(new, row_margin(coerce_dates(rows, other=date_format)))
    new.publish()
