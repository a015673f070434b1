"""The data-quality gate of the load, and checks of a loaded table.

The gate keeps one copy of each set of identical rows (all columns compared,
null equal to null, NaN equal to NaN), then drops rows missing Sales or
Profit. Counting and dropping are never separate passes that each trigger a
job: the audit reads everything it needs from one grouped pass.

Whole-row de-duplication is one shuffle keyed by every column. A customer
holding a large share of the rows does not make it skewed: its rows still
differ in their other columns and spread over many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import is_missing, parse_order_date
from orderlake.operators.transform import (
    DATE_COLUMNS,
    coerce_dates,
    normalize_columns,
    quoted,
    row_margin,
)

#: Columns whose absence or emptiness rejects a row or a file.
CRITICAL_COLUMNS = ("Sales", "Profit")
#: Columns every extract must carry (the measures the reports are built from).
MEASURE_COLUMNS = ("Sales", "Profit", "Quantity", "Discount")
#: Columns a full reload needs: the measures, the dates and the summary keys.
LOAD_COLUMNS = MEASURE_COLUMNS + DATE_COLUMNS + ("Category", "Region")


def _all(df: DataFrame):
    return [quoted(c) for c in df.columns]


def _metrics(pairs):
    """A (metric, value) table from (name, Column) pairs of one-row values."""
    return F.inline(
        F.array(*[F.struct(F.lit(name).alias("metric"), v.cast(T.LongType()).alias("value")) for name, v in pairs])
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicates`` = rows minus distinct rows (three equal rows
    count 2; 0 on an empty input)."""
    groups = df.groupBy(*_all(df)).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast(T.LongType()).alias("duplicates"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep each distinct row once, all columns compared, values unchanged."""
    return df.dropDuplicates()


def null_counts(df: DataFrame, cols: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Missing (null or NaN) values per column, only for columns that have any."""
    counts = df.agg(*[F.count_if(is_missing(quoted(c))).alias(c) for c in cols])
    rows = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("missing")) for c in cols]))
    )
    return rows.where(F.col("missing") > 0).select("column", F.col("missing").cast(T.LongType()))


def drop_critical_nulls(df: DataFrame, cols: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Drop a row when any critical column is null or NaN; other nulls stay."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_missing(quoted(c))
    return df.where(keep)


def require_columns(df: DataFrame, cols: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Check that every column in ``cols`` exists (exact, case-sensitive name).

    Returns one (column, present) row per required column, in order, and
    raises ValueError naming every absent column. Reads no data rows.
    """
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    schema = T.StructType([T.StructField("column", T.StringType()), T.StructField("present", T.BooleanType())])
    return df.sparkSession.createDataFrame([(c, c in present) for c in cols], schema)


def gate(extract: DataFrame) -> DataFrame:
    """The quality gate: names normalized, repeats kept once, rows missing
    Sales or Profit dropped."""
    return drop_critical_nulls(drop_duplicates(normalize_columns(extract)))


def fact_rows(extract: DataFrame, required: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """The fact rows of a full reload: required columns checked first, then the
    gate, dates parsed and Profit_Margin added as the last column."""
    renamed = normalize_columns(extract)
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    return row_margin(coerce_dates(drop_critical_nulls(drop_duplicates(renamed))))


def stage_row_audit(extract: DataFrame) -> DataFrame:
    """Row counts at each stage of the full reload, written nowhere.

    Metrics, in order: rows_read, columns_read, rows_after_dedup,
    rows_after_null_drop, fact_rows and summary_rows. One grouped pass over
    the extract feeds every count (the second aggregate reuses its shuffle).
    """
    renamed = normalize_columns(extract)
    groups = renamed.groupBy(*_all(renamed)).agg(F.count(F.lit(1)).alias("_copies"))
    valid = ~is_missing("Sales") & ~is_missing("Profit")
    segments = (
        groups.where(valid & F.col("Category").isNotNull() & F.col("Region").isNotNull())
        .select("Category", "Region")
        .distinct()
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    counts = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.count_if(valid).alias("rows_after_null_drop"),
    )
    return counts.select(
        _metrics(
            [
                ("rows_read", F.col("rows_read")),
                ("columns_read", F.lit(len(extract.columns))),
                ("rows_after_dedup", F.col("rows_after_dedup")),
                ("rows_after_null_drop", F.col("rows_after_null_drop")),
                ("fact_rows", F.col("rows_after_null_drop")),
                ("summary_rows", segments),
            ],
        )
    )


def pipeline_audit(raw: DataFrame) -> DataFrame:
    """The reload's stage counts as a (metric, value) table; see
    :func:`stage_row_audit`."""
    return stage_row_audit(raw)


def unparsed_dates(gated: DataFrame, cols: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Date texts of gated rows that the load turns into null, counted per
    (column, raw_text); a null text counts under a null raw_text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).alias("raw_text")) for c in cols])
    long = gated.select(F.inline(pairs))
    bad = long.where(parse_order_date("raw_text").isNull())
    return bad.groupBy("column", "raw_text").agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"))


def check_constraints(df: DataFrame, rules: dict[str, Column], distinct_rows: bool = True) -> DataFrame:
    """Violations per rule, with passed = no violation.

    ``rules`` maps a rule name to a condition that is true on a violating row;
    a null condition is not a violation. With ``distinct_rows`` a rule
    'rows_distinct' also counts the rows beyond the first of each set of
    identical rows (null equal to null). Every rule is counted in one grouped
    pass over all columns, each group weighted by its copies, so repeated rows
    count each time in the other rules.
    """
    groups = df.groupBy(*_all(df)).agg(F.count(F.lit(1)).alias("_copies"))
    counts = [F.sum(F.when(cond, F.col("_copies")).otherwise(0)).alias(name) for name, cond in rules.items()]
    names = list(rules)
    if distinct_rows:
        counts.append(F.sum(F.col("_copies") - 1).alias("rows_distinct"))
        names.append("rows_distinct")
    totals = groups.agg(*counts)
    rows = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.coalesce(F.col(f"`{name}`"), F.lit(0)).cast(T.LongType()).alias("violations"),
                    )
                    for name in names
                ]
            )
        )
    )
    return rows.select("rule", "violations", (F.col("violations") == 0).alias("passed"))


def load_rules(margin_tolerance: float = 0.01) -> dict[str, Column]:
    """The fact table's promises and value rules, in report order:
    sales_present, profit_present, sales_non_negative, discount_fraction (a
    present Discount outside 0..1) and margin_matches (stored Profit_Margin
    more than ``margin_tolerance`` away from the load rule)."""
    expected = F.when(F.col("Sales") == 0, F.lit(0.0)).otherwise(F.col("Profit") / F.col("Sales") * 100.0)
    return {
        "sales_present": is_missing("Sales"),
        "profit_present": is_missing("Profit"),
        "sales_non_negative": F.col("Sales") < 0,
        "discount_fraction": F.col("Discount").isNotNull() & ((F.col("Discount") < 0) | (F.col("Discount") > 1)),
        "margin_matches": F.abs(F.col("Profit_Margin") - expected) > F.lit(margin_tolerance),
    }


#: Order of the rules in the constraint report.
CONSTRAINT_ORDER = (
    "sales_present", "profit_present", "sales_non_negative", "discount_fraction", "rows_distinct", "margin_matches",
)


def constraint_check(fact: DataFrame, margin_tolerance: float = 0.01) -> DataFrame:
    """The loaded fact table checked against :func:`load_rules` and for
    repeated rows, one row per rule in :data:`CONSTRAINT_ORDER`."""
    checked = check_constraints(fact, load_rules(margin_tolerance))
    order = F.lit(None).cast("int")
    for i, name in enumerate(CONSTRAINT_ORDER):
        order = F.when(F.col("rule") == name, F.lit(i)).otherwise(order)
    return checked.orderBy(order).select("rule", "violations", "passed")
