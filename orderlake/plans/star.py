"""The warehouse as a star schema: dimensions with lasting keys and a slim fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.tables import FACT_COLUMNS
from orderlake.sources.versions import WarehouseVersions

LINES = "lines"
#: Each dimension, its key and its columns.
DIMENSIONS = {
    "customers": ("customer_key", ("Customer_ID", "Customer_Name", "Segment")),
    "products": ("product_key", ("Product_ID", "Product_Name", "Category", "Sub_Category")),
    "places": ("place_key", ("Market", "Region")),
}
_TASK = 1 << 33  # monotonically_increasing_id counts the rows of each task from a multiple of this


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def numbered(rows: DataFrame, key: str, after: int) -> DataFrame:
    """``rows`` with ``key``: whole numbers from ``after`` + 1 on, without gaps. Each task
    counts its own rows, and only the tasks' totals are added up in one place."""
    counted = materialize(rows.withColumn("_id", F.monotonically_increasing_id()))
    task = F.floor(F.col("_id") / _TASK).alias("_task")
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = counted.groupBy(task).agg(F.count("*").alias("_n"))
    starts = tasks.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return counted.withColumn("_task", task).join(starts, "_task").select(
        (F.col("_start") + F.col("_id") % _TASK + after + 1).alias(key), *rows.columns
    )


def load_star_schema(warehouse: WarehouseVersions, fact: DataFrame) -> None:
    """Replace the fact table by ``fact`` and add its new customers, products and places
    to the dimensions, all at once.

    A dimension has one row for each combination of its columns, null equal to null.
    A combination keeps its key in all later loads, also when no line has it any more,
    and a key is never given to another.
    """
    current, new = warehouse.paths(), warehouse.begin()
    lines = fact = materialize(fact)
    for table, (key, columns) in DIMENSIONS.items():
        found = fact.select(*columns).distinct()
        if table in current:
            known = warehouse.read(table)
            unknown = found.join(known, _same(found, known, columns), "left_anti")
            rows = known.unionByName(numbered(unknown, key, known.agg(F.max(key)).first()[0] or 0))
        else:
            rows = numbered(found, key, 0)
        new.write(table, rows)
        written = new.read(table)
        lines = lines.join(written, _same(lines, written, columns)).select(
            *[lines[c] for c in lines.columns if c not in columns], written[key]
        )
    new.write(LINES, lines)
    new.publish()


def star_lines(warehouse: WarehouseVersions) -> DataFrame:
    """The fact table with the columns of its dimensions, as one wide table."""
    lines = warehouse.read(LINES)
    for table, (key, _) in DIMENSIONS.items():
        lines = lines.join(warehouse.read(table), key)
    return lines.select(*FACT_COLUMNS)
