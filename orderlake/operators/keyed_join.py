"""Joining a large table to a table with one row per key, when one key may
hold a large share of the large table's rows.

A plain shuffle join sends every row of a key to one task, so a drop file
holding a third of all lines would be parsed by one task. Here the rows of a
key are numbered, and each run of ``rows_per_task`` numbers is a block. The
one-row-per-key side is repeated once for each block that its key has, and the
join key becomes (key, block). A small key has one block, so the repeated side
has about as many rows as there are keys, plus one for each full block of the
large table, however many partitions a shuffle has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_block"
#: Rows of one key that a task takes, about 100 MB of order lines.
ROWS_PER_TASK = 500_000


def join_per_key(
    big: DataFrame,
    per_key: DataFrame,
    key: str,
    number: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``big`` to ``per_key`` (at most one row per ``key``) on ``key``,
    which both sides name alike. ``number`` is a column of ``big`` that counts the
    rows of a key, such as a line number; gaps and repeats do no harm, and null
    counts as 0. ``how`` is 'inner' or 'left'."""
    block = F.coalesce(F.floor(F.col(number) / F.lit(rows_per_task)), F.lit(0).cast("long"))
    blocked = big.withColumn(BLOCK, block)
    used = blocked.select(key, BLOCK).distinct()
    return blocked.join(used.join(per_key, key), [key, BLOCK], how).drop(BLOCK)
