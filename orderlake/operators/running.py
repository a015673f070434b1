"""Distributed running totals over a global order.

``SUM(x) OVER (ORDER BY v)`` with no ``PARTITION BY`` makes Spark move every
row into one task. The Pareto report runs such a window over all customers and
the exact quantiles run one over all distinct values, so at scale that task
would hold millions of rows. Here the same result is computed in parallel:

1. cut the order value into ``k`` contiguous ranges with an approximate
   quantile sketch (one pass; only ``k - 1`` boundaries reach the driver);
2. run the window inside each range; rows with equal order values always fall
   in the same range, so a RANGE frame still gives tied rows one shared value;
3. add the total of all earlier ranges, taken from a table of ``k`` rows that
   is broadcast (its size is bounded by ``k``, which we choose).

Ranges come from quantiles of the rows, so they hold similar row counts even
when the value distribution is skewed. A single value repeated by a large share
of rows still lands in one range, because ties must share one result; that
task then streams through its rows, as a window does, spilling if needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize, shuffle_partitions

_BUCKET = "_range_bucket"


def _rank_tree(v: Column, bounds: Sequence[float], lo: int, hi: int) -> Column:
    """Number of ``bounds`` (sorted ascending) that are <= v, as a balanced
    CASE tree so each row does log2(k) comparisons."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(v >= F.lit(bounds[mid - 1]), _rank_tree(v, bounds, mid, hi)).otherwise(
        _rank_tree(v, bounds, lo, mid - 1)
    )


def _bucket_expr(v: Column, bounds: Sequence[float], descending: bool) -> Column:
    """Bucket id that increases along the requested order; nulls go first when
    ascending and last when descending, as SQL orders them by default."""
    count = _rank_tree(v, bounds, 0, len(bounds))
    if descending:
        return F.when(v.isNull(), F.lit(1)).otherwise(-count)
    return F.when(v.isNull(), F.lit(-1)).otherwise(count)


def _boundaries(df: DataFrame, order_col: str, k: int, by: str | None) -> dict | list[float]:
    probs = [i / k for i in range(1, k)]
    if not probs:
        return {} if by else []
    accuracy = max(10_000, 4 * k)
    if by is None:
        qs = df.approxQuantile(order_col, probs, 1.0 / accuracy)
        return sorted(set(float(q) for q in qs))
    rows = (
        df.where(F.col(order_col).isNotNull())
        .groupBy(by)
        .agg(F.percentile_approx(F.col(order_col).cast("double"), probs, accuracy).alias("q"))
        .collect()
    )
    return {r[by]: sorted(set(float(q) for q in (r["q"] or []))) for r in rows}


def running_total(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out: str,
    *,
    descending: bool,
    total_out: str | None = None,
    by: str | None = None,
    buckets: int | None = None,
    already_materialized: bool = False,
) -> DataFrame:
    """Add ``out`` = sum of ``value_col`` over every row that comes at or before
    this row in ``order_col`` order (within ``by`` when given), tied rows
    sharing one value, exactly as ``SUM(value) OVER ([PARTITION BY by] ORDER BY
    order RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)``.

    ``total_out``, when given, receives the total of ``value_col`` (per ``by``).
    ``by`` must have few distinct values (a handful of columns or categories):
    one quantile sketch is kept per value.
    """
    spark = df.sparkSession
    k = max(1, buckets or shuffle_partitions(spark))
    base = df if already_materialized else materialize(df)
    bounds = _boundaries(base, order_col, k, by)
    v = F.col(order_col)

    if by is None:
        bucket = _bucket_expr(v, bounds, descending)
    else:
        bucket = F.lit(None).cast("int")
        for key, key_bounds in bounds.items():
            bucket = F.when(F.col(by).eqNullSafe(F.lit(key)), _bucket_expr(v, key_bounds, descending)).otherwise(bucket)
        # A group whose order values are all null has no sketch.
        bucket = F.coalesce(bucket, F.lit(1) if descending else F.lit(-1))
    tagged = base.withColumn(_BUCKET, bucket)

    keys = [by] if by else []
    order = v.desc_nulls_last() if descending else v.asc_nulls_first()
    w = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.withColumn("_local", F.sum(value_col).over(w))

    totals = tagged.groupBy(*keys, _BUCKET).agg(F.sum(value_col).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_total").over(Window.partitionBy(*keys)).alias("_grand_total"),
    )

    cond = F.col("l." + _BUCKET) == F.col("o." + _BUCKET)
    if by:
        cond = cond & F.col("l." + by).eqNullSafe(F.col("o." + by))
    joined = local.alias("l").join(F.broadcast(offsets.alias("o")), cond, "inner")
    cols = [F.col("l." + c) for c in base.columns]
    cols.append((F.col("o._offset") + F.col("l._local")).alias(out))
    if total_out:
        cols.append(F.col("o._grand_total").alias(total_out))
    return joined.select(*cols)
