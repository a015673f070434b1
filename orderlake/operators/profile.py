"""Descriptive statistics of numeric columns: count, mean, std, min, quartiles, max.

Exact quartiles interpolate linearly: the quantile p is the value at position
(n - 1) * p of the ascending values, blended between its two neighbours. Spark's
exact ``percentile`` aggregate keeps every distinct value of a group in one
task, which does not scale, and ``DataFrame.summary`` does not interpolate.
Here the values are first reduced to (column, value, copies) levels, then a
range-bucketed running count (:mod:`orderlake.operators.running`) gives each
level the positions it covers, and only the levels covering the wanted
positions are kept. Every step is a distributed aggregation or window.

The approximate variant uses ``percentile_approx`` sketches instead: one pass,
no shuffle of values, for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.running import running_total
from orderlake.session import materialize

#: Columns profiled by default.
PROFILE_COLUMNS = ("Sales", "Profit", "Quantity", "Discount")
QUARTILES = (("q25", 0.25), ("median", 0.5), ("q75", 0.75))

_SCHEMA_COLUMNS = ("column", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (column name, value) with null and NaN values removed."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    long = df.select(F.inline(pairs))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _order_index(cols: Sequence[str]):
    """Expression giving each column name its position in ``cols``."""
    idx = F.lit(None).cast("int")
    for i, c in enumerate(cols):
        idx = F.when(F.col("column") == c, F.lit(i)).otherwise(idx)
    return idx


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _all_columns(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Give every requested column a row, with count 0 and nulls when it had
    no values, in the requested order."""
    names = F.array(*[F.lit(c) for c in cols])
    spine = stats.sparkSession.range(1).select(F.explode(names).alias("column"))
    joined = spine.join(stats, "column", "left")
    return joined.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast(T.LongType()).alias("count"),
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in _SCHEMA_COLUMNS[2:]],
    ).orderBy(_order_index(cols))


def numeric_profile(
    df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS, buckets: int | None = None
) -> DataFrame:
    """Exact count, mean, sample std (null below two values), min, linearly
    interpolated quartiles and max of each column over its values that are
    neither null nor NaN. One row per column, named in ``column``."""
    cols = list(cols)
    long = _long_values(df, cols)
    moments = _moments(long)
    levels = materialize(long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("copies")))
    ranked = running_total(
        levels, "value", "copies", "_upto", descending=False, total_out="_n", by="column",
        buckets=buckets, already_materialized=True,
    )
    # A level covers the 0-based positions [_upto - copies, _upto - 1].
    wanted = []
    for name, p in QUARTILES:
        pos = (F.col("_n") - 1) * F.lit(p)
        wanted.append(F.struct(F.lit(name).alias("q"), F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"),
                               (pos - F.floor(pos)).alias("frac")))
    targets = ranked.select("column", "value", "copies", "_upto", F.inline(F.array(*wanted)))
    first_pos = F.col("_upto") - F.col("copies")
    covers_lo = (F.col("lo") >= first_pos) & (F.col("lo") < F.col("_upto"))
    covers_hi = (F.col("hi") >= first_pos) & (F.col("hi") < F.col("_upto"))
    hits = targets.where(covers_lo | covers_hi)
    per_q = hits.groupBy("column", "q").agg(
        F.max(F.when(covers_lo, F.col("value"))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col("value"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    )
    per_q = per_q.select(
        "column", "q", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("v")
    )
    quartiles = per_q.groupBy("column").pivot("q", [q for q, _ in QUARTILES]).agg(F.first("v"))
    return _all_columns(moments.join(quartiles, "column", "left"), cols)


def approx_numeric_profile(
    df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """As :func:`numeric_profile`, with exact count, mean, std, min and max but
    quartiles from a ``percentile_approx`` sketch: each is one of the column's
    values whose rank lies within n / ``accuracy`` of the exact position."""
    cols = list(cols)
    long = _long_values(df, cols)
    probs = [p for _, p in QUARTILES]
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", probs, accuracy).alias("_q"),
    )
    stats = stats.select(
        "column", "count", "mean", "std", "min",
        *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)],
        "max",
    )
    return _all_columns(stats, cols)
