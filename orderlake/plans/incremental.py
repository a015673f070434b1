"""Incremental loads: append only rows dated after the fact table's latest
order date.

A :class:`GrowingTable` is a fact table that other jobs may own: one or more
base folders that are only read, plus an increments folder this library
appends to. Each load writes its rows as a partition of its own in
the increments folder, with dynamic partition overwrite, so

* re-running a load appends nothing twice and erases nothing;
* a load that stopped half-way left only hidden temporary files, which
  readers skip, and running it again completes it;
* the table is always base + committed increments, read in one scan.

The cut-off (the latest non-null Order_Date of the table) is one aggregate
whose single value reaches the driver, so the filter on new rows is a literal
that Parquet scans can push down.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import is_missing
from orderlake.functions.measures import margin_or_zero
from orderlake.operators.keyed_join import join_per_key
from orderlake.operators.transform import coerce_dates
from orderlake.session import materialize
from orderlake.sources.sinks import read_if_exists
from orderlake.sources.tables import FACT_COLUMNS

LOAD_COLUMN = "load"


@dataclass(frozen=True)
class GrowingTable:
    """A fact table read from ``base_paths`` plus appended loads kept under
    ``increments_dir``."""

    base_paths: list[str]
    increments_dir: str

    def create(self, spark: SparkSession) -> GrowingTable:
        """Make sure the increments folder exists (an empty commit), so the
        table can be read before its first load."""
        schema = self.base(spark).schema
        full = T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType())])
        empty = spark.createDataFrame([], full)
        empty.write.mode("append").partitionBy(LOAD_COLUMN).parquet(self.increments_dir)
        return self

    def base(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(*self.base_paths).select(*FACT_COLUMNS)

    def increments(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Committed appended rows, with the ``load`` each came from."""
        full = T.StructType(list(schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType())])
        return read_if_exists(spark, self.increments_dir, full)

    def read(self, spark: SparkSession) -> DataFrame:
        base = self.base(spark)
        return base.unionByName(self.increments(spark, base.schema).drop(LOAD_COLUMN))

    def cutoff(self, spark: SparkSession):
        """The latest non-null Order_Date of the table, or None."""
        return self.read(spark).agg(F.max("Order_Date")).first()[0]

    def applied_loads(self, spark: SparkSession) -> DataFrame:
        """One row per committed load name."""
        schema = self.base(spark).schema
        return self.increments(spark, schema).select(LOAD_COLUMN).distinct()

    def append(self, rows: DataFrame, load: str | None = None) -> Observation:
        """Write ``rows`` as committed loads: one partition per value of the
        ``load`` column, or all of them under ``load`` when given."""
        obs = Observation()
        if load is not None:
            rows = rows.withColumn(LOAD_COLUMN, F.lit(load))
        counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.max("Order_Date").alias("latest"))
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_COLUMN)
            .parquet(self.increments_dir)
        )
        return obs


def wall_clock(moment: datetime | None) -> Column:
    """``moment`` as a zone-less literal that scans can push down. Passed as a Python
    datetime it would be read in the driver's time zone and compared in the session's."""
    return F.lit(None if moment is None else moment.isoformat(sep=" ")).cast(T.TimestampNTZType())


def after_cutoff(rows: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Rows dated strictly after ``cutoff``; every row when it is None."""
    if cutoff is None:
        return rows
    return rows.where(F.col("Order_Date") > wall_clock(cutoff))


def incremental_load(new: DataFrame, existing: DataFrame) -> DataFrame:
    """The rows of ``new`` to append to ``existing``: those dated strictly
    after the latest non-null Order_Date of ``existing`` (all of them when it
    has none). The cut-off is one aggregate, read as a scalar subquery, so the
    whole selection stays one plan."""
    cutoff = existing.agg(F.max("Order_Date")).scalar()
    return new.where(cutoff.isNull() | (F.col("Order_Date") > cutoff))


def append_after_cutoff(spark: SparkSession, table: GrowingTable, new_rows: DataFrame, load: str) -> DataFrame:
    """Append the ``new_rows`` dated after the latest date of the whole table and
    return the rows appended. Each run writes a partition of its own, named for
    ``load``, so earlier loads stay; running it again appends nothing."""
    run = f"{load}-{uuid.uuid4().hex}"
    table.append(after_cutoff(new_rows.select(*FACT_COLUMNS), table.cutoff(spark)), run)
    schema = table.base(spark).schema
    return table.increments(spark, schema).where(F.col(LOAD_COLUMN) == F.lit(run)).drop(LOAD_COLUMN)


def cutoff_audit(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """How an incremental load would treat ``new_rows``: one row per outcome
    ('appended', 'same_day_or_earlier', 'no_date'), all three always present,
    with rows, unrounded sales (null when no rows) and the cut-off."""
    cutoff = existing.agg(F.max("Order_Date")).scalar()
    d = F.col("Order_Date")
    outcome = (
        F.when(cutoff.isNull(), "appended")
        .when(d.isNull(), "no_date")
        .when(d > cutoff, "appended")
        .otherwise("same_day_or_earlier")
    )
    counted = new_rows.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Sales").alias("sales")
    )
    spine = new_rows.sparkSession.createDataFrame(
        [("appended", 0), ("same_day_or_earlier", 1), ("no_date", 2)], "outcome string, i int"
    )
    return (
        spine.join(counted, "outcome", "left")
        .select(
            "outcome",
            F.coalesce("rows", F.lit(0)).cast(T.LongType()).alias("rows"),
            F.col("sales").cast(T.DoubleType()),
            cutoff.cast(T.TimestampNTZType()).alias("cutoff"),
            "i",
        )
        .orderBy("i")
        .drop("i")
    )


# ---------------------------------------------------------------------------
# Lines that loading by date left out


def missing_lines(candidates: DataFrame, fact: DataFrame) -> DataFrame:
    """The distinct ``candidates`` that ``fact`` lacks, compared in all columns but
    Profit_Margin, null equal to null.

    Fact rows are met by a digest and then compared whole. Only those that match a
    candidate go on, so the large table is scanned and, where the candidates are few
    enough to broadcast, never shuffled.
    """
    line = [c for c in FACT_COLUMNS if c != "Profit_Margin"]
    digest = F.xxhash64(*line).alias("_digest")
    new = materialize(candidates.select(*FACT_COLUMNS).dropDuplicates(line).withColumn("_digest", digest))

    def same(a: str, b: str) -> Column:
        # In an array, the comparisons confirm a match instead of becoming join keys themselves.
        alike = F.array(*[F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in line])
        return (F.col(f"{a}._digest") == F.col(f"{b}._digest")) & ~F.array_contains(alike, False)

    present = fact.select(*line, digest).alias("f").join(new.alias("n"), same("f", "n"), "left_semi").distinct()
    return new.alias("n").join(present.alias("p"), same("n", "p"), "left_anti").drop("_digest")


def append_missing_lines(spark: SparkSession, table: GrowingTable, candidates: DataFrame) -> DataFrame:
    """Append each line of ``candidates`` that the table lacks, once, whatever its date,
    and return the rows appended. Running it again appends nothing."""
    run = f"backfill-{uuid.uuid4().hex}"
    table.append(missing_lines(candidates, table.read(spark)), run)
    schema = table.base(spark).schema
    return table.increments(spark, schema).where(F.col(LOAD_COLUMN) == F.lit(run)).drop(LOAD_COLUMN)


# ---------------------------------------------------------------------------
# Drop files applied in arrival order


def file_fact_rows(parsed: DataFrame) -> DataFrame:
    """Fact rows of parsed drop-file lines, per file: exact repeats within a
    file kept once, rows missing Sales or Profit dropped, dates parsed,
    Profit_Margin added; ``source_file`` and the first ``line_no`` kept."""
    cols = [c for c in FACT_COLUMNS if c != "Profit_Margin"]
    distinct = parsed.groupBy(*cols, "source_file").agg(F.min("line_no").alias("line_no"))
    gated = distinct.where(~is_missing("Sales") & ~is_missing("Profit"))
    dated = coerce_dates(gated)
    return dated.withColumn("Profit_Margin", margin_or_zero("Profit", "Sales"))


def file_cutoffs(latest: DataFrame, files: DataFrame, start_cutoff) -> DataFrame:
    """The cut-off each file meets when files are applied one at a time in
    arrival order (received_at, then file_name): the start cut-off or the
    latest Order_Date of any earlier file, whichever is later.

    Applying file j appends its rows after the cut-off, so the table's latest
    date afterwards is the larger of the cut-off and file j's latest date.
    That makes the sequential result a running maximum over files, computed
    here at once; the window runs over one row per file, not per line.
    ``latest`` has each file's latest date (source_file, _latest).
    """
    per_file = files.join(latest, files["file_name"] == latest["source_file"], "left")
    before = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_latest").over(before)
    return per_file.select("file_name", F.greatest(prior, wall_clock(start_cutoff)).alias("_cutoff"))


def apply_drop_files(
    spark: SparkSession, table: GrowingTable, parsed: DataFrame, files: DataFrame
) -> DataFrame:
    """Apply accepted drop files one at a time in arrival order, each
    appending its rows dated after the table's latest Order_Date at that
    moment. Returns the rows appended by this call.

    ``parsed`` are the kept lines (:func:`orderlake.sources.drop_files.parse_drop_files`),
    ``files`` one row per file with (file_name, received_at). Files already
    applied (a committed load of that name) are skipped, so a resumed run
    continues where the last one stopped. The pending files' appends are
    computed together from their cut-offs and written in one job, one
    partition per file. A cut-off comes from the table as it was before any of
    the files and from the files that arrived earlier, applied or not, so a run
    that resumes after only some partitions were published ends the same.
    """
    base = table.base(spark)
    loads = table.increments(spark, base.schema)
    of_load = loads.groupBy(F.col(LOAD_COLUMN).alias("source_file")).agg(F.max("Order_Date").alias("_latest"))
    of_load = materialize(of_load.join(files.select(F.col("file_name").alias("source_file"), F.lit(True).alias("_file")), "source_file", "left"))
    before = of_load.where("_file is null").agg(F.max("_latest")).first()[0]
    start = max((d for d in (before, base.agg(F.max("Order_Date")).first()[0]) if d is not None), default=None)
    applied = of_load.where("_file").select(F.col("source_file").alias(LOAD_COLUMN))
    pending = materialize(files.join(applied, files["file_name"] == applied[LOAD_COLUMN], "left_anti"))
    # Parsed and gated once: both the per-file cut-offs and the append read it.
    mine = parsed.join(pending.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    rows = materialize(file_fact_rows(mine))
    # Rows of an applied file that were not appended are older than its cut-off and change no later one.
    latest = rows.groupBy("source_file").agg(F.max("Order_Date").alias("_latest")).unionByName(
        of_load.where("_file").select("source_file", "_latest")
    )
    cuts = file_cutoffs(latest, files, start).withColumnRenamed("file_name", "source_file")
    keyed = join_per_key(rows, cuts, "source_file", "line_no")
    keep = F.col("_cutoff").isNull() | (F.col("Order_Date") > F.col("_cutoff"))
    appended = keyed.where(keep).select(*FACT_COLUMNS, F.col("source_file").alias(LOAD_COLUMN))
    table.append(appended)
    increments = table.increments(spark, table.base(spark).schema)
    names = pending.select(F.col("file_name").alias(LOAD_COLUMN))
    return increments.join(names, LOAD_COLUMN, "left_semi").drop(LOAD_COLUMN)
