"""Structured Streaming load of arriving drop files.

Drop files land in a folder as Parquet files of text lines (file_name,
line_no, line, received_at), one or more whole drop files per Parquet file.
Three streaming queries, each with its own checkpoint, carry them into the
fact table; each resumes where it stopped after a restart:

A. **parse** (stateless): each micro-batch of line files is parsed and gated
   as the batch ingest does (kept lines of accepted files, rows missing Sales
   or Profit dropped, dates parsed, Profit_Margin added). Rows go to a staging
   folder and held-back lines to a quarantine folder, both in a sub-folder
   named after the batch id and replaced whole, so a replayed batch rewrites
   its own output instead of adding a second copy.
B. **load** (stateful): staged rows stream through ``dropDuplicates`` over a
   128-bit digest of all 21 fact columns. The state store remembers the digest
   of every row ever loaded (in the checkpoint), so a row equal to one already
   loaded, from this or any earlier file, is dropped; a re-sent file adds nothing, and so do staged files that a
   replay of stage A rewrote. New rows are written to the fact folder, and
   their totals (overall, per month, per region; one grouping-sets
   aggregation) to a per-batch delta table.
C. **orders** (stateful): each load batch also writes its distinct
   (Region, Order_ID) pairs; they stream through ``dropDuplicates``, giving
   each region's newly seen orders per batch, so an order whose lines arrive
   in two files counts once.

Running totals are the sums of the per-batch deltas: a handful of rows per
batch, so reading the current totals is cheap, and a batch replayed after a
restart rewrites its own delta instead of adding to a running value. Per-file
parsing needs each file's header, which is why parsing runs inside
``foreachBatch`` on whole files instead of as a streaming join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import is_missing, margin, margin_or_zero, month_text, r2, ratio
from orderlake.operators.transform import coerce_dates
from orderlake.sources import drop_files
from orderlake.sources.sinks import read_if_exists
from orderlake.sources.tables import EXTRACT_COLUMNS, FACT_COLUMNS

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in zip(
            FACT_COLUMNS,
            [T.LongType(), T.StringType(), T.TimestampNTZType(), T.TimestampNTZType()]
            + [T.StringType()] * 10
            + [T.DoubleType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType(), T.StringType()]
            + [T.DoubleType()],
        )
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DropStreamFolders:
    """Where one drop-file stream keeps its output and progress."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def fact(self) -> str:
        return self.path("fact")

    @property
    def totals(self) -> str:
        return self.path("totals")

    @property
    def batch_orders(self) -> str:
        return self.path("batch_orders")

    @property
    def region_orders(self) -> str:
        return self.path("region_orders")

    def checkpoint(self, stage: str) -> str:
        return self.path(f"_checkpoints/{stage}")


def gated_fact_rows(classified: DataFrame) -> DataFrame:
    """Fact rows of classified lines of whole drop files: kept lines of
    accepted files, rows missing Sales or Profit dropped, dates parsed,
    Profit_Margin added."""
    parsed = drop_files.typed_rows(classified).select(*EXTRACT_COLUMNS)
    gated = parsed.where(~is_missing("Sales") & ~is_missing("Profit"))
    return coerce_dates(gated).withColumn("Profit_Margin", margin_or_zero("Profit", "Sales"))


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _parse_batch(folders: DropStreamFolders):
    def run(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds a bounded number of whole files: classify
        # its lines once, keep them for the two writes, then let them go.
        classified = drop_files.classify_lines(batch, few_files=True).persist()
        try:
            # Copies within the batch collapse here, in a batch aggregation
            # that combines them in each task before the shuffle; the stateful
            # de-duplication downstream then sees each row once per batch.
            rows = gated_fact_rows(classified).dropDuplicates()
            _replace(rows, f"{folders.staging}/batch_{batch_id}")
            _replace(drop_files.held_lines(classified), f"{folders.quarantine}/batch_{batch_id}")
        finally:
            classified.unpersist()

    return run


#: Levels of the per-batch delta table, by grouping id over (month, Region).
_LEVEL_ALL, _LEVEL_MONTH, _LEVEL_REGION = 3, 1, 2


def _load_batch(folders: DropStreamFolders):
    def run(new_rows: DataFrame, batch_id: int) -> None:
        sub = f"batch_{batch_id}"
        _replace(new_rows, f"{folders.fact}/{sub}")
        loaded = new_rows.sparkSession.read.schema(FACT_SCHEMA).parquet(f"{folders.fact}/{sub}")
        # One aggregation gives the batch's overall, monthly and regional
        # totals, told apart by the grouping id.
        deltas = (
            loaded.withColumn("month", month_text("Order_Date"))
            .groupingSets([[], ["month"], ["Region"]], "month", "Region")
            .agg(
                F.grouping_id().alias("level"),
                F.sum("Sales").alias("sales"),
                F.sum("Profit").alias("profit"),
                F.count(F.lit(1)).alias("rows"),
            )
        )
        _replace(deltas, f"{folders.totals}/{sub}")
        # The batch's distinct orders per region, collapsed in each task
        # before the shuffle, feed the order-counting stage.
        pairs = loaded.where(F.col("Order_ID").isNotNull()).select("Region", "Order_ID").dropDuplicates()
        _replace(pairs, f"{folders.batch_orders}/{sub}")

    return run


def _orders_batch(folders: DropStreamFolders):
    def run(new_pairs: DataFrame, batch_id: int) -> None:
        _replace(new_pairs, f"{folders.region_orders}/batch_{batch_id}")

    return run


#: Size of the line files that a micro-batch takes. Each batch costs seconds whatever it holds,
#: so batches of a few files would take hours over thousands of small ones.
BATCH_BYTES = 64 << 20


def _parse_query(spark: SparkSession, landing: str, folders: DropStreamFolders, files_per_batch: int | None):
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    lines = spark.readStream.schema(LINES_SCHEMA).option(*limit).parquet(landing)
    return lines.writeStream.foreachBatch(_parse_batch(folders)).option(
        "checkpointLocation", folders.checkpoint("parse")
    )


def row_digest() -> Column:
    """16 bytes that stand for a fact row: equal for equal rows, null equal to null.

    The values are written under their column names, so a null and its neighbour
    can't change places unseen, and as text, which keeps every digit."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in FACT_COLUMNS]))))


def _load_query(spark: SparkSession, folders: DropStreamFolders):
    staged = spark.readStream.schema(FACT_SCHEMA).parquet(f"{folders.staging}/*")
    return (
        staged.withColumn("_digest", row_digest())
        .dropDuplicates(["_digest"])
        .drop("_digest")
        .writeStream.foreachBatch(_load_batch(folders))
        .option("checkpointLocation", folders.checkpoint("load"))
    )


_PAIR_SCHEMA = T.StructType([T.StructField("Region", T.StringType()), T.StructField("Order_ID", T.StringType())])


def _orders_query(spark: SparkSession, folders: DropStreamFolders):
    batch_pairs = spark.readStream.schema(_PAIR_SCHEMA).parquet(f"{folders.batch_orders}/*")
    pairs = batch_pairs.dropDuplicates()
    return pairs.writeStream.foreachBatch(_orders_batch(folders)).option(
        "checkpointLocation", folders.checkpoint("orders")
    )


def _ensure_folders(spark: SparkSession, folders: DropStreamFolders) -> None:
    """Create the folders the downstream stages read, empty, if they are not
    there yet, so every stage can start before the first batch arrives."""
    for path in (f"{folders.staging}/batch_init", f"{folders.fact}/batch_init"):
        spark.createDataFrame([], FACT_SCHEMA).write.mode("ignore").parquet(path)
    spark.createDataFrame([], _PAIR_SCHEMA).write.mode("ignore").parquet(f"{folders.batch_orders}/batch_init")


def run_drop_stream(spark: SparkSession, landing: str, folders: DropStreamFolders, files_per_batch: int | None = None) -> None:
    """Process every line file under ``landing`` (a folder or a glob such as
    ``landing/*``) not processed yet, through the three stages, and return
    when all are loaded. Files are taken oldest first, ``files_per_batch`` at a time
    or, without it, as many as have ``BATCH_BYTES``. Safe to call again at
    any time: each stage resumes from its checkpoint."""
    _ensure_folders(spark, folders)
    for query in (
        _parse_query(spark, landing, folders, files_per_batch),
        _load_query(spark, folders),
        _orders_query(spark, folders),
    ):
        query.trigger(availableNow=True).start().awaitTermination()


def start_drop_stream(
    spark: SparkSession,
    landing: str,
    folders: DropStreamFolders,
    files_per_batch: int | None = None,
    every: str = "1 minute",
) -> list:
    """Start the three stages as continuously running queries that look for
    new files ``every`` interval, and return their handles (stop them with
    ``query.stop()``). They share the checkpoints of :func:`run_drop_stream`,
    so either way of running continues the other's progress."""
    _ensure_folders(spark, folders)
    return [
        writer.trigger(processingTime=every).start()
        for writer in (
            _parse_query(spark, landing, folders, files_per_batch),
            _load_query(spark, folders),
            _orders_query(spark, folders),
        )
    ]


# Readers of the stream's results


def _sub_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_if_exists(spark, f"{path}/*", schema)


def loaded_rows(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    """Every row loaded so far, once, with the fact table's 21 columns."""
    return _sub_folders(spark, folders.fact, FACT_SCHEMA)


def quarantined_lines(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    return _sub_folders(spark, folders.quarantine, QUARANTINE_SCHEMA)


_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("level", T.LongType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _deltas(spark: SparkSession, folders: DropStreamFolders, level: int) -> DataFrame:
    return _sub_folders(spark, folders.totals, _DELTA_SCHEMA).where(F.col("level") == level)


def running_totals(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    """Sales and profit over all loaded rows, from the per-batch deltas."""
    deltas = _deltas(spark, folders, _LEVEL_ALL)
    return deltas.agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def running_monthly(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    deltas = _deltas(spark, folders, _LEVEL_MONTH)
    return deltas.groupBy("month").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def running_regions(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    """Per region: sales and profit from the deltas and the number of
    distinct orders seen over all batches."""
    sums = _deltas(spark, folders, _LEVEL_REGION).groupBy("Region").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    orders = _sub_folders(spark, folders.region_orders, _PAIR_SCHEMA).groupBy("Region").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return sums.join(orders, sums["Region"].eqNullSafe(orders["Region"]), "left").select(
        sums["Region"], "sales", "profit", F.coalesce("order_count", F.lit(0)).alias("order_count")
    )


# Report views of the running state


def kpi_view(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    """Headline sales, profit and margin over everything loaded so far."""
    t = running_totals(spark, folders)
    return t.select(
        r2("sales").alias("total_sales"),
        r2("profit").alias("total_profit"),
        r2(margin("profit", "sales")).alias("margin_pct"),
    )


def monthly_view(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    """Sales and profit per 'yyyy-MM' order month (null month for undated rows)."""
    t = running_monthly(spark, folders)
    return t.select("month", r2("sales").alias("total_sales"), r2("profit").alias("total_profit")).orderBy(
        F.col("month").asc_nulls_first()
    )


def region_view(spark: SparkSession, folders: DropStreamFolders) -> DataFrame:
    """Per region: distinct orders over all batches, sales, profit, profit per order."""
    t = running_regions(spark, folders)
    return t.select(
        "Region",
        F.col("order_count").cast(T.LongType()).alias("order_count"),
        r2("sales").alias("total_sales"),
        r2("profit").alias("total_profit"),
        r2(ratio("profit", "order_count")).alias("avg_profit_per_order"),
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("Region").asc_nulls_first())
