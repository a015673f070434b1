"""Writers for the warehouse tables and report results.

Tables are Parquet folders. A replace is ``mode('overwrite')``: the folder,
its files and its schema are replaced as a whole, with no index column added,
so loading twice leaves one copy. Spark refuses to overwrite a folder that the
same plan reads, which rules out rebuilding a table from itself by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written.

    The row count is observed in the writing job itself, in its last stage,
    so it costs no extra pass and is not inflated by retried map stages.
    """
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the committed Parquet table at ``path`` with ``schema`` (partition
    columns included); an absent folder reads as an empty table. Files of
    unfinished writes live in hidden ``_temporary`` folders, which Spark's
    file listing skips."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def export_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Replace ``table`` in a relational database with ``df``, schema included.

    ``options`` are Spark JDBC options such as ``user``, ``password``,
    ``driver``, ``batchsize`` and ``numPartitions`` (the number of parallel
    connections). Nulls are written as SQL NULL.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a table (or a ``(query) alias``) from a relational database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def replace_clustered(df: DataFrame, path: str, partitions: int | None = None) -> int:
    """Replace the table at ``path`` laid out for filters on order date and
    customer: one folder per ``order_year`` (the year of Order_Date; undated
    rows get their own folder) and, inside it, files holding contiguous,
    sorted ranges of Customer_Name.

    A filter on order_year reads only that folder; a filter on Customer_Name
    skips files and row groups by their min/max statistics. Rows are range
    partitioned by (order_year, Customer_Name, row hash): the hash splits a
    customer holding a large share of the rows over several files instead of
    one task, while each file still covers a narrow name range. Returns the
    rows written.
    """
    with_year = df.withColumn("order_year", F.year("Order_Date"))
    spread = F.xxhash64(*[F.col("`" + c + "`") for c in df.columns])
    keys = ("order_year", "Customer_Name", spread)
    # Without a fixed count, adaptive execution sizes the range partitions.
    ranged = with_year.repartitionByRange(partitions, *keys) if partitions else with_year.repartitionByRange(*keys)
    laid_out = ranged.sortWithinPartitions("order_year", "Customer_Name")
    return replace_table(laid_out, path, partition_by=("order_year",))


def load_fact(df: DataFrame, target: str) -> int:
    """Replace the fact table at ``target`` with ``df``, schema included and no
    index column added; returns the rows written. Running it again with the
    same rows leaves the same table."""
    return replace_table(df, target)


def load_summary(df: DataFrame, target: str) -> int:
    """Replace the segment summary table at ``target``; returns the rows
    written. Build ``df`` from the fact table as written, so the two agree."""
    return replace_table(df, target)


def clustered_load(df: DataFrame, target: str) -> int:
    """Replace the fact table at ``target`` in the order-year and customer
    layout of :func:`replace_clustered`; returns the rows written."""
    return replace_clustered(df, target)
