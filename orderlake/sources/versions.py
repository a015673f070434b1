"""Warehouse tables that are replaced together, old ones staying whole until then.

Each version of a table has a folder of its own. A list of published versions,
one small file for each, says which folders are current. A job may therefore read
the tables that it replaces: it writes new folders and publishes them last, all at
once. A run that stops before that leaves the old tables current, and its folders
are never read. Folders of old versions stay until their owner removes them. One
job at a time may publish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.sinks import read_if_exists, replace_table

_LIST = "version long, table string, path string"


class WarehouseVersions:
    """The tables of a warehouse under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")

    def _published(self) -> DataFrame:
        return read_if_exists(self._spark, f"{self.root}/versions", _LIST)

    def paths(self) -> dict[str, str]:
        """The current folder of each table."""
        current = self._published().groupBy("table").agg(F.max_by("path", "version").alias("path"))
        return {r["table"]: r["path"] for r in current.collect()}  # one row for each table

    def read(self, table: str) -> DataFrame:
        """The current version of ``table``."""
        return self._spark.read.parquet(self.paths()[table])

    def publish(self, paths: dict[str, str]) -> None:
        """Make these folders the current ones of their tables, all at once. A
        folder may lie elsewhere, such as a table that an earlier tool wrote."""
        version = (self._published().agg(F.max("version")).first()[0] or 0) + 1
        rows = self._spark.createDataFrame([(version, t, p) for t, p in paths.items()], _LIST)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")  # one file: all or nothing

    def begin(self) -> NewVersion:
        """Start replacing tables."""
        return NewVersion(self._spark, self)


class NewVersion:
    """Tables being written, which nobody else reads until ``publish``."""

    def __init__(self, spark: SparkSession, warehouse: WarehouseVersions):
        self._spark, self._warehouse, self._paths = spark, warehouse, {}

    def write(self, table: str, rows: DataFrame) -> int:
        """Write a table whole; returns its number of rows."""
        path = f"{self._warehouse.root}/{table}/{uuid.uuid4().hex}"
        written = replace_table(rows, path)
        self._paths[table] = path
        return written

    def read(self, table: str) -> DataFrame:
        """A table of this version as written."""
        return self._spark.read.parquet(self._paths[table])

    def publish(self) -> None:
        """Put the written tables in the place of the current ones."""
        self._warehouse.publish(self._paths)
