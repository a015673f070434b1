"""Session-level helpers: where jobs may write, and how to cut lineage.

On a cluster every executor must see the folders a job writes, so nothing here
uses a machine-local temporary folder. Outputs and checkpoints go under the
shared folder the cluster names in ``spark.checkpoint.dir``. A cluster without
that setting is an error. A local session falls back to a folder under
the session's warehouse directory, and we register it as the checkpoint folder
so that ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "orderlake-work"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _set_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder that the application gave to ``setCheckpointDir``, if any."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a fallback when a local
    session has none.

    A Spark Connect session has no SparkContext on the client; there the
    server's ``spark.checkpoint.dir`` (or the warehouse fallback) is used as
    configured.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        master = _conf(spark, "spark.master") or "local"
        if not master.startswith("local") and not _set_checkpoint_dir(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        configured = warehouse.rstrip("/") + "/" + _WORK_SUBDIR
    try:
        sc = spark.sparkContext
    except Exception:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable storage and return a DataFrame reading it back.

    Used where one intermediate result feeds several actions (for example a
    sketch, a window and a total), so the expensive upstream plan runs once and
    a lost executor does not force it to be recomputed from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's configured shuffle partition count, as an integer."""
    value = _conf(spark, "spark.sql.shuffle.partitions")
    try:
        return max(1, int(value)) if value is not None else default
    except ValueError:
        return default
