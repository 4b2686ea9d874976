"""Shared-folder helpers.

Jobs that write (model folders, CSV exports, streaming checkpoints and
sinks) place their output under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. It is read from the session and never invented
here: a machine-local temporary folder would not survive a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session has none, since jobs that
    write intermediate state need a folder every executor can reach.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    live_dir = spark.sparkContext.getCheckpointDir()
    if live_dir:
        return live_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/tracelens/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return it read back from the shared checkpoint folder.

    The DataFrame is cached while the checkpoint is written, so the write
    does not compute it a second time; the returned DataFrame has no lineage
    to its inputs, so a lost executor never recomputes them.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def small_result(df: DataFrame) -> DataFrame:
    """Compute a result of fixed small size (one metrics row, one row per source)
    in one job and return it as a local table, so it no longer depends on
    cached inputs. Results that grow with the data go through ``materialize`` instead."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
