"""Per-batch tables written by ``foreachBatch`` sinks.

Layout: ``<table>/batch_id=<n>/attempt=<id>/part-*.parquet``. A batch that
runs again after a failure writes a new attempt instead of replacing the old
one. An attempt counts once its writer committed it (Spark's commit protocol
leaves a ``_SUCCESS`` marker); readers keep the first committed attempt of
each batch, so a half-written attempt from a crash is never read and a batch
is never counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of partition ``batch_id``."""
    df.write.mode("errorifexists").parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def committed_attempts(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """Paths of the first committed attempt of every batch (below ``before`` if given).

    Lists folders through Hadoop's FileSystem API on the driver: one entry per
    batch attempt, no data read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id=*/attempt=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern)
    chosen: dict[int, str] = {}
    for status in statuses or []:
        attempt_dir = status.getPath().getParent()
        batch = int(attempt_dir.getParent().getName().split("=", 1)[1])
        if before is not None and batch >= before:
            continue
        path = attempt_dir.toString()
        if batch not in chosen or path < chosen[batch]:
            chosen[batch] = path
    return [chosen[b] for b in sorted(chosen)]


def read_batches(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of every committed batch (below ``before`` if given), one attempt per batch.

    A table with no committed batch reads as empty with ``schema``.
    """
    paths = committed_attempts(spark, table, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
