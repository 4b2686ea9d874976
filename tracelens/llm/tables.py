"""Helpers for intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.session import new_job_folder

#: A table of at most this many short rows is sent whole to every executor.
SMALL_ROWS = 200_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared job folder and read back, so later
    steps and lost executors never compute it again."""
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it is small; counts its rows, so
    pass a written table. A larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def row_key(*columns: str) -> Column:
    """A 64-bit hash that tells rows apart wherever they are read; equal rows share it."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns])


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
