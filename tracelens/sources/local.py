"""Distributing a local (pandas) data frame."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_local_frame(spark: SparkSession, frame: pd.DataFrame, schema: StructType | None = None) -> DataFrame:
    """A Spark table with the frame's column names and types (via Arrow)."""
    return spark.createDataFrame(frame, schema=schema)


def preview(df: DataFrame, n: int, order: str) -> DataFrame:
    """The first ``n`` rows by ``order`` (a bounded top-k)."""
    return df.orderBy(order).limit(n)


def from_values(spark: SparkSession, values: list, ddl: str = "value string") -> DataFrame:
    """A one-column table (or several, per ``ddl``) from a small list of Python values."""
    rows = [v if isinstance(v, tuple) else (v,) for v in values]
    return spark.createDataFrame(rows, ddl)
