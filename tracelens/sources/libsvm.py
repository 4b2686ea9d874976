"""LIBSVM files read by Spark's own parser (sparse label/feature vectors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """``label double, features vector`` from LIBSVM text files. Fixing
    ``num_features`` avoids an extra pass to find the largest index."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
