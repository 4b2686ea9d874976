"""Jobs over car specifications (``car_specs``: model and eleven doubles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.sources.tables import read_table

TABLE = "car_specs"


def pair_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """All ordered pairs of two tables."""
    return left.crossJoin(right)


def car_pair_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of cars, self-pairs included, with the mileage difference."""
    cars = read_table(spark, data_dir, TABLE).select("model", "mpg")
    left = cars.select(F.col("model").alias("left_model"), F.col("mpg").alias("left_mpg"))
    right = cars.select(F.col("model").alias("right_model"), F.col("mpg").alias("right_mpg"))
    pairs = pair_product(left, right)
    return pairs.select("left_model", "right_model", (F.col("left_mpg") - F.col("right_mpg")).alias("mpg_diff"))


def car_specs_preview(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` cars with the smallest model name (binary order)."""
    return read_table(spark, data_dir, TABLE).orderBy("model").limit(n)
