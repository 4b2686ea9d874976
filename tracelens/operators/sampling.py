"""Keyed, partition-independent splits and samples.

A row's side depends only on its key through ``unit_draw``, so parts are
disjoint, cover every row and do not move when the input is repartitioned,
re-read or recomputed after a lost executor. ``randomSplit`` with a seed
gives none of these guarantees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tracelens.functions.hashing import unit_draw
from tracelens.functions.numeric import shortest_decimal_text
from tracelens.operators.schema import col

DEFAULT_SEED = 1234


def with_draw(df: DataFrame, key: Sequence[str | Column], seed: int = DEFAULT_SEED, name: str = "u") -> DataFrame:
    """Add the keyed uniform draw ``u`` in [0, 1)."""
    parts = [col(k) if isinstance(k, str) else k for k in key]
    return df.withColumn(name, unit_draw(seed, *parts))


def split_part(u: Column, train_fraction: float) -> Column:
    """'train' where u < fraction, else 'test'."""
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: Sequence[str | Column], train_fraction: float = 0.7,
                seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) by the keyed draw."""
    drawn = with_draw(df, key, seed)
    return (drawn.where(F.col("u") < train_fraction).drop("u"),
            drawn.where(F.col("u") >= train_fraction).drop("u"))


def keyed_sample(df: DataFrame, key: Sequence[str | Column], fraction: float,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Bernoulli sample without replacement: keep rows whose keyed draw is below ``fraction``."""
    parts = [col(k) if isinstance(k, str) else k for k in key]
    return df.where(unit_draw(seed, *parts) < F.lit(fraction))


def feature_key(df: DataFrame, features: Sequence[str]) -> Column:
    """Feature values joined by ',' in order: integers in decimal, doubles as
    shortest plain decimals with at least one fraction digit. Equal features
    give equal keys, so a split on this key never separates identical rows."""
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = []
    for name in features:
        if isinstance(types[name], (DoubleType, FloatType)):
            texts.append(shortest_decimal_text(col(name).cast("double")))
        else:
            texts.append(col(name).cast("string"))
    return F.concat_ws(",", *texts)
