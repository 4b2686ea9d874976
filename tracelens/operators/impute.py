"""Filling missing feature values.

Only features are filled, never the label: a filled label would silently
turn unlabelled rows into anomalies. NaN counts as missing. Means come from
one aggregation over every feature, so a wide table costs one pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tracelens.functions.numeric import present
from tracelens.operators.schema import col


def _types(df: DataFrame, columns: Sequence[str]):
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if c not in types:
            raise ValueError(f"no column {c!r}")
        if not isinstance(types[c], NumericType):
            raise ValueError(f"feature {c!r} is {types[c].simpleString()}, not numeric")
    return types


def without_nan(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace NaN feature values with null."""
    types = _types(df, features)
    wanted = set(features)
    return df.select(*[present(col(c), types[c]).alias(c) if c in wanted else col(c) for c in df.columns])


def fill_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null (and NaN) feature values with 0, keeping each column's type."""
    types = _types(df, features)
    wanted = set(features)
    out = []
    for name in df.columns:
        if name in wanted:
            dtype = types[name]
            out.append(F.coalesce(present(col(name), dtype), F.lit(0).cast(dtype)).alias(name))
        else:
            out.append(col(name))
    return df.select(*out)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``mean`` and ``n`` of its non-null, non-NaN values.

    All means come from a single aggregation; the wide result is then
    unpivoted, so the input is read once however many columns there are.
    """
    types = _types(df, columns)
    aggs = []
    for i, name in enumerate(columns):
        value = present(col(name), types[name])
        aggs.append(F.struct(F.lit(name).alias("column_name"),
                             F.avg(value.cast("double")).alias("mean"),
                             F.count(value).alias("n")).alias(f"s{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s")).select("s.*")


def mean_fill_values(df: DataFrame, features: Sequence[str]) -> dict[str, float | int]:
    """The value each feature's gaps get: its mean, truncated toward zero for
    integer columns, or 0 when the column has no values. One aggregation; only
    one number per column reaches the driver."""
    types = _types(df, features)
    row = column_means(df, features).collect()
    means = {r["column_name"]: r["mean"] for r in row}
    fills: dict[str, float | int] = {}
    for name in features:
        mean = means.get(name)
        if mean is None or (isinstance(mean, float) and math.isnan(mean)):
            fills[name] = 0
        elif isinstance(types[name], IntegralType):
            fills[name] = math.trunc(mean)
        else:
            fills[name] = mean
    return fills


def fill_values(df: DataFrame, fills: dict[str, float | int]) -> DataFrame:
    """Replace null (and NaN) values of the given columns with constants, keeping types."""
    types = _types(df, list(fills))
    out = []
    for name in df.columns:
        if name in fills:
            dtype = types[name]
            out.append(F.coalesce(present(col(name), dtype), F.lit(fills[name]).cast(dtype)).alias(name))
        else:
            out.append(col(name))
    return df.select(*out)


def fill_mean(df: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill feature gaps with column means of ``fit_on`` (default: ``df`` itself)."""
    return fill_values(df, mean_fill_values(fit_on if fit_on is not None else df, features))


def fill(df: DataFrame, features: Sequence[str], mode: str = "zero") -> DataFrame:
    """Fill feature gaps by ``mode``: 'zero' or 'mean'. Other modes raise ``ValueError``."""
    if mode == "zero":
        return fill_zero(df, features)
    if mode == "mean":
        return fill_mean(df, features)
    raise ValueError(f"unknown imputation mode {mode!r}; use 'zero' or 'mean'")

