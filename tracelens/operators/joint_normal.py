"""Filling gaps with what a row's other values suggest.

Columns are read as jointly normal, with mean and covariance found by
expectation maximisation. Rows with the same columns missing behave alike, and
all that a round needs of them is their number, sums and sums of products. So
one aggregation by pattern of missing columns serves every round, however many
rows there are; the rounds themselves work on a small matrix per pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.operators.schema import col

ROUNDS = 10
#: Added to each variance in every round, so that equal columns leave the covariance invertible.
RIDGE = 0.001
MAX_COLUMNS = 60


@dataclass
class PatternSums:
    """Rows that have values in the columns ``known``: how many, and their sums and sums of products (0 in gaps)."""

    known: np.ndarray
    rows: int
    sums: np.ndarray
    products: np.ndarray


def conditional(known: np.ndarray, mean: np.ndarray, covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``known`` columns say about all: the expected row is ``offset + slopes @ row``
    (with 0 in gaps), and the gaps keep a covariance of ``left``."""
    gaps = ~known
    slopes, offset, left = np.diag(known.astype(float)), np.zeros(len(mean)), np.zeros_like(covariance)
    if gaps.any():
        inner = np.linalg.solve(covariance[np.ix_(known, known)], covariance[np.ix_(known, gaps)]).T
        slopes[np.ix_(gaps, known)] = inner
        offset[gaps] = mean[gaps] - inner @ mean[known]
        left[np.ix_(gaps, gaps)] = covariance[np.ix_(gaps, gaps)] - inner @ covariance[np.ix_(known, gaps)]
    return slopes, offset, left


def estimate(patterns: Sequence[PatternSums], size: int, rounds: int = ROUNDS, ridge: float = RIDGE) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance after ``rounds`` of expectation maximisation from mean 0 and identity covariance."""
    mean, covariance = np.zeros(size), np.eye(size)
    total = sum(p.rows for p in patterns)
    for _ in range(rounds if total else 0):
        sums, products = np.zeros(size), np.zeros((size, size))
        for p in patterns:
            slopes, offset, left = conditional(p.known, mean, covariance)
            mixed = np.outer(slopes @ p.sums, offset)
            sums += slopes @ p.sums + p.rows * offset
            products += slopes @ p.products @ slopes.T + mixed + mixed.T + p.rows * (np.outer(offset, offset) + left)
        mean = sums / total
        covariance = products / total - np.outer(mean, mean) + ridge * np.eye(size)
    return mean, covariance


def _value(name: str) -> Column:
    """A column as double, null where it isn't finite."""
    value = col(name).cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def fill_jointly(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with ``features`` as doubles and each gap (null, NaN, infinite) set to
    its expected value given the row's other features, unrounded.

    Works on columns scaled to mean 0 and deviation 1; a column without values
    or spread has deviation 1, and mean 0 if it has no values. Two
    aggregations read the rows. Their result has a row per combination of
    missing columns that occurs, so it doesn't grow with the table but with
    the variety of its gaps. At most ``MAX_COLUMNS`` columns can be filled together.
    """
    size = len(features)
    if size > MAX_COLUMNS:
        raise ValueError(f"{size} columns are too many to fill together; the most is {MAX_COLUMNS}")
    moments = df.agg(*[F.avg(_value(f)).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(_value(f)).alias(f"s{i}") for i, f in enumerate(features)]).first()
    centre = np.array([moments[f"m{i}"] or 0.0 for i in range(size)])
    scale = np.array([moments[f"s{i}"] or 1.0 for i in range(size)])

    scaled = [(_value(f) - F.lit(float(centre[i]))) / F.lit(float(scale[i])) for i, f in enumerate(features)]
    pattern = sum((F.when(_value(f).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(features)), F.lit(0).cast("long"))
    rows = df.select(pattern.alias("pattern"), *[F.coalesce(x, F.lit(0.0)).alias(f"x{i}") for i, x in enumerate(scaled)])
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    found = rows.groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(size)],
                                        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    patterns = []
    for r in found:
        products = np.zeros((size, size))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"]
        known = np.array([bool(r["pattern"] >> i & 1) for i in range(size)], bool)
        patterns.append(PatternSums(known, r["rows"], np.array([r[f"s{i}"] for i in range(size)]), products))
    mean, covariance = estimate(patterns, size)

    fills = []
    for r, p in zip(found, patterns):
        slopes, offset, _ = conditional(p.known, mean, covariance)
        fills.append((r["pattern"], (centre + scale * offset).tolist(), (slopes * scale[:, None]).tolist()))
    lookup = df.sparkSession.createDataFrame(fills, "_pattern long, _offset array<double>, _slopes array<array<double>>")
    row = F.array(*[F.coalesce(x, F.lit(0.0)) for x in scaled])
    joined = df.select("*", pattern.alias("_pattern"), row.alias("_row")).join(F.broadcast(lookup), "_pattern")

    def expected(i: int) -> Column:
        return F.aggregate(F.zip_with(F.col("_slopes")[i], "_row", lambda a, b: a * b), F.col("_offset")[i], lambda s, x: s + x)

    places = {f: i for i, f in enumerate(features)}
    return joined.select(*[F.coalesce(_value(c), expected(places[c])).alias(c) if c in places else col(c) for c in df.columns])
