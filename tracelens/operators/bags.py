"""Bag (multiset) algebra on one value column.

Values compare exactly and null equals null, as in SQL set operations. Rows are
first combined per value on the map side, so a frequent value costs one
partial count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(a: DataFrame, b: DataFrame, value: str) -> DataFrame:
    """Per distinct value (null as one value): ``n_a`` and ``n_b`` occurrences."""
    both = a.select(F.col(value), F.lit(1).alias("_in_a"), F.lit(0).alias("_in_b")) \
            .unionByName(b.select(F.col(value), F.lit(0).alias("_in_a"), F.lit(1).alias("_in_b")))
    return both.groupBy(value).agg(F.sum("_in_a").cast("bigint").alias("n_a"),
                                   F.sum("_in_b").cast("bigint").alias("n_b"))


def side_counts(rows: DataFrame, side: str, value: str, a: str = "a", b: str = "b") -> DataFrame:
    """``value_counts`` of two bags that lie in one table, told apart by column ``side``, in one scan."""
    return rows.where(F.col(side).isin(a, b)).groupBy(value).agg(F.count_if(F.col(side) == a).alias("n_a"), F.count_if(F.col(side) == b).alias("n_b"))


def distinct_values(a: DataFrame, value: str) -> DataFrame:
    """Distinct values of ``a`` (null once)."""
    return a.select(value).distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation keeping every copy."""
    return a.unionByName(b)


def intersection(counts: DataFrame, value: str) -> DataFrame:
    """Distinct values found in both bags, from their ``value_counts``."""
    return counts.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(value)


def subtract(a: DataFrame, b: DataFrame, value: str) -> DataFrame:
    """Rows of ``a`` whose value never occurs in ``b``; copies of other values are kept.

    Unlike ``EXCEPT`` (which also removes duplicates) and ``exceptAll`` (which
    removes one copy per copy in ``b``), a value present in ``b`` removes all
    its copies and any other value keeps all of them.
    """
    known = b.select(F.col(value).alias("_known")).distinct()
    return a.join(known, F.col(value).eqNullSafe(F.col("_known")), "left_anti")


def set_sizes(counts: DataFrame) -> DataFrame:
    """One row: distinct_a, union_all, intersection, subtract and cross_pairs,
    from the ``value_counts`` of two bags (the cross product is counted, not built)."""
    agg = counts.agg(F.count_if(F.col("n_a") > 0).alias("distinct_a"),
                     F.sum("n_a").cast("bigint").alias("_size_a"),
                     F.sum("n_b").cast("bigint").alias("_size_b"),
                     F.count_if((F.col("n_a") > 0) & (F.col("n_b") > 0)).alias("intersection"),
                     F.sum(F.when(F.col("n_b") == 0, F.col("n_a")).otherwise(0)).cast("bigint").alias("subtract"))
    size_a, size_b = F.coalesce(F.col("_size_a"), F.lit(0)), F.coalesce(F.col("_size_b"), F.lit(0))
    return agg.select("distinct_a", (size_a + size_b).alias("union_all"), "intersection",
                      F.coalesce(F.col("subtract"), F.lit(0)).cast("bigint").alias("subtract"),
                      (size_a * size_b).alias("cross_pairs"))


def frequencies(df: DataFrame, *by: str | Column) -> DataFrame:
    """Row count per group (nulls grouped together)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def heavy_hitters(df: DataFrame, by: str, value: str, share: float) -> DataFrame:
    """Per ``by`` group, the non-null values holding at least ``share`` of its non-null rows,
    with their counts. Counts are exact: partial counts are combined map-side, so
    this costs one shuffle of (group, value, count) triples."""
    non_null = df.where(F.col(value).isNotNull())
    counts = non_null.groupBy(by, value).agg(F.count(F.lit(1)).alias("approx_count"))
    totals = counts.groupBy(by).agg(F.sum("approx_count").alias("_total"))
    return counts.join(totals, by).where(F.col("approx_count") >= F.col("_total") * F.lit(share)) \
                 .select(by, value, "approx_count")
