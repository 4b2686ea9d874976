"""Column profiles computed in one pass each.

Every profile aggregates all requested columns in a single ``agg`` (grouped
when asked) and then unpivots the wide row into one row per column, so the
cost does not grow with the number of queries per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tracelens.functions.numeric import is_floating, present
from tracelens.operators.schema import col


def _unpivot_structs(df: DataFrame, keep: Sequence[str], structs: Sequence[str]) -> DataFrame:
    exploded = df.select(*[col(k) for k in keep], F.explode(F.array(*[F.col(s) for s in structs])).alias("_s"))
    return exploded.select(*[col(k) for k in keep], "_s.*")


def table_shapes(frames: Sequence[tuple[str, DataFrame]], merged_name: str = "merged",
                 merged_columns: int | None = None) -> DataFrame:
    """One row per named table (``table_name, row_count, column_count``) plus the merge,
    whose row count is the sum and whose column count is ``merged_columns``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
             for name, df in frames]
    each = parts[0]
    for p in parts[1:]:
        each = each.unionByName(p)
    if merged_columns is None:
        return each
    total = each.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit(merged_name).alias("table_name"), "row_count", F.lit(merged_columns).alias("column_count"))
    return each.unionByName(total)


def missing_profile(df: DataFrame, by: str, columns: Sequence[str], sentinel: int = -1) -> DataFrame:
    """Per value of ``by`` and column: rows, nulls, nans and sentinel values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for i, name in enumerate(columns):
        c, dtype = col(name), types[name]
        nans = F.count_if(F.isnan(c)) if is_floating(dtype) else F.lit(0).cast("bigint")
        structs.append(F.struct(F.lit(name).alias("column_name"),
                                F.count(F.lit(1)).alias("rows"),
                                F.count_if(c.isNull()).alias("nulls"),
                                nans.alias("nans"),
                                F.count_if(c == F.lit(sentinel)).alias("sentinels")).alias(f"_p{i}"))
    wide = df.groupBy(col(by)).agg(*structs)
    return _unpivot_structs(wide, [by], [f"_p{i}" for i in range(len(columns))])


def summary_by(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per column and value of ``by``: n, mean, sample stddev, min, max of
    non-null, non-NaN values, all as doubles."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for i, name in enumerate(columns):
        v = present(col(name), types[name]).cast("double")
        structs.append(F.struct(F.lit(name).alias("column_name"),
                                F.count(v).alias("n"), F.avg(v).alias("mean"),
                                F.stddev_samp(v).alias("stddev"),
                                F.min(v).alias("min"), F.max(v).alias("max")).alias(f"_p{i}"))
    wide = df.groupBy(col(by)).agg(*structs)
    long = _unpivot_structs(wide, [by], [f"_p{i}" for i in range(len(columns))])
    return long.select("column_name", col(by), "n", "mean", "stddev", "min", "max")


def integer_totals(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per integer column: ``total`` (64-bit sum of non-null values, null if none) and ``n``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else [c for c in df.columns if isinstance(types[c], IntegralType)]
    structs = [F.struct(F.lit(n).alias("column_name"),
                        F.sum(col(n).cast("bigint")).alias("total"),
                        F.count(col(n)).alias("n")).alias(f"_p{i}") for i, n in enumerate(names)]
    return _unpivot_structs(df.agg(*structs), [], [f"_p{i}" for i in range(len(names))])


def approx_quantiles_by(df: DataFrame, by: str, columns: Sequence[str],
                        probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                        accuracy: int = 10000, names: Sequence[str] = ("p25", "p50", "p75", "p99")) -> DataFrame:
    """Per column and value of ``by``: exact ``n`` and approximate quantiles.

    ``percentile_approx`` keeps a bounded sketch per group and column; its rank
    error is at most n / accuracy, and every returned value occurs in the data.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for i, name in enumerate(columns):
        v = present(col(name), types[name]).cast("double")
        q = F.percentile_approx(v, list(probabilities), accuracy)
        structs.append(F.struct(F.lit(name).alias("column_name"), F.count(v).alias("n"),
                                *[q[j].alias(nm) for j, nm in enumerate(names)]).alias(f"_p{i}"))
    wide = df.groupBy(col(by)).agg(*structs)
    long = _unpivot_structs(wide, [by], [f"_p{i}" for i in range(len(columns))])
    return long.select("column_name", col(by), "n", *names)


def hll_sketch(value: Column, lg_k: int = 14) -> Column:
    """Mergeable HyperLogLog sketch (relative standard error about 1.04 / 2^(lg_k/2))."""
    return F.hll_sketch_agg(value, lg_k)


def approx_distinct_by(df: DataFrame, by: str, value: Column, all_label: str = "all",
                       lg_k: int = 14) -> DataFrame:
    """Per value of ``by`` and overall: exact ``rows`` and ``distinct`` estimated by HLL.

    One pass builds a sketch per group; the overall estimate merges those
    sketches, so the data is not read again.
    """
    per = df.groupBy(col(by)).agg(F.count(F.lit(1)).alias("rows"), hll_sketch(value, lg_k).alias("_sk"))
    overall = per.agg(F.lit(all_label).alias(by), F.sum("rows").cast("bigint").alias("rows"),
                      F.hll_union_agg("_sk").alias("_sk"))
    both = per.select(col(by).cast("string").alias(by), "rows", "_sk").unionByName(overall)
    return both.select(col(by), "rows", F.hll_sketch_estimate("_sk").alias("distinct"))
