"""Repeated feature combinations and their labels.

Every report here groups on the feature columns. Hot combinations (one idle
execution can hold a tenth of all rows or more) are harmless: rows are first
combined per (features, label) on the map side, so only counts are shuffled,
and label lists are rebuilt from counts instead of collecting one value per
row into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators.schema import col, quoted


def feature_group_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per distinct feature combination with ``count``, its number of rows."""
    return df.groupBy(*[col(f) for f in features]).agg(F.count(F.lit(1)).alias("count"))


def duplicate_groups(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Combinations seen in more than one row (labels ignored)."""
    return feature_group_counts(df, features).where(F.col("count") > 1)


def unique_groups(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Combinations seen in exactly one row."""
    return feature_group_counts(df, features).where(F.col("count") == 1)


def duplicate_groups_sql(spark: SparkSession, df: DataFrame, features: Sequence[str],
                         view: str = "traces") -> DataFrame:
    """The repeated-combination report in SQL over a temporary view named ``view``."""
    df.createOrReplaceTempView(view)
    cols = ", ".join(quoted(f) for f in features)
    return spark.sql(f"SELECT {cols}, count(*) AS `count` FROM {quoted(view)} "
                     f"GROUP BY {cols} HAVING count(*) > 1")


def _label_counts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows per (features, non-null label): the map-side combinable first step."""
    return (df.where(col(label).isNotNull())
              .groupBy(*[col(f) for f in features], col(label).alias("_label"))
              .agg(F.count(F.lit(1)).alias("_n")))


def duplicate_label_lists(df: DataFrame, features: Sequence[str], label: str = "response") -> DataFrame:
    """Per combination with more than one non-null label: ``labels`` (sorted, repeats
    kept) and ``label_count``. Null labels are left out of both."""
    per_label = _label_counts(df, features, label)
    grouped = per_label.groupBy(*[col(f) for f in features]).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_label"), F.col("_n")))).alias("_pairs"),
        F.sum("_n").alias("label_count"))
    labels = F.flatten(F.transform(F.col("_pairs"), lambda p: F.array_repeat(p["_label"], p["_n"].cast("int"))))
    return (grouped.where(F.col("label_count") > 1)
                   .select(*[col(f) for f in features], labels.alias("labels"), F.col("label_count")))


def duplicate_label_patterns(df: DataFrame, features: Sequence[str], label: str = "response",
                             positive: int = 1, negative: int = 0) -> DataFrame:
    """Repeated combinations (more than one non-null label) counted by pattern:
    'normal' (all labels positive), 'anomalous' (all negative) or 'mixed'.
    ``groups`` counts combinations and ``rows`` sums their labels."""
    per_label = _label_counts(df, features, label)
    grouped = per_label.groupBy(*[col(f) for f in features]).agg(
        F.sum("_n").alias("total"),
        F.sum(F.when(F.col("_label") == positive, F.col("_n")).otherwise(0)).alias("n_pos"),
        F.sum(F.when(F.col("_label") == negative, F.col("_n")).otherwise(0)).alias("n_neg"))
    pattern = (F.when(F.col("n_pos") == F.col("total"), F.lit("normal"))
                .when(F.col("n_neg") == F.col("total"), F.lit("anomalous"))
                .otherwise(F.lit("mixed")))
    return (grouped.where(F.col("total") > 1)
                   .groupBy(pattern.alias("pattern"))
                   .agg(F.count(F.lit(1)).alias("groups"), F.sum("total").cast("bigint").alias("rows")))
