"""Resolving executions that carry both labels.

Rule: in a group of rows with equal features, if some row is labelled
``positive`` (1, normal) then every ``negative`` (0) label becomes positive;
null labels stay null and groups without a positive keep their labels. The
rule is idempotent. Which groups hold both labels comes from a
map-side-combined aggregation; adaptive execution splits a hot group's rows
when they are joined with it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.numeric import percentage
from tracelens.operators.schema import col


def resolve_label_conflicts(df: DataFrame, features: Sequence[str], label: str = "response",
                            positive: int = 1, negative: int = 0,
                            changed: str | None = "changed") -> DataFrame:
    """Every row, with ``label`` resolved and (optionally) a ``changed`` flag.

    Only negative rows can change, so only they are joined, with the feature
    combinations that hold both labels.
    """
    labels = df.groupBy(*[col(f).alias(f"_k{i}") for i, f in enumerate(features)]).agg(
        F.max(col(label) == positive).alias("_pos"), F.max(col(label) == negative).alias("_neg"))
    mixed = labels.where("_pos and _neg").drop("_pos", "_neg").withColumn("_mixed", F.lit(True))
    same = reduce(Column.__and__, [col(f).eqNullSafe(F.col(f"_k{i}")) for i, f in enumerate(features)])
    is_negative = F.coalesce(col(label) == negative, F.lit(False))
    flip = F.col("_mixed").isNotNull()
    resolved = F.when(flip, F.lit(positive).cast(df.schema[label].dataType)).otherwise(col(label))
    joined = df.where(is_negative).join(mixed, same, "left").select(
        *[resolved.alias(c) if c == label else col(c) for c in df.columns], *([flip.alias(changed)] if changed else []))
    others = df.where(~is_negative)
    return joined.union(others.withColumn(changed, F.lit(False)) if changed else others)


def conflict_rate_by(df: DataFrame, features: Sequence[str], by: str, label: str = "response",
                     positive: int = 1, negative: int = 0) -> DataFrame:
    """Per value of ``by``: rows, in_conflict (rows in groups holding both labels),
    changed (negative labels the rule turns positive) and changed_pct.

    Rows are first combined per (features, by), so the window that spreads
    group flags sees at most one row per value of ``by`` in each group.
    """
    per_part = df.groupBy(*[col(f) for f in features], col(by).alias("_by")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(col(label) == negative).alias("_neg"),
        F.count_if(col(label) == positive).alias("_pos"))
    w = Window.partitionBy(*[col(f) for f in features])
    flagged = per_part.withColumn("_group_pos", F.sum("_pos").over(w) > 0) \
                      .withColumn("_group_neg", F.sum("_neg").over(w) > 0)
    result = flagged.groupBy(F.col("_by").alias(by)).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_group_pos") & F.col("_group_neg"), F.col("_rows")).otherwise(0)).cast("bigint").alias("in_conflict"),
        F.sum(F.when(F.col("_group_pos"), F.col("_neg")).otherwise(0)).cast("bigint").alias("changed"))
    return result.withColumn("changed_pct", percentage(F.col("changed"), F.col("rows")))


def dedup_resolved_examples(df: DataFrame, features: Sequence[str], label: str = "response",
                            positive: int = 1, negative: int = 0) -> DataFrame:
    """Distinct (features, resolved label) with ``weight``, the rows each stands for.

    Computed from per-group label counts alone: after resolution a group with
    a positive label has all its negative and positive rows positive, so no
    row-level join is needed. Null labels are dropped.
    """
    counts = df.where(col(label).isNotNull()).groupBy(*[col(f) for f in features]).agg(
        F.count_if(col(label) == positive).alias("_pos"),
        F.count_if(col(label) == negative).alias("_neg"))
    dtype = df.schema[label].dataType
    has_pos = F.col("_pos") > 0
    entries = F.array(
        F.struct(F.lit(positive).cast(dtype).alias("l"),
                 F.when(has_pos, F.col("_pos") + F.col("_neg")).otherwise(F.lit(0)).alias("w")),
        F.struct(F.lit(negative).cast(dtype).alias("l"),
                 F.when(has_pos, F.lit(0)).otherwise(F.col("_neg")).alias("w")))
    exploded = counts.select(*[col(f) for f in features], F.explode(entries).alias("e"))
    main = exploded.where(F.col("e.w") > 0).select(*[col(f) for f in features],
                                                   F.col("e.l").alias(label), F.col("e.w").cast("bigint").alias("weight"))
    other = (df.where(col(label).isNotNull() & (col(label) != positive) & (col(label) != negative))
               .groupBy(*[col(f) for f in features], col(label))
               .agg(F.count(F.lit(1)).alias("weight")))
    return main.unionByName(other)
