"""Confusion counts and rates from scored rows, in one aggregation.

Precision is TP / (TP + FP) and recall TP / (TP + FN), with label 1 as the
positive class. Rates are percentages rounded to 2 decimals (halves away
from zero) and null when their denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.numeric import percentage


def confusion_aggregates(label: Column, prediction: Column, positive: float = 1.0) -> list[Column]:
    """``tp, fp, fn, tn`` as conditional counts (bigint)."""
    pos_label = label == F.lit(positive)
    pos_pred = prediction == F.lit(positive)
    return [
        F.count_if(pos_label & pos_pred).alias("tp"),
        F.count_if(~pos_label & pos_pred).alias("fp"),
        F.count_if(pos_label & ~pos_pred).alias("fn"),
        F.count_if(~pos_label & ~pos_pred).alias("tn"),
    ]


def rate_columns() -> list[Column]:
    """accuracy, precision and recall from the ``tp, fp, fn, tn`` columns."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return [
        percentage(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        percentage(tp, tp + fp).alias("precision"),
        percentage(tp, tp + fn).alias("recall"),
    ]


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn, accuracy, precision, recall over all rows of ``scored``."""
    counts = scored.agg(*confusion_aggregates(F.col(label), F.col(prediction)))
    return counts.select("tp", "fp", "fn", "tn", *rate_columns())


def misclassification_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, errors and training_error = errors / rows."""
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col(label) != F.col(prediction)).alias("errors"))
    return agg.select("rows", "errors", F.try_divide(F.col("errors").cast("double"), F.col("rows")).alias("training_error"))
