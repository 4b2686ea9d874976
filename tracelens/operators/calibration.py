"""Turns model scores into probabilities that match how often a label occurs."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.schema import col


def fit_calibration(scores: DataFrame, score: str = "probability", label: str = "label") -> IsotonicRegressionModel | None:
    """The rising function of ``score`` with the least squared error from ``label``; None without rows.

    Rows of equal score are counted together first, so a score that very many
    rows share is one weighted point.
    """
    counted = scores.groupBy(col(score).alias("score")).agg(
        F.avg(col(label)).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    if counted.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(counted)


def calibrated(scores: DataFrame, calibration: IsotonicRegressionModel | None, score: str = "probability",
               output: str = "calibrated") -> DataFrame:
    """Add the calibrated score: linear between the fitted scores, constant beyond
    them, and null without a calibration."""
    if calibration is None:
        return scores.withColumn(output, F.lit(None).cast("double"))
    return calibration.copy().setFeaturesCol(score).setPredictionCol(output).transform(scores)
