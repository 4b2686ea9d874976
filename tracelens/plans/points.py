"""Jobs over dense labelled points (``point_lines``: a 0/1 label then 16 decimals,
separated by single spaces). The model is a no-intercept logistic regression
fitted on all valid lines with 100 iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tracelens.operators import records
from tracelens.operators.models import LinearWeights, fit_logistic, score_logistic, weights_of
from tracelens.session import small_result
from tracelens.sources.tables import read_table

TABLE = "point_lines"
N_FEATURES = 16
FEATURES = [f"f{i + 1}" for i in range(N_FEATURES)]
# The point scored by point_single_prediction.
GIVEN_POINT = (0.0, 2.5, 0.0, 0.0, 0.0, 2.0, 2.0, 0.0, 2.2, 2.2, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def parse_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return records.labelled_points(read_table(spark, data_dir, TABLE), N_FEATURES)


def point_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = parse_points(spark, data_dir)
    return parsed


def point_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejected = parse_points(spark, data_dir)
    return rejected


def _columns(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_no", "label", *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])


def fit_point_model(points: DataFrame, max_iter: int = 100) -> LinearWeights:
    return weights_of(fit_logistic(points, FEATURES, "label", max_iter=max_iter, fit_intercept=False), FEATURES)


def point_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = parse_points(spark, data_dir)
    points = _columns(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    weights = fit_point_model(points)
    points.unpersist()
    return weights.table(spark, intercept_term=None)


def point_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected line counts, training errors and the error rate."""
    parsed, rejected = parse_points(spark, data_dir)
    points = _columns(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    weights = fit_point_model(points)
    scored = score_logistic(points, weights).select(F.lit(True).alias("_valid"), "label", "prediction")
    bad = rejected.select(F.lit(False).alias("_valid"), F.lit(None).cast("double").alias("label"),
                          F.lit(None).cast("double").alias("prediction"))
    counts = scored.unionByName(bad).agg(
        F.count_if(F.col("_valid")).alias("rows"), F.count_if(~F.col("_valid")).alias("rejected"),
        F.count_if(F.col("_valid") & (F.col("label") != F.col("prediction"))).alias("errors"))
    result = small_result(counts.select("rows", "rejected", "errors",
                                       F.try_divide(F.col("errors").cast("double"), F.col("rows"))
                                       .alias("training_error")))
    points.unpersist()
    return result


def point_single_prediction(spark: SparkSession, data_dir: str,
                            point: Sequence[float] = GIVEN_POINT) -> DataFrame:
    """The fitted model's score and class for one given point."""
    parsed, _ = parse_points(spark, data_dir)
    points = _columns(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    weights = fit_point_model(points)
    points.unpersist()
    score = float(sum(w * x for w, x in zip(weights.weights, point)))
    schema = StructType([StructField("score", DoubleType(), False), StructField("prediction", IntegerType(), False)])
    return spark.createDataFrame([(score, 1 if score > 0 else 0)], schema)
