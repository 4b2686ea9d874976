"""Jobs over sparse labelled points in LIBSVM text (``svm_lines``). The feature
space has 400 dimensions; the model is an elastic-net logistic regression
(regParam 0.3, L1 share 0.8, intercept, standardised, 10 iterations)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import records
from tracelens.operators.metrics import confusion_aggregates, rate_columns
from tracelens.operators.models import LinearWeights, fit_logistic_vectors
from tracelens.operators.sampling import with_draw
from tracelens.session import new_job_folder, small_result
from tracelens.sources.libsvm import read_libsvm
from tracelens.sources.tables import read_table

TABLE = "svm_lines"
N_FEATURES = 400
SEED = 1234


def svm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per index:value pair (0-based index) with the line's label."""
    pairs, _, _ = records.libsvm_pairs(read_table(spark, data_dir, TABLE), N_FEATURES)
    return pairs


def _fit(points: DataFrame):
    return fit_logistic_vectors(points, "label", max_iter=10, fit_intercept=True, reg_param=0.3,
                                elastic_net=0.8, standardization=True)


def _weights(model) -> LinearWeights:
    names = tuple(f"f{i + 1}" for i in range(N_FEATURES))
    return LinearWeights(names, tuple(float(w) for w in model.coefficients.toArray()), float(model.intercept))


def svm_elastic_net_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and the 400 weights of the model fitted on every point."""
    points = records.libsvm_vectors(read_table(spark, data_dir, TABLE), N_FEATURES) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = _fit(points)
    points.unpersist()
    return _weights(model).table(spark)


def svm_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of the model fitted on a keyed 80% of the points."""
    points = records.libsvm_vectors(read_table(spark, data_dir, TABLE), N_FEATURES)
    drawn = with_draw(points, ["line_no"], SEED).withColumn("is_train", F.col("u") < 0.8) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = _fit(drawn.where(F.col("is_train")))
    scored = model.transform(drawn)
    test = ~F.col("is_train")
    agg = scored.agg(F.count_if(F.col("is_train")).alias("train_rows"), F.count_if(test).alias("test_rows"),
                     *confusion_aggregates(F.when(test, F.col("label")), F.when(test, F.col("prediction"))))
    result = small_result(agg.select("train_rows", "test_rows", "tp", "fp", "fn", "tn", *rate_columns()))
    drawn.unpersist()
    return result


def feature_separation(points: DataFrame, n_features: int) -> DataFrame:
    """How well each feature of points labelled 0 or 1 separates the labels: the points
    that have it, its mean per label, and its correlation with the label.

    One pass collects the moments of both labels; the correlation follows from them.
    """
    kept = ("mean", "variance", "numNonZeros", "min", "max")
    moments = points.groupBy("label").agg(F.count(F.lit(1)).alias("n"), Summarizer.metrics(*kept).summary(F.col("features")).alias("s"))
    per_label = moments.select("label", "n", F.posexplode(F.arrays_zip(
        *[vector_to_array(F.col("s")[k]).alias(k) for k in kept])).alias("feature", "m")) \
        .select("label", "n", F.col("feature") + 1, "m.*").toDF("label", "n", "feature", *kept)

    def of(label: int, column: str):
        return F.max(F.when(F.col("label") == label, F.col(column)))

    n0, n1 = (F.coalesce(of(label, "n"), F.lit(0)) for label in (0, 1))
    both = per_label.groupBy("feature").agg(
        F.sum("numNonZeros").cast("bigint").alias("present"), of(0, "mean").alias("mean_0"), of(1, "mean").alias("mean_1"),
        n0.alias("n0"), n1.alias("n1"), F.sum(F.col("variance") * (F.col("n") - 1)).alias("within"),
        (F.min("min") < F.max("max")).alias("varies"))
    between = F.col("n0") * F.col("n1") / (F.col("n0") + F.col("n1"))
    gap = F.col("mean_1") - F.col("mean_0")
    correlation = F.when(F.col("varies"), F.try_divide(gap * F.sqrt(between), F.sqrt(F.col("within") + between * gap * gap)))
    every = points.sparkSession.range(1, n_features + 1).select(F.col("id").cast("int").alias("feature"))
    return every.join(both, "feature", "left").select(
        "feature", F.coalesce("present", F.lit(0)).alias("present"), "mean_0", "mean_1", correlation.alias("correlation"))


def svm_feature_screening(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the valid points as LIBSVM files (``<folder>/points``) and the other lines
    beside them (``<folder>/rejected``), then rate each feature of those files."""
    target = folder or new_job_folder(spark, "svm_screening")
    lines, rejected = records.binary_libsvm_lines(read_table(spark, data_dir, TABLE), N_FEATURES)
    lines.select("line").write.text(f"{target}/points")
    rejected.write.parquet(f"{target}/rejected")
    return feature_separation(read_libsvm(spark, f"{target}/points", N_FEATURES), N_FEATURES)


def svm_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines that do not parse (blank and comment lines are skipped, not rejected)."""
    _, _, rejected = records.libsvm_pairs(read_table(spark, data_dir, TABLE), N_FEATURES)
    return rejected
