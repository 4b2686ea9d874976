"""Choosing and tuning the trace model: alarm thresholds and cross-validated settings."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.numeric import percentage
from tracelens.operators import impute
from tracelens.operators.metrics import confusion_aggregates
from tracelens.operators.models import fit_logistic, predict_class, weights_of
from tracelens.operators.running import running_total
from tracelens.operators.sampling import with_draw
from tracelens.operators.schema import col
from tracelens.plans.traces import INDEX, LABEL, SEED, SOURCE, feature_columns, merged_traces, trace_test_scores
from tracelens.session import new_job_folder, small_result

FOLDS = 5
#: Logistic models to compare; both run 10 iterations.
MODELS = {"plain": {"fit_intercept": False},
          "elastic_net": {"fit_intercept": True, "reg_param": 0.3, "elastic_net": 0.8, "standardization": True}}


def alarm_thresholds(scores: DataFrame) -> DataFrame:
    """For each distinct ``probability`` of label 1: how many rows alarm if everything up to
    it does, how many of those are anomalies (label 0), how many are false alarms
    (label 1), and both as percentages of all rows with that label."""
    per_value = scores.groupBy(F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 0.0).alias("found"), F.count_if(F.col("label") == 1.0).alias("false_alarms"))
    summed = running_total(per_value, [], "threshold", {"found": "_found", "false_alarms": "_false"})
    totals = summed.agg(F.max("_found").alias("_anomalies"), F.max("_false").alias("_normals"))
    found, false_alarms = F.col("_found"), F.col("_false")
    return summed.crossJoin(totals).select(
        "threshold", (found + false_alarms).alias("alarms"), found.alias("found"), false_alarms.alias("false_alarms"),
        F.try_divide(found * F.lit(100.0), F.col("_anomalies")).alias("found_pct"),
        F.try_divide(false_alarms * F.lit(100.0), F.col("_normals")).alias("false_alarm_pct"))


def trace_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies found and false alarms raised by the trace model at every threshold, on its test rows."""
    return alarm_thresholds(trace_test_scores(spark, data_dir))


def _fills(rows: DataFrame, features: list[str], imputation: str) -> dict[str, float | int]:
    return impute.mean_fill_values(rows, features) if imputation == "mean" else dict.fromkeys(features, 0)


def trace_model_selection(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Compare zero and mean imputation, each with a plain and an elastic-net model, by
    five-fold cross-validation over all labelled traces.

    Fill values are learned from the fitted folds only. The best setting (the
    first one of a tie) is fitted again on all rows and saved: its model in
    ``<folder>/model``, its fill values in ``<folder>/fill_values``.
    """
    merged = merged_traces(spark, data_dir)
    features = feature_columns(merged)
    rows = with_draw(merged.where(col(LABEL).isNotNull()), [SOURCE, INDEX], SEED).select(
        F.floor(F.col("u") * FOLDS).cast("int").alias("fold"), col(LABEL).cast("double").alias("label"),
        *[col(f) for f in features]).persist(StorageLevel.MEMORY_AND_DISK)
    scored = []
    for imputation in ("zero", "mean"):
        for fold in range(FOLDS):
            others = rows.where(F.col("fold") != fold)
            fills = _fills(others, features, imputation)
            fitted = impute.fill_values(others, fills).persist(StorageLevel.MEMORY_AND_DISK)
            predictions = [F.struct(F.lit(name).alias("model"), predict_class(
                weights_of(fit_logistic(fitted, features, **options), features).margin()).alias("prediction"))
                for name, options in MODELS.items()]
            fitted.unpersist()
            held = impute.fill_values(rows.where(F.col("fold") == fold), fills)
            scored.append(held.select(F.lit(imputation).alias("imputation"), "label", F.inline(F.array(*predictions))))
    counts = small_result(reduce(DataFrame.unionByName, scored).groupBy("imputation", "model").agg(
        F.count(F.lit(1)).alias("rows"), *confusion_aggregates(F.col("label"), F.col("prediction"))))

    right = F.col("tp") + F.col("tn")
    most = counts.agg(F.max(right)).first()[0]
    result = counts.select("imputation", "model", "rows", "tp", "fp", "fn", "tn",
                           percentage(right, F.col("rows")).alias("accuracy"), (right == most).alias("best"))
    best = result.where("best").orderBy(F.desc("imputation"), F.desc("model")).first()
    fills = _fills(rows, features, best["imputation"])
    model = fit_logistic(impute.fill_values(rows, fills), features, **MODELS[best["model"]])
    rows.unpersist()
    target = folder or new_job_folder(spark, "trace_model_selection")
    model.write().save(f"{target}/model")
    spark.createDataFrame([(f, float(v)) for f, v in fills.items()], "column_name string, fill double") \
        .write.parquet(f"{target}/fill_values")
    return result
