"""How well the trace model serves: calibrated probabilities, the spread of its metrics, and weekly retraining."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import impute, ingest
from tracelens.operators.calibration import calibrated, fit_calibration
from tracelens.operators.metrics import confusion_aggregates, rate_columns
from tracelens.operators.models import LinearWeights, fit_logistic, predict_class, weights_of
from tracelens.operators.redraw import redrawn_sums
from tracelens.operators.sampling import with_draw
from tracelens.operators.schema import col
from tracelens.plans.trace_files import write_ingest
from tracelens.plans.traces import INDEX, SEED, SOURCE, fit_trace_model, zero_filled
from tracelens.session import materialize, new_job_folder, small_result
from tracelens.sources.tables import read_table

LINES = "trace_file_lines"
CONFUSION = ("tp", "fp", "fn", "tn")


def trace_calibrated_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Test traces with the probability that they are anomalous, calibrated on 85 % of them.

    The model is saved in ``<folder>/model`` and its calibration in
    ``<folder>/calibration``. ``<folder>/check_error`` holds the mean squared
    error on the other 15 % before and after calibration.
    """
    target = folder or new_job_folder(spark, "trace_calibration")
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features)
    run.model.write().save(f"{target}/model")
    part = F.when(F.col("u") < 0.85, F.lit("calibrate")).otherwise(F.lit("check")).alias("part")
    scores = materialize(with_draw(run.scored().where(~F.col("is_train")), [SOURCE, INDEX], SEED)
                         .select(SOURCE, INDEX, part, "label", "probability"))
    run.release()
    calibration = fit_calibration(scores.where("part = 'calibrate'"))
    if calibration is not None:
        calibration.write().save(f"{target}/calibration")
    result = calibrated(scores, calibration)

    def error(score: str) -> Column:
        return F.avg((F.col(score) - F.col("label")) ** 2)

    result.where("part = 'check'").agg(F.count(F.lit(1)).alias("rows"), error("probability").alias("before"),
                                       error("calibrated").alias("after")).write.parquet(f"{target}/check_error")
    return result.select(SOURCE, INDEX, "part", "label", "probability", (F.lit(1.0) - F.col("calibrated")).alias("anomaly_probability"))


def _labelled_executions(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Delivered executions with a label, counters without gaps."""
    typed_path, _ = write_ingest(spark, read_table(spark, data_dir, LINES), folder)
    return impute.fill_zero(spark.read.parquet(typed_path).where(F.col(ingest.LABEL).isin(0, 1)), list(ingest.COUNTERS))


def metric_intervals(files: DataFrame) -> DataFrame:
    """Accuracy, precision and recall in percent over all files, each with the range that
    holds it in 95 % of the redraws of files. ``files`` has one row of confusion counts per file."""
    tp, fp, fn, tn = (F.col(c) for c in CONFUSION)
    shares = {"accuracy": (tp + tn, tp + fp + fn + tn), "precision": (tp, tp + fp), "recall": (tp, tp + fn)}
    metrics = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.try_divide(part.cast("double") * F.lit(100.0), whole).alias("value"))
        for name, (part, whole) in shares.items()])).alias("m")
    values = files.agg(*[F.sum(c).alias(c) for c in CONFUSION]).select(metrics).select("m.*")
    limits = redrawn_sums(files, CONFUSION).select(metrics).select("m.*").groupBy("metric").agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY value)").alias("lower"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY value)").alias("upper"))
    return values.join(limits, "metric", "left")


def trace_metric_intervals(spark: SparkSession, data_dir: str, weights: LinearWeights, folder: str | None = None) -> DataFrame:
    """How far a model's metrics on delivered traces can be trusted, as executions of one file resemble each other."""
    rows = _labelled_executions(spark, data_dir, folder or new_job_folder(spark, "trace_metric_intervals"))
    per_file = rows.groupBy("file_name").agg(*confusion_aggregates(F.col(ingest.LABEL), predict_class(weights.margin())))
    return small_result(metric_intervals(materialize(per_file.select(*CONFUSION))))


def trace_weekly_retraining(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Metrics of every week's deliveries under a model fitted on all that landed in earlier weeks.

    Each model is saved in ``<folder>/models/week=<Monday>``. A week without
    both labels before it has no model and no metrics.
    """
    target = folder or new_job_folder(spark, "trace_retraining")
    features = list(ingest.COUNTERS)
    rows = _labelled_executions(spark, data_dir, target).select(
        F.trunc(F.to_date("landed_at"), "week").alias("week"), col(ingest.LABEL).cast("double").alias("label"),
        *[col(f) for f in features]).persist(StorageLevel.MEMORY_AND_DISK)
    weeks = rows.groupBy("week").agg(F.count_if(F.col("label") == 1.0).alias("normal"),
                                     F.count_if(F.col("label") == 0.0).alias("anomalous")).orderBy("week").collect()
    plans, normal, anomalous = [], 0, 0
    for week in weeks:
        weights = None
        if normal and anomalous:
            model = fit_logistic(rows.where(F.col("week") < F.lit(week["week"])), features)
            model.write().save(f"{target}/models/week={week['week']}")
            weights = list(weights_of(model, features).weights)
        plans.append((week["week"], normal + anomalous, weights))
        normal, anomalous = normal + week["normal"], anomalous + week["anomalous"]

    models = spark.createDataFrame(plans, "week date, train_rows long, weights array<double>")
    margin = sum((col(f).cast("double") * F.get("weights", F.lit(i)) for i, f in enumerate(features)), F.lit(0.0))
    scored = rows.join(F.broadcast(models), "week").withColumn("prediction", F.when(F.col("weights").isNotNull(), predict_class(margin)))
    has_model = F.col("prediction").isNotNull()
    counts = scored.groupBy("week", "train_rows", has_model.alias("_served")).agg(
        F.count(F.lit(1)).alias("test_rows"), *confusion_aggregates(F.col("label"), F.col("prediction")))
    served = [F.when(F.col("_served"), F.col(c)).alias(c) for c in CONFUSION]
    result = small_result(counts.select("week", "train_rows", "test_rows", *served)
                          .select("week", "train_rows", "test_rows", *CONFUSION, *rate_columns()))
    rows.unpersist()
    return result
