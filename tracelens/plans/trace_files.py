"""Jobs over delivered raw CSV trace lines (``trace_file_lines``).

The typed table and the quarantine are written to a job folder under the
shared checkpoint folder (or a folder the caller names), then read back, so
downstream steps start from stored data rather than the lineage of the parse.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.numeric import percentage
from tracelens.operators import conflicts, impute, ingest, profile
from tracelens.operators.models import score_logistic
from tracelens.operators.running import running_total
from tracelens.plans.traces import feature_columns, fit_trace_model, merged_traces, split_metrics, zero_filled
from tracelens.session import materialize, new_job_folder, small_result
from tracelens.sources.tables import read_table

TABLE = "trace_file_lines"
KEY = ("file_name", "row_no")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def write_ingest(spark: SparkSession, lines: DataFrame, folder: str) -> tuple[str, str]:
    """Parse delivered lines and write ``<folder>/typed`` and ``<folder>/quarantine``
    (Parquet; fails if they exist). Returns the two paths."""
    parsed = ingest.parsed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    typed_path, quarantine_path = f"{folder}/typed", f"{folder}/quarantine"
    ingest.typed_rows(parsed.where(ingest.is_valid())).write.mode("errorifexists").parquet(typed_path)
    ingest.quarantine(parsed).write.mode("errorifexists").parquet(quarantine_path)
    parsed.unpersist()
    return typed_path, quarantine_path


def trace_files_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The typed, deduplicated trace table written from the delivered lines."""
    typed_path, _ = write_ingest(spark, _lines(spark, data_dir), folder or new_job_folder(spark, "trace_ingest"))
    return spark.read.parquet(typed_path)


def trace_file_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Lines that could not be parsed, with file, line number, reason and raw text."""
    _, quarantine_path = write_ingest(spark, _lines(spark, data_dir),
                                      folder or new_job_folder(spark, "trace_ingest"))
    return spark.read.parquet(quarantine_path)


def trace_file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.delivery_audit(_lines(spark, data_dir))


def trace_layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.layout_catalog(_lines(spark, data_dir))


def trace_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.schema_drift(_lines(spark, data_dir))


def trace_files_classification(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest, zero-fill the 16 counters, keyed 70/30 split on (file_name, row_no),
    no-intercept logistic fit and hold-out metrics in one pass."""
    typed_path, _ = write_ingest(spark, _lines(spark, data_dir), folder or new_job_folder(spark, "trace_ingest"))
    typed = spark.read.parquet(typed_path)
    features = list(ingest.COUNTERS)
    filled = impute.fill_zero(typed, features)
    run = fit_trace_model(filled, features, key=KEY)
    result = small_result(split_metrics(run.scored()))
    run.release()
    return result


def _typed_with_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    typed, _ = ingest.ingest(_lines(spark, data_dir))
    return typed.withColumn("kind", ingest.file_kind(typed["file_name"]))


def trace_files_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file kind ('bug' or 'normal') and column of the typed ingest: rows,
    nulls (a counter the file's layout lacks counts as null), NaNs and -1
    sentinels, to choose an imputation per firmware family."""
    typed = _typed_with_kind(spark, data_dir)
    return profile.missing_profile(typed, "kind", [ingest.LABEL, *ingest.COUNTERS])


def trace_files_conflict_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-conflict rule applied to the zero-filled typed ingest across all
    files: per file kind, rows, rows in groups holding both labels, labels the
    rule changes and their share."""
    filled = impute.fill_zero(_typed_with_kind(spark, data_dir), list(ingest.COUNTERS))
    return conflicts.conflict_rate_by(filled, list(ingest.COUNTERS), "kind", ingest.LABEL)


def trace_file_anomaly_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score every delivered execution with the model of the trace exports, and count
    per delivered file how many look anomalous.

    The scored executions are written to ``<folder>/predictions``. Files
    without a valid row are listed with zero rows.
    """
    target = folder or new_job_folder(spark, "trace_anomalies")
    typed_path, _ = write_ingest(spark, _lines(spark, data_dir), target)
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features)
    run.release()
    scored = score_logistic(impute.fill_zero(spark.read.parquet(typed_path), features), run.weights)
    scored.select(*KEY, ingest.LABEL, *features, "probability", (F.col("prediction") == 0.0).alias("anomalous")) \
        .write.parquet(f"{target}/predictions")

    labelled, predicted = F.col(ingest.LABEL) == 0, F.col("anomalous")
    per_file = spark.read.parquet(f"{target}/predictions").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(labelled).alias("labelled_anomalous"),
        F.count_if(predicted).alias("predicted_anomalous"), F.count_if(labelled & predicted).alias("both"))
    every = _lines(spark, data_dir).select("file_name").distinct()
    counts = ("rows", "labelled_anomalous", "predicted_anomalous", "both")
    return every.join(per_file, "file_name", "left").select(
        "file_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        percentage(F.col("predicted_anomalous"), F.col("rows")).alias("predicted_pct"))


def _value_counts(rows: DataFrame, by: list[str], counters: list[str]) -> DataFrame:
    """How often each counter has each value (NaN counts as none): ``by``, column_name, value, n."""
    plain = impute.without_nan(rows, counters).select(*by, *[F.col(c).cast("double").alias(c) for c in counters])
    return plain.unpivot(by, counters, "column_name", "value").groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def delivered_value_counts(typed: DataFrame, days: DataFrame, counters: list[str]) -> DataFrame:
    """How often each counter has each value per capture day, given the day of every file.

    Rows get their day before they are counted, so a task remembers the values of a
    day, however many files it reads them from.
    """
    return _value_counts(typed.join(days, "file_name"), ["capture_day"], counters)


def distribution_drift(training: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per counter and capture day, the largest gap between the cumulative shares of
    training and delivered values (the two-sample Kolmogorov-Smirnov statistic).

    Takes value counts: (column_name, value, n), and the same with capture_day. The
    gap is largest at a delivered value or just below one, so both sides are
    compared there only. Null if either side has no values.
    """
    has_value = F.col("value").isNotNull()
    key = ["column_name", "value"]
    known = training.where(has_value).select(*key, F.col("n").alias("t")) \
        .unionByName(delivered.where(has_value).select(*key, F.lit(0).cast("bigint").alias("t"))).groupBy(*key).agg(F.sum("t").alias("t"))
    known = running_total(known, ["column_name"], "value", {"t": "t_upto"})
    days = running_total(delivered.where(has_value), ["column_name", "capture_day"], "value", {"n": "d_upto"})
    n_training = training.groupBy("column_name").agg(F.coalesce(F.sum(F.when(has_value, F.col("n"))), F.lit(0)).alias("n_training"))
    sizes = delivered.groupBy("column_name", "capture_day").agg(
        F.coalesce(F.sum(F.when(has_value, F.col("n"))), F.lit(0)).alias("n_delivered")) \
        .join(n_training, "column_name", "left").withColumn("n_training", F.coalesce("n_training", F.lit(0)))

    def gap(t, d):
        return F.abs(F.try_divide(t, F.col("n_training")) - F.try_divide(d, F.col("n_delivered")))

    at = gap(F.col("t_upto"), F.col("d_upto"))
    below = gap(F.col("t_upto") - F.col("t"), F.col("d_upto") - F.col("n"))
    largest = days.join(known, key).join(sizes, ["column_name", "capture_day"]) \
        .groupBy("column_name", "capture_day").agg(F.max(F.greatest(at, below)).alias("drift"))
    return sizes.join(largest, ["column_name", "capture_day"], "left") \
        .select("column_name", "capture_day", "n_training", "n_delivered", "drift")


def trace_counter_drift(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How far each counter of the delivered traces has drifted from the training exports, per
    capture day (the UTC day on which the file's first line was captured)."""
    lines = _lines(spark, data_dir)
    typed_path, _ = write_ingest(spark, lines, folder or new_job_folder(spark, "trace_drift"))
    merged = merged_traces(spark, data_dir)
    counters = feature_columns(merged)
    days = lines.groupBy("file_name").agg(F.min("captured_at").cast("date").alias("capture_day"))
    delivered = delivered_value_counts(spark.read.parquet(typed_path), days, counters)
    return distribution_drift(materialize(_value_counts(merged, [], counters)), materialize(delivered))
