"""Jobs over the three typed trace exports.

The exports (``trace_normal1``, ``trace_normal2``, ``trace_bug1``) come from
different firmware, so their columns differ in set, order and width. Every
job starts from ``merged_traces``: the exports stacked by column name with a
``source`` column and the export's row number ``_c0``. ``response`` is the
label: 1 normal (the positive class), 0 anomalous, null unlabelled.

The classification jobs share one plan: fill feature gaps, assign each
labelled row to training or test by a keyed draw on (source, _c0), persist
that feature table, fit a logistic model once, and score with the fitted
weights as a column expression so all metrics come from one aggregation.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tracelens.functions.numeric import percentage
from tracelens.operators import conflicts, duplicates, impute, profile
from tracelens.operators.metrics import confusion_aggregates, rate_columns
from tracelens.operators.models import (LinearWeights, assemble, fit_logistic, score_logistic,
                                        weights_of)
from tracelens.operators.sampling import feature_key, split_part, with_draw
from tracelens.operators.schema import col, merge_by_name, with_source
from tracelens.session import new_job_folder, small_result
from tracelens.sources.csv import read_csv_layout, untype_empty_columns, write_csv_folder
from tracelens.sources.tables import read_table

# Source name and table name of each export, in merge order.
TRACE_EXPORTS = (("normal1", "trace_normal1"), ("normal2", "trace_normal2"), ("bug1", "trace_bug1"))
LABEL = "response"
INDEX = "_c0"
SOURCE = "source"
SEED = 1234


def read_exports(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [(source, read_table(spark, data_dir, table)) for source, table in TRACE_EXPORTS]


def merge_exports(exports: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack exports by name with ``source`` first; ``_c0`` kept."""
    return merge_by_name([(src, with_source(df, src, SOURCE)) for src, df in exports])


def merged_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export rows: source, _c0, then every other column in first-seen order."""
    return merge_exports(read_exports(spark, data_dir))


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than the key and label, in table order."""
    skip = {SOURCE, INDEX, LABEL}
    return [f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, NumericType)]


def zero_filled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    merged = merged_traces(spark, data_dir)
    features = feature_columns(merged)
    return impute.fill_zero(merged, features), features


def _every_source(report: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add rows with counts of 0 for exports without rows (one per name in ``columns``, if given)."""
    sources = report.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s, _ in TRACE_EXPORTS])).alias(SOURCE))
    keys = [SOURCE]
    if columns:
        sources, keys = sources.select(SOURCE, F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")), [SOURCE, "column_name"]
    counts = [f.name for f in report.schema.fields if isinstance(f.dataType, IntegralType)]
    return sources.join(report, keys, "full").fillna(0, counts).select(*report.columns)


def _drop_keys(df: DataFrame) -> DataFrame:
    return df.drop(SOURCE, INDEX)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Compute a small, fixed-size result now, while its inputs are cached."""
    return small_result(df)


# --------------------------------------------------------------------- merging

def trace_merge_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports stacked by column name, ``_c0`` dropped, label first."""
    merged = merge_by_name([(src, df.drop(INDEX)) for src, df in read_exports(spark, data_dir)])
    return merged.select(col(LABEL), *[col(c) for c in merged.columns if c != LABEL])


def trace_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns (without ``_c0``) of each export and of their merge."""
    exports = [(src, df.drop(INDEX)) for src, df in read_exports(spark, data_dir)]
    merged_cols = len(merge_by_name(exports).columns)
    return profile.table_shapes(exports, "merged", merged_cols)


def trace_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of non-null, non-NaN values of every merged column, one pass."""
    merged = _drop_keys(merged_traces(spark, data_dir))
    return impute.column_means(merged, merged.columns)


def _key_label_first(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select(SOURCE, INDEX, col(LABEL), *[col(f) for f in features])


def trace_impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged traces with feature gaps (null, NaN, absent) set to 0; label untouched."""
    filled, features = zero_filled(spark, data_dir)
    return _key_label_first(filled, features)


def trace_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged traces with feature gaps set to the column mean (truncated in integer columns)."""
    merged = merged_traces(spark, data_dir)
    features = feature_columns(merged)
    return _key_label_first(impute.fill_mean(merged, features), features)


def merged_trace_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the zero-filled merged traces (``_c0`` dropped) as a CSV folder with a
    header, refusing an existing folder, and return the rows read back from it."""
    merged = merged_traces(spark, data_dir)
    features = feature_columns(merged)
    filled = impute.fill_zero(merged, features).drop(SOURCE, INDEX)
    target = folder or new_job_folder(spark, "merged_traces_csv")
    write_csv_folder(filled, target)
    return spark.read.csv(target, header=True, schema=filled.schema, enforceSchema=True,
                          nanValue="NaN", nullValue="")


#: Columns of the exports with the widest type that any of them uses.
EXPORT_COLUMNS = {INDEX: "bigint", LABEL: "int", "n_syscall": "bigint", "n_malloc": "int", "n_free": "int",
                  "stack_depth": "int", "cpu_ms": "double", "irq_count": "int", "mem_kb": "double", "n_lock": "int",
                  "ctx_switches": "int", "retry_count": "int", "page_faults": "int"}


def merge_csv_exports(spark: SparkSession, folders: Sequence[tuple[str, str]]) -> DataFrame:
    """Merge CSV exports, given as (source, folder), by column name.

    Each export is read by its own header, with types found from its values. An
    unnamed first column is the row number. Columns beyond the known ones follow
    these, with the types found. Raises ``TypeClashError`` with the
    columns' names if text in one export meets numbers in another.
    """
    exports = [(source, untype_empty_columns(read_csv_layout(spark, folder))) for source, folder in folders]
    merged = merge_exports(exports)
    others = [col(c) for c in merged.columns if c != SOURCE and c not in EXPORT_COLUMNS]
    return merged.select(SOURCE, *[col(c).cast(kind).alias(c) for c, kind in EXPORT_COLUMNS.items()], *others)


def trace_csv_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each export as CSV with its row number unnamed, and merge those files by name."""
    target = folder or new_job_folder(spark, "trace_csv")
    folders = []
    for source, df in read_exports(spark, data_dir):
        folders.append((source, f"{target}/{source}"))
        write_csv_folder(df.withColumnRenamed(INDEX, ""), folders[-1][1])
    return merge_csv_exports(spark, folders)


# ------------------------------------------------------------------- profiling

def trace_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and merged column: rows, nulls, NaNs and -1 sentinels."""
    merged = merged_traces(spark, data_dir)
    columns = [c for c in merged.columns if c not in (SOURCE, INDEX)]
    return _every_source(profile.missing_profile(merged, SOURCE, columns), columns)


def trace_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and label: n, mean, sample stddev, min, max."""
    merged = merged_traces(spark, data_dir)
    return profile.summary_by(merged, LABEL, feature_columns(merged))


def trace_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sum and count of each integer counter."""
    merged = merged_traces(spark, data_dir)
    ints = [f.name for f in merged.schema.fields
            if f.name in feature_columns(merged) and isinstance(f.dataType, IntegralType)]
    return profile.integer_totals(merged, ints)


def trace_counter_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's system-call count and its square as a 64-bit integer (null if
    the square overflows 64 bits)."""
    merged = merged_traces(spark, data_dir)
    n = col("n_syscall").cast("bigint")
    return merged.select(SOURCE, INDEX, n.alias("n_syscall"), F.try_multiply(n, n).alias("squared"))


def trace_approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and label: exact n and approximate p25, p50, p75, p99."""
    merged = merged_traces(spark, data_dir)
    return profile.approx_quantiles_by(merged, LABEL, feature_columns(merged))


def trace_approx_distinct_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and overall: rows and an HLL estimate of distinct feature combinations."""
    filled, features = zero_filled(spark, data_dir)
    combo = F.xxhash64(*[col(f) for f in features])
    return _every_source(profile.approx_distinct_by(filled, SOURCE, combo)).withColumnRenamed("distinct", "distinct_sets")


# ------------------------------------------------------------------ duplicates

def trace_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled feature combinations seen in more than one row, with their count."""
    filled, features = zero_filled(spark, data_dir)
    return duplicates.duplicate_groups(filled, features)


def trace_unique_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled feature combinations seen in exactly one row."""
    filled, features = zero_filled(spark, data_dir)
    return duplicates.unique_groups(filled, features)


def trace_duplicate_groups_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated-combination report as SQL over a temporary view."""
    filled, features = zero_filled(spark, data_dir)
    return duplicates.duplicate_groups_sql(spark, filled, features, view="zero_filled_traces")


def trace_duplicate_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted non-null labels of every combination holding more than one."""
    filled, features = zero_filled(spark, data_dir)
    return duplicates.duplicate_label_lists(filled, features, LABEL)


def trace_duplicate_label_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated combinations counted by label pattern: normal, anomalous or mixed."""
    filled, features = zero_filled(spark, data_dir)
    return duplicates.duplicate_label_patterns(filled, features, LABEL)


def trace_label_conflict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its resolved label and whether the rule changed it."""
    filled, features = zero_filled(spark, data_dir)
    resolved = conflicts.resolve_label_conflicts(filled, features, LABEL)
    return resolved.select(SOURCE, INDEX, *features, LABEL, "changed")


def trace_conflict_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows, rows in conflicting groups, labels changed and their share."""
    filled, features = zero_filled(spark, data_dir)
    return _every_source(conflicts.conflict_rate_by(filled, features, SOURCE, LABEL))


def trace_dedup_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (features, resolved label) with the number of rows each stands for."""
    filled, features = zero_filled(spark, data_dir)
    return conflicts.dedup_resolved_examples(filled, features, LABEL)


# ---------------------------------------------------------------------- splits

def trace_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's keyed draw ``u`` and part ('train' when u < 0.7)."""
    merged = merged_traces(spark, data_dir).select(SOURCE, INDEX)
    drawn = with_draw(merged, [SOURCE, INDEX], SEED)
    return drawn.select(SOURCE, INDEX, "u", split_part(F.col("u"), 0.7).alias("part"))


def trace_feature_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split keyed on the zero-filled feature values, so equal rows share a part."""
    filled, features = zero_filled(spark, data_dir)
    drawn = with_draw(filled, [feature_key(filled, features)], SEED)
    return drawn.select(SOURCE, INDEX, split_part(F.col("u"), 0.7).alias("part"))


def trace_train_only_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fill values fitted on training rows only (null labels included)."""
    merged = merged_traces(spark, data_dir)
    features = feature_columns(merged)
    train = with_draw(merged, [SOURCE, INDEX], SEED).where(F.col("u") < 0.7)
    types = {f.name: f.dataType for f in merged.schema.fields}
    means = impute.column_means(train, features)
    integer_cols = [f for f in features if isinstance(types[f], IntegralType)]
    truncated = F.when(F.col("column_name").isin(integer_cols) if integer_cols else F.lit(False),
                       F.when(F.col("mean") >= 0, F.floor("mean")).otherwise(F.ceil("mean")).cast("double")) \
                 .otherwise(F.col("mean"))
    return means.select("column_name", F.coalesce(truncated, F.lit(0.0)).alias("fill"),
                        F.col("n").alias("train_values"))


# -------------------------------------------------------------- classification

@dataclass
class TraceModelRun:
    """A fitted trace model and the persisted labelled feature table it came from."""

    features: list[str]
    table: DataFrame          # source, _c0, label, is_train, features (persisted)
    model: LogisticRegressionModel
    weights: LinearWeights

    def scored(self) -> DataFrame:
        return score_logistic(self.table, self.weights)

    def release(self) -> None:
        self.table.unpersist()


def labelled_feature_table(filled: DataFrame, features: Sequence[str], train_fraction: float,
                           label: str = LABEL, key: Sequence[str] = (SOURCE, INDEX),
                           carry: Sequence[str] = ()) -> DataFrame:
    """Labelled rows with ``label`` as double and the keyed ``is_train`` flag
    (plus any ``carry`` columns)."""
    drawn = with_draw(filled.where(col(label).isNotNull()), list(key), SEED)
    return drawn.select(*[col(k) for k in key], col(label).cast("double").alias("label"),
                        (F.col("u") < F.lit(train_fraction)).alias("is_train"),
                        *[col(f) for f in features], *[col(c) for c in carry])


def fit_trace_model(filled: DataFrame, features: Sequence[str], *, train_fraction: float = 0.7,
                    max_iter: int = 10, fit_intercept: bool = False,
                    key: Sequence[str] = (SOURCE, INDEX), carry: Sequence[str] = ()) -> TraceModelRun:
    """Persist the labelled feature table, fit on its training part once."""
    table = labelled_feature_table(filled, features, train_fraction, key=key, carry=carry) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_logistic(table.where(F.col("is_train")), features, "label",
                         max_iter=max_iter, fit_intercept=fit_intercept)
    return TraceModelRun(list(features), table, model, weights_of(model, features))


def _test_confusion() -> list:
    """tp, fp, fn, tn counted over test rows only (``is_train`` false)."""
    t = ~F.col("is_train")
    pos_l, pos_p = F.col("label") == 1.0, F.col("prediction") == 1.0
    return [F.count_if(t & pos_l & pos_p).alias("tp"), F.count_if(t & ~pos_l & pos_p).alias("fp"),
            F.count_if(t & pos_l & ~pos_p).alias("fn"), F.count_if(t & ~pos_l & ~pos_p).alias("tn")]


def split_metrics(scored: DataFrame, extra: Sequence = ()) -> DataFrame:
    """One row from one pass: ``extra`` aggregates, train_rows, test_rows, the test
    confusion counts and accuracy, precision and recall."""
    agg = scored.agg(*extra, F.count_if(F.col("is_train")).alias("train_rows"),
                     F.count_if(~F.col("is_train")).alias("test_rows"), *_test_confusion())
    names = [c for c in agg.columns if c not in ("train_rows", "test_rows", "tp", "fp", "fn", "tn")]
    return agg.select(*names, "train_rows", "test_rows", "tp", "fp", "fn", "tn", *rate_columns())


def _classify(filled: DataFrame, features: Sequence[str], *, train_fraction: float = 0.7,
              fit_intercept: bool = False, extra: Sequence = ()) -> tuple[DataFrame, TraceModelRun]:
    run = fit_trace_model(filled, features, train_fraction=train_fraction, fit_intercept=fit_intercept)
    result = _checkpointed(split_metrics(run.scored(), extra))
    run.release()
    return result, run


def trace_anomaly_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: zero fill, keyed 70/30 split, no-intercept logistic fit, hold-out metrics."""
    filled, features = zero_filled(spark, data_dir)
    result, _ = _classify(filled, features)
    return result


def trace_anomaly_classification_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship with mean imputation over all merged rows and a 90/10 split."""
    merged = merged_traces(spark, data_dir)
    features = feature_columns(merged)
    result, _ = _classify(impute.fill_mean(merged, features), features, train_fraction=0.9)
    return result


def trace_classification_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship with an intercept term; reports the intercept with the metrics."""
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features, fit_intercept=True)
    result = _checkpointed(split_metrics(run.scored(), [F.lit(run.weights.intercept).alias("intercept")]))
    run.release()
    return result


def trace_classification_resolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship after resolving label conflicts; ``changed`` counts relabelled rows."""
    filled, features = zero_filled(spark, data_dir)
    resolved = conflicts.resolve_label_conflicts(filled, features, LABEL)
    # Only labelled rows can change, so the changed count comes from the same
    # persisted table and the same pass as the metrics.
    run = fit_trace_model(resolved, features, carry=["changed"])
    result = _checkpointed(split_metrics(run.scored(), [F.count_if(F.col("changed")).alias("changed")]))
    run.release()
    return result


def trace_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature weight of the flagship model, plus the (zero) intercept."""
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features)
    run.release()
    return run.weights.table(spark)


def trace_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled test row with the flagship model's probability and prediction."""
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features)
    run.release()
    scored = score_logistic(labelled_feature_table(filled, features, 0.7), run.weights)
    return scored.where(~F.col("is_train")).select(SOURCE, INDEX, "label", "probability", "prediction")


def misclassified_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows the flagship model gets wrong, as false positives or false negatives."""
    scores = trace_test_scores(spark, data_dir)
    wrong = scores.where(F.col("label") != F.col("prediction"))
    outcome = F.when(F.col("label") == 0.0, F.lit("false_positive")).otherwise(F.lit("false_negative"))
    return wrong.select(SOURCE, INDEX, "label", "prediction", outcome.alias("outcome"))


def trace_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out counts and accuracy of the flagship model per source export."""
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features)
    test = run.scored().where(~F.col("is_train"))
    per = test.groupBy(SOURCE).agg(F.count(F.lit(1)).alias("test_rows"),
                                   *confusion_aggregates(F.col("label"), F.col("prediction")))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    result = _checkpointed(_every_source(per).select(SOURCE, "test_rows", "tp", "fp", "fn", "tn",
                                      percentage(tp + tn, F.col("test_rows")).alias("accuracy")))
    run.release()
    return result


def trace_model_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the flagship model to a new folder (failing if it exists), load it, and
    compare the loaded model's predictions and weights with the original's."""
    filled, features = zero_filled(spark, data_dir)
    run = fit_trace_model(filled, features)
    target = folder or new_job_folder(spark, "trace_model")
    run.model.write().save(target)
    loaded = LogisticRegressionModel.load(target)
    same_weights = (loaded.coefficients.toArray().tobytes() == run.model.coefficients.toArray().tobytes()
                    and struct.pack("<d", loaded.intercept) == struct.pack("<d", run.model.intercept))
    test = assemble(run.table.where(~F.col("is_train")), features)
    first = run.model.transform(test).select(SOURCE, INDEX, F.col("prediction").alias("p1"), "features")
    second = loaded.transform(first).select(F.col("p1"), F.col("prediction").alias("p2"))
    result = _checkpointed(second.agg(F.count(F.lit(1)).alias("test_rows"),
                                      F.count_if(F.col("p1") == F.col("p2")).alias("same"))
                                 .withColumn("weights_equal", F.lit(bool(same_weights))))
    run.release()
    return result


def trace_score_fixed_weights(spark: SparkSession, data_dir: str,
                              weights: Sequence[float] = (0.01, 0.05, -0.08, -0.1, -0.02, -0.05, 0.0,
                                                          -0.1, -0.2, -0.01, -0.05)) -> DataFrame:
    """Hold-out metrics of a given no-intercept weight vector (one weight per
    feature, in merged-column order)."""
    filled, features = zero_filled(spark, data_dir)
    fixed = LinearWeights(tuple(features), tuple(float(w) for w in weights))
    table = labelled_feature_table(filled, features, 0.7).where(~F.col("is_train"))
    scored = score_logistic(table, fixed)
    counts = scored.agg(*confusion_aggregates(F.col("label"), F.col("prediction")))
    return counts.select("tp", "fp", "fn", "tn", *rate_columns())


def trace_elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weights of an elastic-net logistic model (regParam 0.3, L1 share
    0.8, standardised, 10 iterations) on all labelled zero-filled rows."""
    filled, features = zero_filled(spark, data_dir)
    table = filled.where(col(LABEL).isNotNull()).select(col(LABEL).cast("double").alias("label"),
                                                        *[col(f) for f in features])
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_logistic(table, features, "label", max_iter=10, fit_intercept=True,
                         reg_param=0.3, elastic_net=0.8, standardization=True)
    table.unpersist()
    return weights_of(model, features).table(spark)


def trace_dimensionality_reduction(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Project standardised zero-filled features on their top ``k`` principal
    components, then train the flagship model on the components and report
    hold-out metrics next to the variance the components explain.

    The covariance comes from one distributed aggregation (Spark ML ``PCA``);
    only the k x n projection matrix reaches the driver.
    """
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import vector_to_array

    filled, features = zero_filled(spark, data_dir)
    table = labelled_feature_table(filled, features, 0.7).persist(StorageLevel.MEMORY_AND_DISK)
    vec = assemble(table, features, "raw")
    train_vec = vec.where(F.col("is_train"))
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True).fit(train_vec)
    pca = PCA(k=k, inputCol="scaled", outputCol="pcs").fit(scaler.transform(train_vec))
    projected = pca.transform(scaler.transform(vec)).select(
        "is_train", "label", *[vector_to_array("pcs")[i].alias(f"pc{i + 1}") for i in range(k)])
    pcs = [f"pc{i + 1}" for i in range(k)]
    projected = projected.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_logistic(projected.where(F.col("is_train")), pcs, "label")
    w = weights_of(model, pcs)
    explained = float(sum(pca.explainedVariance.toArray()))
    metrics = split_metrics(score_logistic(projected, w),
                            [F.lit(k).alias("components"), F.lit(explained).alias("explained_variance")])
    result = _checkpointed(metrics)
    projected.unpersist()
    table.unpersist()
    return result

