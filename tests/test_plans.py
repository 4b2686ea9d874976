"""Physical plans: jobs stay in the JVM, and one-pass reports read each input once."""

from __future__ import annotations

import pytest

from tracelens.plans import bags, houses, logs, points, svm, trace_files, traces

LAZY_JOBS = [
    traces.trace_merge_by_name, traces.trace_column_means, traces.trace_impute_zero, traces.trace_impute_mean,
    traces.trace_null_profile, traces.trace_feature_summary, traces.trace_counter_totals,
    traces.trace_duplicate_groups, traces.trace_duplicate_label_lists, traces.trace_duplicate_label_patterns,
    traces.trace_label_conflict_resolution, traces.trace_conflict_rate_by_source,
    traces.trace_dedup_training_set, traces.trace_train_test_split, traces.trace_feature_keyed_split,
    traces.trace_test_scores, traces.trace_score_fixed_weights, traces.trace_approx_distinct_feature_sets,
    trace_files.trace_file_delivery_audit, trace_files.trace_layout_catalog, trace_files.trace_schema_drift,
    logs.log_tokens, logs.log_word_counts, logs.log_text_exploration, bags.bag_subtract, bags.bag_set_exploration,
    houses.house_sales_parse, points.point_parse, svm.svm_parse,
]
PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [traces.trace_column_means, traces.trace_null_profile, traces.trace_feature_summary,
                                 traces.trace_counter_totals])
def test_profiles_read_each_export_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3


def test_metrics_are_one_aggregation(spark, sf001):
    plan = traces.trace_score_fixed_weights(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(traces.trace_counter_squares(spark, sf001))
    assert "ReadSchema: struct<_c0:bigint,n_syscall:int>" in plan or "struct<_c0:bigint,n_syscall:int>" in plan
    assert "cpu_ms" not in plan
