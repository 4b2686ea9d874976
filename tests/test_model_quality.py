"""Calibration, metric intervals and weekly retraining against plain-Python readings of their rules."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.conftest import row_multiset
from tracelens.operators import ingest
from tracelens.operators.calibration import calibrated, fit_calibration
from tracelens.operators.models import LinearWeights, fit_logistic
from tracelens.operators.range_patterns import anomaly_patterns, value_ranges
from tracelens.operators.redraw import redrawn_sums
from tracelens.plans import model_quality, trace_files, traces

FILES = "tp long, fp long, fn long, tn long"


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.exists(f"{folder}/trace_bug1.parquet"):
        pytest.skip(f"no {request.param} tables")
    return folder


def rising_fit(scores: list[float], labels: list[float]) -> tuple[list[float], list[float]]:
    """Distinct scores and the least-squares rising values at them, as the largest
    mean that starts no later of the smallest means that end no earlier."""
    sums = defaultdict(lambda: [0.0, 0])
    for score, label in zip(scores, labels):
        sums[score][0] += label
        sums[score][1] += 1
    places = sorted(sums)
    total = np.cumsum([0.0] + [sums[p][0] for p in places])
    count = np.cumsum([0] + [sums[p][1] for p in places])
    best = np.full(len(places), -math.inf)
    for start in range(len(places)):
        means = (total[start + 1:] - total[start]) / (count[start + 1:] - count[start])
        best[start:] = np.maximum(best[start:], np.minimum.accumulate(means[::-1])[::-1])
    return places, best.tolist()


def test_calibrated_probabilities_equal_a_direct_fit(spark, data_dir, tmp_path):
    rows = model_quality.trace_calibrated_scores(spark, data_dir, str(tmp_path)).collect()
    tested = {(r.source, r["_c0"]): r.probability for r in traces.trace_test_scores(spark, data_dir).collect()}
    draws = {(r.source, r["_c0"]): r.u for r in traces.trace_train_test_split(spark, data_dir).collect()}
    assert {(r.source, r["_c0"]) for r in rows} == set(tested) and len(rows) > 0
    assert all((r.part == "calibrate") == (draws[r.source, r["_c0"]] < 0.85) for r in rows)
    fitted = [r for r in rows if r.part == "calibrate"]
    places, values = rising_fit([r.probability for r in fitted], [r.label for r in fitted])
    want = 1 - np.interp([r.probability for r in rows], places, values)
    assert np.allclose([r.anomaly_probability for r in rows], want, atol=1e-9)
    error = spark.read.parquet(f"{tmp_path}/check_error").first()
    checked = [r for r in rows if r.part == "check"]
    assert error.rows == len(checked)
    assert error.after == pytest.approx(np.mean([(1 - r.anomaly_probability - r.label) ** 2 for r in checked]))


def test_scores_without_a_calibration_stay_open(spark):
    scores = spark.createDataFrame([(0.5, 1.0)], "probability double, label double")
    assert fit_calibration(scores.limit(0)) is None
    assert calibrated(scores, None).first().calibrated is None
    assert calibrated(scores, fit_calibration(scores)).first().calibrated == 1.0


def test_metric_intervals_hold_among_all_redraws(spark):
    files = [(9, 1, 0, 5), (2, 6, 1, 1), (0, 0, 7, 3), (4, 0, 0, 0), (4, 0, 0, 0)]
    got = {r.metric: r for r in model_quality.metric_intervals(spark.createDataFrame(files, FILES)).collect()}
    shares = {"accuracy": lambda tp, fp, fn, tn: (tp + tn, tp + fp + fn + tn), "precision": lambda tp, fp, fn, tn: (tp, tp + fp),
              "recall": lambda tp, fp, fn, tn: (tp, tp + fn)}
    redraws = [tuple(map(sum, zip(*picked))) for picked in product(files, repeat=len(files))]
    for metric, share in shares.items():
        values = [100.0 * part / whole for part, whole in (share(*sums) for sums in redraws) if whole]
        row = got[metric]
        part, whole = share(*map(sum, zip(*files)))
        assert row.value == 100.0 * part / whole
        assert np.mean([v < row.lower for v in values]) <= 0.05 and np.mean([v <= row.lower for v in values]) >= 0.01
        assert np.mean([v > row.upper for v in values]) <= 0.05 and np.mean([v >= row.upper for v in values]) >= 0.01


def test_undefined_metrics_have_no_interval(spark):
    no_positives = spark.createDataFrame([(0, 0, 0, 5)], FILES)
    for files, defined in ((no_positives, {"accuracy"}), (no_positives.limit(0), set())):
        rows = model_quality.metric_intervals(files).collect()
        assert {r.metric for r in rows} == {"accuracy", "precision", "recall"}
        assert {r.metric for r in rows if r.value is not None} == {r.metric for r in rows if r.lower is not None} == defined


def test_redraws_take_as_many_groups_as_there_are_in_any_partitioning(spark):
    groups = spark.range(500).selectExpr("id % 40 AS kind", "1L AS one")
    sums = redrawn_sums(groups, ["kind", "one"], redraws=300).collect()
    assert len(sums) == 300 and {r.one for r in sums} == {500}
    values = np.arange(500) % 40
    assert np.mean([r.kind for r in sums]) == pytest.approx(values.sum(), abs=5 * values.std() * math.sqrt(500 / 300))
    assert np.std([r.kind for r in sums]) == pytest.approx(values.std() * math.sqrt(500), rel=0.2)
    assert row_multiset(redrawn_sums(groups.repartition(7), ["kind", "one"], redraws=300).collect()) == row_multiset(sums)


def test_intervals_of_a_model_cover_its_metrics_on_all_files(spark, sf001, tmp_path):
    weights = LinearWeights(("stack_depth", "n_malloc"), (-0.1, 0.05))
    rows = {r.metric: r for r in model_quality.trace_metric_intervals(spark, sf001, weights, str(tmp_path)).collect()}
    counts = Counter()
    for r in trace_files.trace_files_ingest(spark, sf001).where("response IN (0, 1)").collect():
        counts[r.response, -0.1 * (r.stack_depth or 0) + 0.05 * (r.n_malloc or 0) > 0] += 1
    assert rows["accuracy"].value == pytest.approx(100 * (counts[1, True] + counts[0, False]) / counts.total())
    assert all(r.lower < r.value < r.upper for r in rows.values())


def test_weekly_models_are_fitted_on_earlier_weeks_alone(spark, data_dir, tmp_path):
    got = {r.week: r for r in model_quality.trace_weekly_retraining(spark, data_dir, str(tmp_path)).collect()}
    weeks = defaultdict(list)
    for r in trace_files.trace_files_ingest(spark, data_dir).where("response IN (0, 1)").collect():
        landed = r.landed_at.date()
        values = [0.0 if r[c] is None or math.isnan(r[c]) else float(r[c]) for c in ingest.COUNTERS]
        weeks[landed - timedelta(days=landed.weekday())].append((float(r.response), *values))
    assert set(got) == set(weeks)
    earlier = []
    for week in sorted(weeks):
        row, tested = got[week], weeks[week]
        assert (row.train_rows, row.test_rows) == (len(earlier), len(tested))
        if len({r[0] for r in earlier}) < 2:
            assert [row.tp, row.fp, row.fn, row.tn, row.accuracy, row.precision, row.recall] == [None] * 7
        else:
            model = LogisticRegressionModel.load(f"{tmp_path}/models/week={week}")
            again = fit_logistic(spark.createDataFrame(earlier, ["label", *ingest.COUNTERS]), ingest.COUNTERS)
            assert np.allclose(model.coefficients.toArray(), again.coefficients.toArray(), rtol=1e-3, atol=1e-6)
            counts = Counter((r[0], float(np.dot(model.coefficients.toArray(), r[1:])) > 0) for r in tested)
            assert (row.tp, row.fp, row.fn, row.tn) == (counts[1, True], counts[0, True], counts[1, False], counts[0, False])
            assert row.accuracy == pytest.approx(100 * (row.tp + row.tn) / len(tested), abs=0.0051)
        earlier += tested


def test_ranges_of_common_missing_and_absent_values(spark):
    rows = spark.createDataFrame([(0, 1.0, None), (0, 1.0, None), (1, 1.0, None), (1, 5.0, None), (0, math.nan, None)],
                                 "response int, a double, b int")
    ranges = value_ranges(rows, ["a", "b"])
    assert [tuple(r) for r in ranges.orderBy("range").collect()] == [("a", 3, 1.0, 1.0, 3), ("a", 4, 5.0, 5.0, 1)]
    assert [tuple(r) for r in anomaly_patterns(rows, "response", ranges).collect()] == [("a=3", 2, 1, pytest.approx(200 / 3))]
    assert anomaly_patterns(rows, "response", ranges.limit(0)).count() == 0
