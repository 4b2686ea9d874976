"""Model fitting checked against NumPy, and the classification jobs' invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.operators.models import (fit_least_squares, fit_logistic, gradient_descent_least_squares,
                                        weights_of)
from tracelens.plans import houses, points, traces


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 10, size=(500, 3))
    y = x @ np.array([2.0, -1.0, 0.5]) + rng.normal(0, 0.1, 500)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    w = weights_of(fit_least_squares(df, ["a", "b", "c"], "y"), ["a", "b", "c"])
    expected, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(w.weights, expected, rtol=1e-8, atol=1e-8)
    assert w.intercept == 0.0


def test_house_weights_match_numpy(spark, sf01):
    examples = houses.house_examples(spark, sf01).where("is_train").collect()
    x = np.array([[r["baths"], r["beds"], r["sqft"]] for r in examples])
    y = np.array([r["price"] for r in examples])
    expected, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["term"]: r["weight"] for r in houses.house_price_weights(spark, sf01).collect()}
    assert np.allclose([got["baths"], got["beds"], got["sqft"]], expected, rtol=1e-6)
    assert got["training_rows"] == len(examples)


def test_gradient_descent_matches_its_update_rule(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1, size=(200, 2))
    y = x @ np.array([1.5, -0.5])
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    history = gradient_descent_least_squares(df, ["a", "b"], "y", iterations=5, step=0.2)
    w = np.zeros(2)
    for i in range(1, 6):
        grad = ((x @ w - y)[:, None] * x).mean(axis=0)
        w = w - 0.2 / np.sqrt(i) * grad
        assert np.allclose(history[i - 1].weights, w, rtol=1e-10)


def newton_logistic(x, y, iterations=50):
    w = np.zeros(x.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-(x @ w)))
        hess = x.T @ (x * (p * (1 - p))[:, None])
        w = w - np.linalg.solve(hess, x.T @ (p - y))
    return w


def test_logistic_converges_to_the_maximum_likelihood_weights(spark, sf01):
    parsed, _ = points.parse_points(spark, sf01)
    rows = parsed.collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    table = parsed.select("label", *[F.col("features")[i].alias(f) for i, f in enumerate(points.FEATURES)])
    model = fit_logistic(table, points.FEATURES, "label", max_iter=500, tol=1e-12)
    assert np.allclose(model.coefficients.toArray(), newton_logistic(x, y), atol=1e-4)


def test_single_prediction_uses_the_fitted_weights(spark, sf01):
    weights = {r["term"]: r["weight"] for r in points.point_logistic_weights(spark, sf01).collect()}
    row = points.point_single_prediction(spark, sf01).first()
    score = sum(weights[f] * x for f, x in zip(points.FEATURES, points.GIVEN_POINT))
    assert row["score"] == pytest.approx(score) and row["prediction"] == int(score > 0)


def test_flagship_counts_are_consistent(spark, sf01):
    m = traces.trace_anomaly_classification(spark, sf01).first()
    assert m["tp"] + m["fp"] + m["fn"] + m["tn"] == m["test_rows"]
    merged = traces.merged_traces(spark, sf01)
    assert m["train_rows"] + m["test_rows"] == merged.where(F.col("response").isNotNull()).count()
    assert m["accuracy"] == round(100 * (m["tp"] + m["tn"]) / m["test_rows"] + 1e-12, 2)
    assert m["accuracy"] > 60


def test_misclassified_rows_equal_fp_plus_fn(spark, sf001):
    m = traces.trace_anomaly_classification(spark, sf001).first()
    wrong = traces.misclassified_traces(spark, sf001)
    assert wrong.count() == m["fp"] + m["fn"]
    assert wrong.where(F.col("outcome") == "false_positive").count() == m["fp"]


def test_model_round_trip_scores_alike(spark, sf001):
    row = traces.trace_model_round_trip(spark, sf001).first()
    assert row["weights_equal"] and row["same"] == row["test_rows"] > 0


def test_all_zero_rows_score_one_half(spark, sf001):
    scores = traces.trace_test_scores(spark, sf001)
    assert scores.where((F.col("probability") == 0.5) & (F.col("prediction") != 0.0)).count() == 0
