"""Results of the model jobs against NumPy solutions of the same problems.

The splits, label rules and fills are worked out again from the tables, so row
counts must agree exactly. The jobs stop after ten iterations, the NumPy models
when they have converged, so predictions may differ for few rows.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from tracelens.plans import houses, points, svm, trace_files, traces

EXPORTS = {"normal1": "trace_normal1", "normal2": "trace_normal2", "bug1": "trace_bug1"}
REAL = ["cpu_ms", "mem_kb"]


def draws(*keys) -> np.ndarray:
    return np.array([int(md5(":".join(["1234", *map(str, key)]).encode()).hexdigest()[:8], 16) / 2**32 for key in zip(*keys)])


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-(x @ w)))
        w = w - np.linalg.lstsq(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (p - y), rcond=None)[0]
    return w


def elastic_net(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, l1_share: float = 0.8) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient steps, penalised per standard deviation."""
    mean, spread = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(spread > 0, (x - mean) / np.where(spread > 0, spread, 1), 0)
    step = 1 / (0.25 * (np.linalg.eigvalsh(z.T @ z / len(z))[-1] + 1) + penalty)
    w, b = np.zeros(x.shape[1]), 0.0
    ahead, ahead_b, t = w, b, 1.0
    for _ in range(600):
        error = 1 / (1 + np.exp(-(z @ ahead + ahead_b))) - y
        moved = ahead - step * (z.T @ error / len(z) + penalty * (1 - l1_share) * ahead)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty * l1_share, 0)
        new_b, new_t = ahead_b - step * error.mean(), (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_b = new + (t - 1) / new_t * (new - w), new_b + (t - 1) / new_t * (new_b - b)
        w, b, t = new, new_b, new_t
    weights = np.divide(w, spread, out=np.zeros_like(w), where=spread > 0)
    return weights, b - weights @ mean


def assert_metrics(found, y: np.ndarray, predicted: np.ndarray, train: np.ndarray, tolerance: float = 0.02) -> None:
    """Exact numbers of rows and positives; predictions equal but for a share of the test rows."""
    test = ~train
    assert (found["train_rows"], found["test_rows"]) == (train.sum(), test.sum())
    assert found["tp"] + found["fn"] == (y[test] == 1).sum() and found["fp"] + found["tn"] == (y[test] == 0).sum()
    assert abs(found["tp"] - (predicted & (y == 1) & test).sum()) <= tolerance * test.sum()
    assert abs(found["tn"] - (~predicted & (y == 0) & test).sum()) <= tolerance * test.sum()


@pytest.fixture(scope="module")
def merged(sf01) -> pd.DataFrame:
    return pd.concat([pd.read_parquet(f"{sf01}/{table}.parquet").assign(source=source) for source, table in EXPORTS.items()], ignore_index=True)


def features_of(table: pd.DataFrame) -> list[str]:
    return [c for c in table.columns if c not in ("source", "_c0", "response")]


def labelled(table: pd.DataFrame, filled: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and draws of the rows that have a label."""
    known = table["response"].notna().to_numpy()
    return (filled.to_numpy(float)[known], table["response"].to_numpy(float)[known], draws(table["source"][known], table["_c0"][known]))


@pytest.mark.parametrize("variant", ["zero", "mean", "intercept", "resolved"])
def test_trace_classification(spark, sf01, merged, variant):
    table, features = merged.copy(), features_of(merged)
    filled = table[features].fillna(0)
    if variant == "mean":
        means = table[features].mean()
        filled = table[features].fillna(means.where(means.index.isin(REAL), np.trunc(means)))
    if variant == "resolved":
        groups = table["response"].groupby([filled[f] for f in features])
        changed = (table["response"] == 0) & (groups.transform("max") == 1)
        table.loc[changed, "response"] = 1
    x, y, u = labelled(table, filled)
    if variant == "intercept":
        x = np.column_stack([x, np.ones(len(x))])
    train = u < (0.9 if variant == "mean" else 0.7)
    job = {"zero": traces.trace_anomaly_classification, "mean": traces.trace_anomaly_classification_mean,
           "intercept": traces.trace_classification_with_intercept, "resolved": traces.trace_classification_resolved_labels}[variant]
    found = job(spark, sf01).first()
    assert_metrics(found, y, x @ newton(x[train], y[train]) > 0, train)
    if variant == "resolved":
        assert found["changed"] == changed.sum() > 0


def test_trace_elastic_net_weights(spark, sf01, merged):
    features = features_of(merged)
    x, y, _ = labelled(merged, merged[features].fillna(0))
    weights, intercept = elastic_net(x, y)
    found = {r["term"]: r["weight"] for r in traces.trace_elastic_net_fit(spark, sf01).collect()}
    assert found.pop("intercept") == pytest.approx(intercept, abs=0.02)
    assert [found[f] for f in features] == pytest.approx(list(weights), abs=1e-3)


def test_traces_on_principal_components(spark, sf01, merged):
    x, y, u = labelled(merged, merged[features_of(merged)].fillna(0))
    train = u < 0.7
    z = (x - x[train].mean(axis=0)) / x[train].std(axis=0, ddof=1)
    values, vectors = np.linalg.eigh(np.cov(z[train].T))
    parts = z @ vectors[:, -4:]
    found = traces.trace_dimensionality_reduction(spark, sf01).first()
    assert found["explained_variance"] == pytest.approx(values[-4:].sum() / values.sum(), rel=1e-6)
    assert_metrics(found, y, parts @ newton(parts[train], y[train]) > 0, train)


def test_delivered_traces_classification(spark, sf01):
    typed = trace_files.trace_files_ingest(spark, sf01).toPandas()
    typed = typed[typed["response"].notna()]
    x = typed[list(trace_files.ingest.COUNTERS)].astype(float).fillna(0).to_numpy()
    y, train = typed["response"].to_numpy(float), draws(typed["file_name"], typed["row_no"]) < 0.7
    found = trace_files.trace_files_classification(spark, sf01).first()
    scale = x.std(axis=0)
    x = x / np.where(scale > 0, scale, 1)
    assert_metrics(found, y, x @ newton(x[train], y[train]) > 0, train)


def sparse_points(sf01: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lines = [(n, line.split()) for n, line in pd.read_parquet(f"{sf01}/svm_lines.parquet")[["line_no", "line"]].itertuples(index=False)
             if line.strip() and not line.startswith("#")]
    x = np.zeros((len(lines), svm.N_FEATURES))
    for i, (_, (_, *pairs)) in enumerate(lines):
        for index, value in (pair.split(":") for pair in pairs):
            x[i, int(index) - 1] = float(value)
    return x, np.array([float(tokens[0]) for _, tokens in lines]), draws([n for n, _ in lines])


def test_sparse_points(spark, sf01):
    x, y, u = sparse_points(sf01)
    weights, intercept = elastic_net(x, y)
    found = [r["weight"] for r in svm.svm_elastic_net_classification(spark, sf01).collect()]
    assert found[-1] == pytest.approx(intercept, abs=0.02) and found[:-1] == pytest.approx(list(weights), abs=1e-3)
    train = u < 0.8
    weights, intercept = elastic_net(x[train], y[train])
    assert_metrics(svm.svm_test_metrics(spark, sf01).first(), y, x @ weights + intercept > 0, train)


def test_dense_points_training_error(spark, sf01):
    parsed, rejected = points.parse_points(spark, sf01)
    rows = parsed.collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    found = points.point_classification(spark, sf01).first()
    errors = int(((x @ newton(x, y) > 0) != (y == 1)).sum())
    assert (found["rows"], found["rejected"]) == (len(rows), rejected.count())
    assert abs(found["errors"] - errors) <= 2 and found["training_error"] == found["errors"] / len(rows)


def test_house_price_steps(spark, sf01):
    rows = houses.house_examples(spark, sf01).where("is_train").collect()
    x, y = np.array([[float(r[f]) for f in houses.FEATURES] for r in rows]), np.array([float(r["price"]) for r in rows])
    w = np.zeros(3)
    found = houses.house_price_iterative_fit(spark, sf01).orderBy("iteration").collect()
    assert len(found) == 10
    for row in found:
        w = w - 0.2 / np.sqrt(row["iteration"]) * ((x @ w - y) @ x) / len(x)
        assert [row[f"w_{f}"] for f in houses.FEATURES] == pytest.approx(list(w), rel=1e-6)
