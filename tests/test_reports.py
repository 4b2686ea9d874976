"""Reports that start from files or judge a model, compared with plain Python over the same rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.operators.running import running_total
from tracelens.operators.schema import TypeClashError
from tracelens.operators.text import with_neighbours
from tracelens.plans import houses, logs, svm, trace_files, trace_models, traces
from tracelens.sources.libsvm import read_libsvm
from tracelens.sources.tables import read_table
from tracelens.sources.text import read_text_lines


def test_running_totals_go_on_over_ranges(spark):
    rows = [(g, i, (i * 7) % 5) for g in "ab" for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, n long").repartition(6)
    got = {(r.g, r.i): r.total for r in running_total(df, ["g"], "i", {"n": "total"}).collect()}
    for g in "ab":
        assert [got[g, i] for i in range(500)] == list(np.cumsum([(i * 7) % 5 for i in range(500)]))


def test_lines_of_several_files_are_numbered_in_name_order(spark, tmp_path):
    texts = {"a.txt": "1\n2\n", "b.txt": "\n".join(f"long line {i}" for i in range(3000)) + "\n", "c.txt": "", "d.txt": "last"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")  # the long file is read in pieces
    try:
        got = read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in got] == "".join(texts.values()).split("\n")
    assert [r.line_no for r in got] == list(range(1, len(got) + 1))


def test_neighbours_across_blocks(spark):
    lines = ["error 0", "", "b", "an error", "error", "c"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "position long, line string")
    got = with_neighbours(df, "error", block=2).select("position", "previous_line", "next_line").orderBy("position").collect()
    assert [tuple(r) for r in got] == [(1, None, ""), (4, "b", "error"), (5, "an error", "c")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_search_matches_plain_python(spark, data_root, scale):
    table = read_table(spark, f"{data_root}/{scale}", "log_lines").orderBy("line_no").collect()
    text = re.split("\r\n|\r|\n", "".join(r.line + "\n" for r in table))[:-1]
    around = [None, *text, None]
    expected = [(i, around[i], around[i - 1], around[i + 1]) for i in range(1, len(text) + 1) if "error" in around[i]]
    assert sorted(map(tuple, logs.log_archive_search(spark, f"{data_root}/{scale}").collect())) == expected


def test_house_price_errors(spark, sf001):
    cities = {r.line_no: r.city for r in houses.house_examples(spark, sf001).collect()}
    test = [(cities[r.line_no], r.price, r.prediction) for r in houses.house_price_regression(spark, sf001).collect()]
    got = {(r.scope, r.city): r for r in houses.house_price_evaluation(spark, sf001).collect()}
    assert set(got) == {("all", None)} | {("city", city) for city, _, _ in test}
    for (scope, city), row in got.items():
        y, p = np.array([t[1:] for t in test if scope == "all" or t[0] == city]).T
        assert row.sales == len(y)
        assert [row.rmse, row.mae, row.bias] == pytest.approx([np.sqrt(np.mean((p - y) ** 2)), np.mean(abs(p - y)), np.mean(p - y)])
        spread = np.sum((y - y.mean()) ** 2)
        assert row.r2 == (pytest.approx(1 - np.sum((p - y) ** 2) / spread) if len(set(y)) > 1 else None)


def test_feature_screening_matches_numpy(spark, tmp_path):
    lines = ["1 1:2 3:1.5", "0  1:4", "1 2:0", "# note", "", "0 3:-1", "2 1:1", "1 3:1 2:1", "0 1:1e999", "1 5:1", "x 1:1"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    df.write.parquet(str(tmp_path / "svm_lines.parquet"))
    got = {r.feature: r for r in svm.svm_feature_screening(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert {r.line_no for r in rejected.collect()} == {6, 7, 8, 10}
    assert read_libsvm(spark, str(tmp_path / "out" / "points"), 400).count() == 5
    y = np.array([1, 0, 1, 0, 1])
    columns = {1: [2, 4, 0, 0, 0], 2: [0] * 5, 3: [1.5, 0, 0, -1, 0], 5: [0, 0, 0, 0, 1]}
    assert set(got) == set(range(1, 401))
    for feature, x in columns.items():
        x, row = np.array(x, float), got[feature]
        assert row.present == np.count_nonzero(x)
        assert (row.mean_0, row.mean_1) == pytest.approx((x[y == 0].mean(), x[y == 1].mean()))
        assert row.correlation == (pytest.approx(np.corrcoef(x, y)[0, 1]) if x.any() else None)


def test_alarm_thresholds(spark, sf001):
    scores = traces.trace_test_scores(spark, sf001).collect()
    got = trace_models.trace_alarm_thresholds(spark, sf001).orderBy("threshold").collect()
    assert [r.threshold for r in got] == sorted({r.probability for r in scores})
    anomalies = sum(r.label == 0 for r in scores)
    for row in got[::50] + got[-1:]:
        alarms = [r.label for r in scores if r.probability <= row.threshold]
        assert (row.alarms, row.found, row.false_alarms) == (len(alarms), alarms.count(0.0), alarms.count(1.0))
        assert row.found_pct == pytest.approx(100 * row.found / anomalies)
    flagship = traces.trace_anomaly_classification(spark, sf001).first()
    at_half = [r for r in got if r.threshold <= 0.5][-1]
    assert (at_half.found, at_half.false_alarms) == (flagship.tn, flagship.fn)


def test_model_selection_covers_every_labelled_row_and_saves_the_best(spark, sf001, tmp_path):
    got = trace_models.trace_model_selection(spark, sf001, str(tmp_path / "best")).collect()
    labels = [r.response for r in traces.merged_traces(spark, sf001).where("response is not null").collect()]
    assert {(r.imputation, r.model) for r in got} == {(i, m) for i in ("zero", "mean") for m in ("plain", "elastic_net")}
    for r in got:
        assert (r.rows, r.tp + r.fn, r.fp + r.tn) == (len(labels), labels.count(1), labels.count(0))
        assert r.best == (r.tp + r.tn == max(o.tp + o.tn for o in got))
    assert spark.read.parquet(str(tmp_path / "best" / "fill_values")).count() == 11


def test_anomaly_report_counts_the_written_predictions(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    got = {r.file_name: r for r in trace_files.trace_file_anomaly_report(spark, data_dir, str(tmp_path / "out")).collect()}
    weights = {r.term: r.weight for r in traces.trace_logistic_weights(spark, data_dir).collect()}
    features = [t for t in weights if t != "intercept"]
    expected = {r.file_name: [0, 0, 0, 0] for r in read_table(spark, data_dir, "trace_file_lines").select("file_name").distinct().collect()}
    for r in trace_files.trace_files_ingest(spark, data_dir).collect():
        score = sum(weights[f] * (0 if r[f] is None or r[f] != r[f] else r[f]) for f in features)
        labelled, anomalous = r.response == 0, not score > 0
        for i, hit in enumerate((True, labelled, anomalous, labelled and anomalous)):
            expected[r.file_name][i] += hit
    assert {f: list(r[1:5]) for f, r in got.items()} == expected
    assert all((r.predicted_pct is None) == (r["rows"] == 0) for r in got.values())


def test_drift_is_the_largest_gap_of_cumulative_shares(spark):
    rng = np.random.default_rng(5)
    training = rng.integers(0, 30, 200)
    days = {"2024-01-01": rng.integers(5, 50, 70), "2024-01-02": training, "2024-01-03": np.array([-9]), "2024-01-04": np.array([99])}
    known = spark.createDataFrame([("c", float(v), 1) for v in training], "column_name string, value double, n long") \
        .groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    delivered = spark.createDataFrame([("c", d, float(v)) for d, values in days.items() for v in values] + [("c", "2024-01-05", None)],
                                      "column_name string, capture_day string, value double") \
        .groupBy("column_name", "capture_day", "value").agg(F.count(F.lit(1)).alias("n"))
    got = {r.capture_day: r for r in trace_files.distribution_drift(known, delivered).collect()}
    for day, values in days.items():
        gaps = [abs((training <= x).mean() - (values <= x).mean()) for x in range(-10, 100)]
        assert got[day].drift == pytest.approx(max(gaps), abs=1e-12) and got[day].n_delivered == len(values)
    assert got["2024-01-02"].drift == 0.0
    assert got["2024-01-05"].drift is None and got["2024-01-05"].n_delivered == 0


def test_delivered_values_are_counted_per_day_not_per_file(spark):
    typed = spark.createDataFrame([(f"f{i % 50}", i % 3, 0.5) for i in range(600)], "file_name string, n_free int, cpu_ms double")
    days = spark.createDataFrame([(f"f{i}", f"2024-01-0{i % 2 + 1}") for i in range(50)], "file_name string, capture_day string")
    counts = trace_files.delivered_value_counts(typed, days, ["n_free", "cpu_ms"])
    got = {(r.column_name, r.capture_day, r.value): r.n for r in counts.collect()}
    assert got == {("n_free", f"2024-01-0{d}", v): 100 for d in (1, 2) for v in (0.0, 1.0, 2.0)} | {("cpu_ms", f"2024-01-0{d}", 0.5): 300 for d in (1, 2)}
    grouped = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert grouped and not any("file_name" in line for line in grouped)


def test_csv_exports_keep_types_and_report_clashes(spark, tmp_path):
    header = ",response,n_syscall,n_malloc,n_free,stack_depth,cpu_ms,irq_count,mem_kb,n_lock,ctx_switches,retry_count,page_faults\n"
    (tmp_path / "a.csv").write_text(header + "1,1,5,,,,NaN,,0.1,,,,\n")
    (tmp_path / "b.csv").write_text(header + "7,0,3000000000,2,1,1,0.30000000000000004,1,2,1,1,1,1\n")
    (tmp_path / "c.csv").write_text(header + "7,0,many,2,1,1,0.3,1,2,1,1,1,1\n")
    a, b, c = (str(tmp_path / f"{n}.csv") for n in "abc")
    rows = {r.source: r for r in traces.merge_csv_exports(spark, [("a", a), ("b", b)]).collect()}
    assert rows["a"].n_malloc is None and rows["a"].cpu_ms != rows["a"].cpu_ms
    assert rows["b"]._c0 == 7 and rows["b"].n_syscall == 3_000_000_000 and rows["b"].cpu_ms == 0.30000000000000004
    with pytest.raises(TypeClashError, match="n_syscall"):
        traces.merge_csv_exports(spark, [("b", b), ("c", c)])
