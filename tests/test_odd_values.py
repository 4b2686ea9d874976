"""Values that look right to a careless check: too large, out of order, or alike but for case."""

from __future__ import annotations

from datetime import datetime

from tracelens.operators import ingest, records, schema
from tracelens.plans import traces
from tracelens.sources.tables import read_table


def test_names_that_differ_in_case_stay_apart(spark):
    merged = schema.merge_by_name([spark.createDataFrame([(1, 2)], "_c0 int, Mem int"), spark.createDataFrame([(3, 4)], "mem bigint, _c0 bigint")])
    assert merged.columns == ["_c0", "Mem", "mem"]
    assert sorted(map(tuple, merged.collect()), key=repr) == [(1, 2, None), (4, None, 3)]


def test_numbers_end_where_their_text_ends(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\n",), ("1.5\r",)], "t string")
    assert [r[0] for r in rows.select(records.is_decimal(rows.t)).collect()] == [True, False, False]


def test_every_libsvm_line_is_parsed_or_rejected(spark):
    lines = ["1 1:2 3:4", "1 3:4 1:2", "0 0:1", "0 13:1", "1 1:1 1:2", "0"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    _, labels, rejected = records.libsvm_pairs(table, 12)
    assert {r.line_no for r in labels.collect()} == {0, 5}
    assert {r.line_no for r in rejected.collect()} == {1, 2, 3, 4}
    assert {r.line_no for r in records.libsvm_vectors(table, 12).collect()} == {0, 5}


def test_integers_too_large_for_their_column_are_quarantined(spark):
    at = datetime(2026, 3, 1)
    texts = ['"",n_syscall,net_tx_bytes,response', "1,5,99999999999,1", "2,99999999999,5,1", "99999999999999999999,5,5,1"]
    lines = spark.createDataFrame([("bug_1.csv", i, at, at, t) for i, t in enumerate(texts)],
                                  "file_name string, line_no bigint, captured_at timestamp, landed_at timestamp, line string")
    typed, bad = ingest.ingest(lines)
    assert [(r.row_no, r.net_tx_bytes) for r in typed.collect()] == [(1, 99999999999)]
    assert {(r.line_no, r.reason) for r in bad.collect()} == {(2, "not_numeric"), (3, "not_numeric")}


def test_empty_exports_keep_their_rows(spark, sf001, tmp_path):
    for _, table in traces.TRACE_EXPORTS:
        df = read_table(spark, sf001, table)
        (df.limit(0) if table == "trace_normal2" else df).write.parquet(str(tmp_path / f"{table}.parquet"))
    for job in (traces.trace_null_profile, traces.trace_conflict_rate_by_source, traces.trace_approx_distinct_feature_sets):
        got = [r for r in job(spark, str(tmp_path)).collect() if r.source == "normal2"]
        assert got and all(r["rows"] == 0 for r in got)
    by_source = {r.source: r for r in traces.trace_metrics_by_source(spark, str(tmp_path)).collect()}
    assert by_source["normal2"].test_rows == 0 and by_source["normal2"].accuracy is None
    flagship = traces.trace_anomaly_classification(spark, str(tmp_path)).first()
    for count in ("test_rows", "tp", "fp", "fn", "tn"):
        assert sum(r[count] for r in by_source.values()) == flagship[count]
