"""The raw trace-file ingest checked against a plain-Python reading of its rules."""

from __future__ import annotations

import math
import re

import pytest

from tracelens.operators import ingest
from tracelens.plans import trace_files
from tracelens.sources.tables import read_table

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)$", re.IGNORECASE)
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def brute_force(rows):
    """(typed rows by key, quarantine by key) from the raw rows, one file at a time."""
    earliest = {}
    for r in rows:
        key = (r["file_name"], r["line_no"])
        rank = (r["landed_at"], r["line"])
        if key not in earliest or rank < earliest[key][0]:
            earliest[key] = (rank, r)
    by_file = {}
    for (f, _), (_, r) in earliest.items():
        by_file.setdefault(f, []).append(r)
    typed, bad = {}, {}
    for f, lines in by_file.items():
        first = min(lines, key=lambda r: (r["line_no"], r["landed_at"], r["line"]))
        head = [x.strip(" ") for x in re.sub("\r$", "", first["line"]).split(",")]
        names = [n.lower().replace(".", "_") for n in head[1:]]
        for r in lines:
            fields = [x.strip(" ") for x in re.sub("\r$", "", r["line"]).split(",")]
            if fields == head:
                continue
            if len(fields) != len(head):
                bad[(f, r["line_no"])] = ("field_count", r["line"])
                continue
            ok = bool(INTEGER.match(fields[0]))
            for name, v in zip(names, fields[1:]):
                if v in ("", "NA"):
                    continue
                if name in ingest.DECIMAL_COLUMNS:
                    ok = ok and bool(DECIMAL.match(v) or SPECIAL.match(v))
                else:
                    ok = ok and bool(INTEGER.match(v))
            if not ok:
                bad[(f, r["line_no"])] = ("not_numeric", r["line"])
                continue
            values = dict(zip(names, fields[1:]))
            key = (f, int(fields[0]))
            record = {"landed_at": r["landed_at"], "line_no": r["line_no"]}
            for c in (ingest.LABEL, *ingest.COUNTERS):
                v = values.get(c)
                if v in (None, "", "NA"):
                    record[c] = None
                elif c in ingest.DECIMAL_COLUMNS:
                    record[c] = float(v)
                else:
                    record[c] = int(v)
            if key not in typed or (record["landed_at"], record["line_no"]) < \
                    (typed[key]["landed_at"], typed[key]["line_no"]):
                typed[key] = record
    return typed, bad


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_matches_brute_force(spark, data_root, scale, tmp_path):
    data_dir = f"{data_root}/{scale}"
    raw = [r.asDict() for r in read_table(spark, data_dir, "trace_file_lines").collect()]
    typed_expected, bad_expected = brute_force(raw)
    folder = str(tmp_path / "ingest")
    typed = trace_files.trace_files_ingest(spark, data_dir, folder=folder).collect()
    got = {(r["file_name"], r["row_no"]): r.asDict() for r in typed}
    assert len(typed) == len(got) == len(typed_expected)
    for key, exp in typed_expected.items():
        row = got[key]
        assert row["landed_at"] == exp["landed_at"]
        for c in (ingest.LABEL, *ingest.COUNTERS):
            assert same(row[c], exp[c]), (key, c)
    quarantined = spark.read.parquet(f"{folder}/quarantine").collect()
    assert {(r["file_name"], r["line_no"]): (r["reason"], r["line"]) for r in quarantined} == bad_expected
    assert len(quarantined) == len(bad_expected)


def test_ingest_refuses_existing_folder(spark, sf001, tmp_path):
    folder = str(tmp_path / "ingest")
    trace_files.trace_files_ingest(spark, sf001, folder=folder)
    with pytest.raises(Exception):
        trace_files.trace_files_ingest(spark, sf001, folder=folder)


def test_typed_profiles_by_kind_add_up(spark, sf001):
    typed, _ = ingest.ingest(read_table(spark, sf001, "trace_file_lines"))
    total = typed.count()
    prof = trace_files.trace_files_null_profile(spark, sf001).collect()
    per_column = {}
    for r in prof:
        per_column.setdefault(r["column_name"], 0)
        per_column[r["column_name"]] += r["rows"]
        assert r["nulls"] + r["sentinels"] <= r["rows"]
    assert set(per_column.values()) == {total}
    rates = trace_files.trace_files_conflict_rate(spark, sf001).collect()
    assert sum(r["rows"] for r in rates) == total
    assert all(r["changed"] <= r["in_conflict"] for r in rates)


def test_parsed_lines_keep_the_text_of_bad_lines_only(spark):
    text = [",n_free,cpu_ms,response", "1, 5 ,,1", "2,NA,nan,0", "3,many,1.5,1", "4,1"]
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(text)], "file_name string, line_no long, line string").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-03-10 01:30:00' AS captured_at", "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS landed_at")
    parsed = ingest.parsed_lines(lines)
    assert {f.dataType.typeName() for f in parsed.schema}.isdisjoint({"array", "map", "struct"})
    got = {r.line_no: r for r in parsed.collect()}
    assert [got[i].line for i in range(5)] == [None, None, None, *text[3:]]
    assert [got[i].reason for i in range(5)] == [None, None, None, "not_numeric", "field_count"]
    assert (got[1].row_no, got[1].n_free, got[1].cpu_ms, got[1].response, got[1].queue_len) == (1, 5, None, 1, None)
    assert got[2].n_free is None and got[2].cpu_ms != got[2].cpu_ms
