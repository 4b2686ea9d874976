"""Deeper trace reports against plain-Python readings of their rules."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from tracelens.functions.numeric import shortest_decimal_text
from tracelens.operators import ingest
from tracelens.operators.joint_normal import fill_jointly
from tracelens.operators.label_history import LabelHistory
from tracelens.plans import trace_files
from tracelens.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.exists(f"{folder}/trace_bug1.parquet"):
        pytest.skip(f"no {request.param} tables")
    return folder


def expected_rows(z, mean, covariance):
    """Rows with gaps filled by their expectation, and the summed covariance of the gaps."""
    filled, left = z.copy(), np.zeros_like(covariance)
    for i, row in enumerate(z):
        known, gaps = ~np.isnan(row), np.isnan(row)
        slopes = covariance[np.ix_(gaps, known)] @ np.linalg.inv(covariance[np.ix_(known, known)])
        filled[i, gaps] = mean[gaps] + slopes @ (row[known] - mean[known])
        left[np.ix_(gaps, gaps)] += covariance[np.ix_(gaps, gaps)] - slopes @ covariance[np.ix_(known, gaps)]
    return filled, left


def test_columns_without_values_or_rows_are_filled(spark):
    table = spark.createDataFrame([(1.0, None, 5), (None, None, 5), (3.0, None, 5)], "a double, b double, c int")
    assert [tuple(r) for r in fill_jointly(table, ["a", "b", "c"]).orderBy("a").collect()] == [(1.0, 0.0, 5.0), (2.0, 0.0, 5.0), (3.0, 0.0, 5.0)]
    assert fill_jointly(table.limit(0), ["a", "b"]).count() == 0


def delivered(spark, data_dir) -> dict[str, list[str]]:
    """Per file its lines in order, each as first landed."""
    firsts = {}
    for r in read_table(spark, data_dir, "trace_file_lines").collect():
        key, version = (r.file_name, r.line_no), (r.landed_at, r.line.encode(), r.line)
        firsts[key] = min(firsts.get(key, version), version)
    files = defaultdict(list)
    for (name, _), version in sorted(firsts.items()):
        files[name].append([f.strip(" ") for f in re.sub("\r$", "", version[2]).split(",")])
    return files


def executions(spark, data_dir):
    rows = trace_files.trace_files_ingest(spark, data_dir).collect()
    return [(r, tuple(0.0 if r[c] is None or math.isnan(r[c]) else float(r[c]) for c in ingest.COUNTERS)) for r in rows]


def test_a_day_taken_in_twice_changes_nothing(spark, tmp_path):
    history = LabelHistory(str(tmp_path / "history"))
    first = spark.createDataFrame([("a", 1, 0, 5), ("a", 2, None, 5), ("a", 3, 0, 6)], "file_name string, row_no long, response int, x int")
    second = spark.createDataFrame([("b", 1, 1, 5), ("b", 2, 0, 5)], "file_name string, row_no long, response int, x int")
    for day, rows in ((1, first), (2, second), (2, second), (1, first)):
        history.take_in(date(2026, 3, day), rows, ["x"])
    assert {(r.file_name, r.row_no, r.changed_on.day) for r in history.changes(spark).collect()} == {("a", 1, 2), ("b", 2, 2)}
    assert Counter((r.file_name, r.response) for r in history.current(spark).collect()) == {("a", 1): 1, ("a", None): 1, ("a", 0): 1, ("b", 1): 2}


def test_doubles_are_written_in_their_fewest_digits(spark):
    values = [0.25, 256.0, 0.0012345678901234567, 1.5e-20, -1.25e-5, 1e22, 12345678.9, 123456789012.5, 0.0, 1e7, -1e300]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(shortest_decimal_text(F.col("v"))).collect()]
    for value, text in zip(values, texts):
        assert float(text) == value and "E" not in text and "." in text
        assert text.strip("-").replace(".", "").strip("0") == repr(value).strip("-").split("e")[0].replace(".", "").strip("0")


def test_label_history_stores_features_as_short_digests(spark, tmp_path):
    history = LabelHistory(str(tmp_path / "history"))
    rows = spark.createDataFrame([("a", 1, 1, 5), ("a", 2, 0, 5), ("a", 3, 1, 6)], "file_name string, row_no long, response int, x int")
    history.take_in(date(2026, 3, 1), rows, ["x"])
    stored = spark.read.parquet(f"{history.folder}/normal")
    assert {len(r.features) for r in stored.collect()} == {16} and stored.count() == 2
