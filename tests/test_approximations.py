"""Approximate jobs stay within their stated error bounds of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.operators import text
from tracelens.plans import bags, logs, traces
from tracelens.sources.tables import read_table


def test_distinct_words_within_five_percent(spark, sf01):
    row = logs.log_approx_distinct_words(spark, sf01).first()
    words = text.words(read_table(spark, sf01, "log_lines"))
    exact = words.distinct().count()
    assert row["tokens"] == words.count()
    assert abs(row["distinct_words"] - exact) <= 0.05 * exact


def test_distinct_feature_sets_within_five_percent(spark, sf01):
    filled, features = traces.zero_filled(spark, sf01)
    exact = {r["source"]: r["n"] for r in filled.groupBy("source").agg(
        F.count_distinct(*features).alias("n")).collect()}
    exact["all"] = filled.select(*features).distinct().count()
    for r in traces.trace_approx_distinct_feature_sets(spark, sf01).collect():
        assert abs(r["distinct_sets"] - exact[r["source"]]) <= 0.05 * exact[r["source"]]


def test_quantiles_have_ranks_within_one_percent(spark, sf01):
    merged = traces.merged_traces(spark, sf01)
    rows = traces.trace_approx_counter_quantiles(spark, sf01).where(
        (F.col("column_name") == "cpu_ms") & (F.col("response") == 1)).first()
    values = sorted(v for (v,) in merged.where("response = 1 AND cpu_ms IS NOT NULL AND NOT isnan(cpu_ms)")
                    .select("cpu_ms").collect())
    n = len(values)
    assert rows["n"] == n
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
        low = sum(v < rows[name] for v in values)
        high = sum(v <= rows[name] for v in values)
        target = q * n
        assert low - 0.01 * n <= target <= high + 0.01 * n


def test_heavy_words_bounds(spark, sf01):
    table = read_table(spark, sf01, "word_bags").where(F.col("word").isNotNull())
    exact = {(r["side"], r["word"]): r["count"] for r in table.groupBy("side", "word").count().collect()}
    totals = {r["side"]: r["count"] for r in table.groupBy("side").count().collect()}
    got = {(r["side"], r["word"]): r["approx_count"] for r in bags.bag_approx_heavy_words(spark, sf01).collect()}
    for key, n in exact.items():
        if n >= 0.01 * totals[key[0]]:
            assert key in got
    for key, approx in got.items():
        assert exact[key] >= 0.005 * totals[key[0]]
        assert exact[key] <= approx <= exact[key] + 0.001 * totals[key[0]]
