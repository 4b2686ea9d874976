"""Parsed and rejected lines account for every input line."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.operators import text
from tracelens.plans import houses, points, svm
from tracelens.sources.tables import read_table


def test_house_lines_are_parsed_or_rejected(spark, sf01):
    lines = read_table(spark, sf01, "house_sale_lines")
    data = text.drop_lines_equal_to_first(lines).count()
    examples = houses.house_examples(spark, sf01).count()
    rejected = houses.house_sales_rejected(spark, sf01)
    assert examples + rejected.count() == data
    assert {r["reason"] for r in rejected.collect()} <= {"field_count", "not_numeric"}
    assert houses.house_sales_parse(spark, sf01).count() == data - rejected.where("reason = 'field_count'").count()


def test_point_lines_are_parsed_or_rejected(spark, sf01):
    total = read_table(spark, sf01, "point_lines").count()
    assert points.point_parse(spark, sf01).count() + points.point_rejected(spark, sf01).count() == total


def test_svm_lines_are_parsed_skipped_or_rejected(spark, sf01):
    lines = read_table(spark, sf01, "svm_lines")
    skipped = lines.where((F.trim("line") == "") | F.col("line").startswith("#")).count()
    parsed = svm.svm_parse(spark, sf01).select("line_no").distinct().count()
    label_only = lines.where(~F.trim("line").contains(" ") & (F.trim("line") != "")
                             & ~F.col("line").startswith("#")).count()
    assert parsed + label_only + svm.svm_rejected(spark, sf01).count() + skipped == lines.count()
