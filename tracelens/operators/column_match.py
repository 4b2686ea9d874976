"""Columns that probably hold the same quantity under different names.

Two columns are compared by the largest gap between the cumulative shares of
their values (the two-sample Kolmogorov-Smirnov distance). Values are counted
first, so a frequent value costs one row, and running totals are formed by
ranges of values. Names are few; values are not, and stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions.numeric import DECIMAL_PATTERN
from tracelens.operators import ingest
from tracelens.operators.running import running_total
from tracelens.session import materialize


def numeric_value_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From delivered lines, the distinct ``columns`` named by headers (arrays),
    and how often each name has each value: (name, value, n).

    Names count exactly as headers spell them. Only lines with as many fields
    as their file's header count, and only finite decimal numbers in them. If a
    header repeats a name, the fields under all its places count."""
    firsts = ingest.earliest_deliveries(lines)
    headers = ingest.file_headers(lines).select("file_name", F.explode("_blocks").alias("_block"), ingest.clean_fields(F.col("header")).alias("_header"))
    fields = firsts.join(headers, ["file_name", "_block"]).select(
        "_header", ingest.clean_fields(F.col("line")).alias("_fields"), "file_name", "line_no")
    data = fields.where(F.size("_fields") == F.size("_header"))
    cells = data.select(F.explode(F.slice(F.arrays_zip(F.col("_header").alias("name"), F.col("_fields").alias("text")), 2, 1 << 30)).alias("cell"))
    value = F.when(F.col("cell.text").rlike(DECIMAL_PATTERN), F.col("cell.text").try_cast("double"))
    counts = cells.select(F.col("cell.name").alias("name"), (value + F.lit(0.0)).alias("value")) \
        .where(F.abs("value") < F.lit(float("inf"))).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    return headers.select(F.slice("_header", 2, 1 << 30).alias("columns")).distinct(), counts


def pair_distances(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """For rows (first_name, second_name) adds first_values, second_values and ``distance``,
    the largest difference between the shares of both names' values that are at most x,
    over all x; null if either name has no values.

    The difference is largest at a value of one of the two, so each pair is
    followed over its own values only."""
    sizes = counts.groupBy("name").agg(F.sum("n").alias("size"))
    sized = pairs
    for side in ("first", "second"):
        own = sizes.select(F.col("name").alias(f"{side}_name"), F.col("size").alias(f"{side}_values"))
        sized = sized.join(F.broadcast(own), f"{side}_name", "left")
    sized = materialize(sized.fillna(0, ["first_values", "second_values"]))
    both = sized.where("first_values > 0 AND second_values > 0")
    steps = None
    for side, sign in (("first", 1.0), ("second", -1.0)):
        part = counts.join(F.broadcast(both.withColumnRenamed(f"{side}_name", "name").withColumn("other", F.col("second_name" if side == "first" else "first_name"))), "name")
        first, second = ("name", "other") if side == "first" else ("other", "name")
        part = part.select(F.col(first).alias("first_name"), F.col(second).alias("second_name"), "value",
                           F.when(F.lit(sign > 0), F.col("n")).otherwise(0).alias("a"), F.when(F.lit(sign < 0), F.col("n")).otherwise(0).alias("b"))
        steps = part if steps is None else steps.unionByName(part)
    key = ["first_name", "second_name"]
    merged = steps.groupBy(*key, "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    upto = running_total(merged, key, "value", {"a": "a_upto", "b": "b_upto"}).join(F.broadcast(both), key)
    gap = F.abs(F.col("a_upto") / F.col("first_values") - F.col("b_upto") / F.col("second_values"))
    return sized.join(upto.groupBy(*key).agg(F.max(gap).alias("distance")), key, "left")


def renamed_columns(lines: DataFrame) -> DataFrame:
    """One row per two column names that no header has together, with their numbers of
    values, their distance, and whether neither name is closer to another one."""
    layouts, counts = numeric_value_counts(lines)
    layouts, counts = materialize(layouts), materialize(counts)
    names = layouts.select(F.explode("columns").alias("name")).distinct()
    together = layouts.select(F.explode("columns").alias("first_name"), "columns").select("first_name", F.explode("columns").alias("second_name")).distinct()
    # Names are as few as the headers' columns; their pairs are what is asked for.
    pairs = names.select(F.col("name").alias("first_name")).join(names.select(F.col("name").alias("second_name")), F.col("first_name") < F.col("second_name")) \
        .join(together, ["first_name", "second_name"], "left_anti")
    found = materialize(pair_distances(pairs, counts))
    ends = found.select(F.explode(F.array("first_name", "second_name")).alias("name"), "distance").groupBy("name").agg(F.min("distance").alias("least"))
    for side in ("first", "second"):
        found = found.join(F.broadcast(ends.select(F.col("name").alias(f"{side}_name"), F.col("least").alias(f"_{side}"))), f"{side}_name")
    closest = F.col("distance").isNotNull() & (F.col("distance") <= F.least("_first", "_second"))
    return found.select("first_name", "second_name", "first_values", "second_values", "distance", F.coalesce(closest, F.lit(False)).alias("closest"))
