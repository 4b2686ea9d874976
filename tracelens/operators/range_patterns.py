"""Combinations of value ranges that anomalous rows have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.operators import impute
from tracelens.operators.running import running_total
from tracelens.operators.schema import col
from tracelens.session import materialize


def value_ranges(rows: DataFrame, columns: Sequence[str], ranges: int = 4) -> DataFrame:
    """Cut each column's values, repeats counted, into ``ranges`` ranges of about equal size.

    One row per column and range that holds values: column_name, range (from 1),
    smallest, largest and the number of values. Equal values share a range, so
    a very common value can leave neighbouring ranges without any. Null and
    NaN are no values.
    """
    plain = impute.without_nan(rows, list(columns)).select(*[col(c).cast("double").alias(c) for c in columns])
    counted = materialize(plain.unpivot([], list(columns), "column_name", "value").where("value IS NOT NULL")
                          .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = counted.groupBy("column_name").agg(F.sum("n").alias("total"))
    place = F.expr(f"int(({ranges} * upto + total - 1) div total)")
    return running_total(counted, ["column_name"], "value", {"n": "upto"}).join(F.broadcast(totals), "column_name") \
        .groupBy("column_name", place.alias("range")) \
        .agg(F.min("value").alias("smallest"), F.max("value").alias("largest"), F.sum("n").alias("n"))


def _range_of(column: str, largest: dict[int, float]) -> Column:
    """The first range whose largest value isn't below the column's value; null for null and NaN."""
    value = F.nanvl(col(column).cast("double"), F.lit(None).cast("double"))
    found = F.lit(None).cast("int")
    for place in sorted(largest, reverse=True):
        found = F.when(value <= F.lit(largest[place]), F.lit(place)).otherwise(found)
    return found


def _combinations(parts: Column, longest: int) -> Column:
    """Texts of all combinations of one to ``longest`` parts, each a struct of its text and place."""
    def extended(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda pattern: F.transform(
            F.filter(parts, lambda part: part["place"] > pattern["place"]),
            lambda part: F.struct(F.concat(pattern["text"], F.lit(","), part["text"]).alias("text"), part["place"].alias("place")))))

    sizes = [parts]
    while len(sizes) < longest:
        sizes.append(extended(sizes[-1]))
    return F.transform(F.concat(*sizes), lambda pattern: pattern["text"])


def anomaly_patterns(rows: DataFrame, label: str, ranges: DataFrame, *, longest: int = 3, least_pct: int = 5) -> DataFrame:
    """Patterns like ``cpu_ms=4,n_lock=3`` that at least ``least_pct`` percent of the anomalous rows (label 0) show.

    A pattern joins one to ``longest`` ranges of different columns, as
    ``value_ranges`` returns them. Returned with the numbers of anomalous and
    normal rows that show it and the percentage of anomalous ones among them.

    Rows are first counted by their ranges, so patterns are spelled out once
    for each combination of ranges and not for each row.
    """
    largest: dict[str, dict[int, float]] = {}
    for r in ranges.collect():  # a few rows per column
        largest.setdefault(r["column_name"], {})[r["range"]] = r["largest"]
    names = sorted(largest)
    if not names:
        return rows.sparkSession.createDataFrame([], "pattern string, anomalous long, normal long, anomalous_pct double")
    placed = rows.select(col(label).alias("_label"), *[_range_of(c, largest[c]).alias(c) for c in names])
    counted = materialize(placed.groupBy(*[col(c) for c in names]).agg(
        F.count_if(F.col("_label") == 0).alias("_anomalous"), F.count_if(F.col("_label") == 1).alias("_normal")))

    parts = F.filter(F.array(*[F.struct(F.concat(F.lit(f"{c}="), col(c).cast("string")).alias("text"), F.lit(i).alias("place"))
                               for i, c in enumerate(names)]), lambda part: part["text"].isNotNull())
    shown = counted.withColumn("_parts", parts).select("_anomalous", "_normal", F.explode(_combinations(F.col("_parts"), longest)).alias("pattern")) \
        .groupBy("pattern").agg(F.sum("_anomalous").alias("anomalous"), F.sum("_normal").alias("normal"))
    total = counted.agg(F.sum("_anomalous").alias("_total"))
    return shown.where("anomalous > 0").crossJoin(total).where(F.col("anomalous") * 100 >= F.col("_total") * least_pct).select(
        "pattern", "anomalous", "normal", (F.col("anomalous") * F.lit(100.0) / (F.col("anomalous") + F.col("normal"))).alias("anomalous_pct"))
