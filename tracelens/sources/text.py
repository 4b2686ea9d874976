"""Text files as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line: ``line_no`` (from 1 without gaps, through all files in
    name order) and ``line`` (spaces kept, line terminator removed). Accepts
    local ``file://`` URIs and default-filesystem paths.

    Spark deals files to tasks by size, so lines are first counted per piece of
    a file; each piece then knows how many lines stand before it.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    # One row per piece of a file, however long the files are.
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .select("_file", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(pieces, ["_file", "_start"]).select((F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def write_text_lines(lines: DataFrame, folder: str, order: str = "line_no", line: str = "line") -> None:
    """Write lines as text files that continue each other in name order; fails if ``folder`` exists."""
    files = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines.repartitionByRange(files, order).sortWithinPartitions(order).select(line).write.text(folder)
