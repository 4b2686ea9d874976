"""Jobs over device log text (``log_lines``: line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import profile, text
from tracelens.session import new_job_folder
from tracelens.sources.tables import read_table
from tracelens.sources.text import read_text_lines, write_text_lines

TABLE = "log_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def log_lines_containing(spark: SparkSession, data_dir: str, needle: str = "the") -> DataFrame:
    """Lines containing ``needle`` as a case-sensitive substring."""
    return text.lines_containing(_lines(spark, data_dir), needle).select("line_no", "line")


def log_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token with its position; empty tokens kept."""
    return text.tokens(_lines(spark, data_dir))


def log_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-empty token, compared exactly."""
    return text.word_counts(_lines(spark, data_dir))


def log_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line with the smallest line_no."""
    return text.first_lines(_lines(spark, data_dir), 1).select("line_no", "line")


def log_head_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` lines with the smallest line_no, in order."""
    return text.first_lines(_lines(spark, data_dir), n).select("line_no", "line")


def log_text_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, first line, counts of lines containing 'second' and 'first', and their sum."""
    lines = _lines(spark, data_dir)
    agg = lines.agg(F.count(F.lit(1)).alias("line_count"),
                    F.min_by("line", "line_no").alias("first_line"),
                    F.count_if(F.col("line").contains("second")).alias("second_count"),
                    F.count_if(F.col("line").contains("first")).alias("first_count"))
    return agg.withColumn("union_count", F.col("first_count") + F.col("second_count"))


def log_archive_search(spark: SparkSession, data_dir: str, needle: str = "error", folder: str | None = None) -> DataFrame:
    """Archive the log as text files, then find every line of the archive that
    contains ``needle``, with the lines around it.

    ``position`` counts the lines of all files, in name order, from 1. A line that
    holds a carriage return or line feed becomes several in a text file.
    """
    archive = folder or new_job_folder(spark, "log_archive")
    write_text_lines(_lines(spark, data_dir), archive)
    lines = read_text_lines(spark, archive).withColumnRenamed("line_no", "position")
    return text.with_neighbours(lines, needle).select("position", "line", "previous_line", "next_line")


def log_approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact non-empty token count and an HLL estimate of distinct words."""
    words = text.words(_lines(spark, data_dir))
    return words.agg(F.count(F.lit(1)).alias("tokens"),
                     F.hll_sketch_estimate(profile.hll_sketch(F.col("word"))).alias("distinct_words"))
