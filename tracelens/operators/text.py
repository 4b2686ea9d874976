"""Line and token operators over text tables (one row per line).

Splitting is on the literal single-space character only; tabs and other
whitespace are ordinary characters, and empty tokens (from doubled, leading
or trailing spaces) are kept by ``tokens`` and dropped by ``words``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_literal(c: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields and ignoring quotes."""
    return F.split(c, re.escape(delimiter), -1)


def lines_containing(df: DataFrame, needle: str, line: str = "line") -> DataFrame:
    """Lines holding ``needle`` anywhere, compared code point by code point."""
    return df.where(F.col(line).contains(F.lit(needle)))


def tokens(df: DataFrame, key: str = "line_no", line: str = "line") -> DataFrame:
    """One row per space-separated token: ``key``, ``pos`` (0-based) and ``token``."""
    return df.select(F.col(key), F.posexplode(split_literal(F.col(line), " ")).alias("pos", "token"))


def words(df: DataFrame, line: str = "line") -> DataFrame:
    """Non-empty tokens as a one-column ``word`` table."""
    exploded = df.select(F.explode(split_literal(F.col(line), " ")).alias("word"))
    return exploded.where(F.col("word") != F.lit(""))


def word_counts(df: DataFrame, line: str = "line") -> DataFrame:
    """``word, count`` over all lines; frequent words are pre-combined map-side."""
    return words(df, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def first_lines(df: DataFrame, n: int, order: str = "line_no") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a bounded top-k, no global sort)."""
    return df.orderBy(F.col(order)).limit(n)


def with_neighbours(df: DataFrame, needle: str, *, block: int = 50_000) -> DataFrame:
    """Lines holding ``needle`` with ``previous_line`` and ``next_line``, the lines
    one position before and after (null at either end of the text).

    ``position`` numbers all lines without gaps. Lines are compared within
    blocks of positions; a line at the edge also goes to the next block.
    """
    def block_of(position: Column) -> Column:
        return F.floor(position / F.lit(block))

    position = F.col("position")
    dealt = df.withColumn("_block", F.explode(F.array_distinct(F.array(*[block_of(position + d) for d in (-1, 0, 1)]))))
    around = Window.partitionBy("_block").orderBy("position")
    found = dealt.select("*", F.lag("line").over(around).alias("previous_line"), F.lead("line").over(around).alias("next_line"))
    return lines_containing(found.where(F.col("_block") == block_of(position)), needle).drop("_block")


def drop_lines_equal_to_first(df: DataFrame, order: str = "line_no", line: str = "line") -> DataFrame:
    """Remove every line equal to the first line (by ``order``), wherever it recurs.

    The first line is found with a bounded top-1 (one short job) and the
    filter compares against it as a literal, so it reaches the scan.
    """
    first = df.orderBy(F.col(order)).select(line).limit(1).collect()
    if not first:
        return df
    return df.where(F.col(line) != F.lit(first[0][0]))
