"""Jobs over two word bags (``word_bags``: entry_id, side 'a' or 'b', word)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import bags
from tracelens.operators.sampling import keyed_sample
from tracelens.sources.tables import read_table

TABLE = "word_bags"


def _bag(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE).where(F.col("side") == side).select("entry_id", "word")


def bag_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return bags.distinct_values(_bag(spark, data_dir, "a"), "word")


def bag_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both bags together, which lie in one table."""
    return read_table(spark, data_dir, TABLE).where(F.col("side").isin("a", "b")).select("entry_id", "word")


def bag_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    return bags.intersection(bags.side_counts(read_table(spark, data_dir, TABLE), "side", "word"), "word")


def bag_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    return bags.subtract(_bag(spark, data_dir, "a"), _bag(spark, data_dir, "b"), "word")


def bag_set_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    return bags.set_sizes(bags.side_counts(read_table(spark, data_dir, TABLE), "side", "word"))


def bag_bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5,
                         seed: int = 1234) -> DataFrame:
    """Each row kept with probability ``fraction`` by a keyed draw on entry_id."""
    rows = read_table(spark, data_dir, TABLE).where(F.col("side").isin("a", "b"))
    return keyed_sample(rows, ["entry_id"], fraction, seed).select("entry_id", "side", "word")


def bag_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bags.frequencies(read_table(spark, data_dir, TABLE), "side", "word")


def bag_approx_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Words holding at least ``share`` of their side's non-null rows, with counts."""
    return bags.heavy_hitters(read_table(spark, data_dir, TABLE), "side", "word", share)
