"""Dealing rows into shards of exact size in uniformly random order.

A uniform shuffle of all rows decides how many rows of each input partition
reach each shard. These counts are drawn first, by hypergeometric draws that
halve the list of partitions again and again. Then each partition puts its own
rows in random order and hands them out by its counts, and each shard puts
what it has received in random order again. No step sorts all rows together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import let, written

#: Rows of a shard that are put in order together.
ROWS_AT_ONCE = 100_000
#: Tasks among which the draws of partition counts are spread.
MOST_TASKS = 1024


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items, taken from ``total`` without putting back,
    are among the ``marked`` ones; by inverting the distribution at ``u``.
    Counts over nine standard deviations from the mean are left out, as no
    double-precision ``u`` reaches them."""
    share = marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))) * 9 + 9
    least = F.greatest(F.lit(0), drawn + marked - total, F.floor(drawn * share - spread)).cast("long")
    most = F.least(drawn, marked, F.ceil(drawn * share + spread)).cast("long")

    def following(k: Column, weight: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1).cast("double") * (total - marked - drawn + k + 1))

    def fold(state: Column, k: Column, limit: Column) -> Column:
        return F.struct(following(k, state.weight).alias("weight"), (state.sum + state.weight).alias("sum"),
                        F.when(state.sum <= limit, k).otherwise(state.pick).alias("pick"))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), least.alias("pick"))
    counts = F.sequence(least, most)
    whole = F.aggregate(counts, start, lambda s, k: fold(s, k, F.lit(0.0)), lambda s: s.sum)
    return let(whole * u, lambda limit: F.aggregate(counts, start, lambda s, k: fold(s, k, limit), lambda s: s.pick))


def sizes(rows: int, shards: int) -> list[int]:
    """Shard sizes that differ by one at most."""
    return [rows * (i + 1) // shards - rows * i // shards for i in range(shards)]


def counts_by_partition(partitions: DataFrame, rows: int, n_partitions: int, shards: int, seed: int) -> DataFrame:
    """For each input partition (part, rows) the array ``deal`` of how many of
    its rows go to each shard."""
    def total(column: Column) -> Column:
        return F.aggregate(column, F.lit(0).cast("long"), lambda s, x: s + x)

    nodes = partitions.agg(F.array_sort(F.collect_list(F.struct("part", "rows"))).alias("parts")).filter(F.size("parts") > 0).select(
        "parts", F.array(*[F.lit(n).cast("long") for n in sizes(rows, shards)]).alias("deal"))
    for level in range(math.ceil(math.log2(max(1, n_partitions)))):
        if level % 2 == 0 and level:  # the halves are independent, so they go to tasks of their own
            nodes = nodes.repartition(min(1 << level, MOST_TASKS))
        half = F.ceil(F.size("parts") / 2).cast("int")
        nodes = nodes.select("deal", F.slice("parts", 1, half).alias("left"), F.slice("parts", half + 1, F.size("parts")).alias("right"),
                             total(F.transform("parts", lambda p: p.rows)).alias("total"))
        nodes = nodes.withColumn("drawn", total(F.transform("left", lambda p: p.rows)))
        start = F.struct(F.col("total").alias("total"), F.col("drawn").alias("drawn"), F.array().cast("array<bigint>").alias("taken"))

        def draw(state: Column, room: Column) -> Column:
            u = uniform(F.lit(seed), F.col("left")[0].part, F.size("left"), F.size(state.taken))
            return let(hypergeometric(state.total, room, state.drawn, u), lambda k: F.struct(
                (state.total - room).alias("total"), (state.drawn - k).alias("drawn"), F.concat(state.taken, F.array(k)).alias("taken")))

        nodes = nodes.withColumn("taken", F.aggregate("deal", start, draw, lambda s: s.taken))
        rest = F.zip_with("deal", "taken", lambda a, b: a - b)
        nodes = nodes.select(F.explode(F.array(F.struct(F.col("left").alias("parts"), F.col("taken").alias("deal")),
                                               F.struct(F.col("right").alias("parts"), rest.alias("deal")))).alias("node"))
        nodes = nodes.select("node.parts", "node.deal").filter(F.size("parts") > 0)
    return nodes.select(F.col("parts")[0].part.alias("part"), "deal")


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with columns ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ...
    without gaps in each shard): a uniformly random order of all rows, cut into
    shards whose row counts differ by one at most.

    Each row counts for itself, so nulls, equal rows and repeated keys need no
    care; an empty table gives an empty one. Columns named shard or slot are
    replaced. The same table layout and seed give the same result.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    record = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record")
    base = written(rows.select(record, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    partitions = written(base.groupBy("part").agg(F.count("*").alias("rows")), "shard-partitions")
    n_partitions, n_rows = partitions.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    deal = written(counts_by_partition(partitions, n_rows, n_partitions, shards, seed), "shard-counts")

    own_order = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "row"), "row")
    ends = F.transform(F.sequence(F.lit(1), F.size("deal")), lambda i: F.aggregate(F.slice("deal", 1, i), F.lit(0).cast("long"), lambda s, x: s + x))
    dealt = (base.withColumn("rank", F.row_number().over(own_order)).join(deal.withColumn("ends", ends), "part")
             .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("rank")))))

    pieces = max(1, math.ceil(n_rows / shards / ROWS_AT_ONCE))
    dealt = written(dealt.select("record", "row", "shard", F.xxhash64(F.lit(seed + 1), "row").alias("draw"))
                    .withColumn("piece", F.floor(uniform(F.lit(seed + 2), F.col("row")) * pieces).cast("int")), "shard-dealt")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "piece").agg(F.count("*").alias("n")).select(
        "shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    new_order = Window.partitionBy("shard", "piece").orderBy("draw", "row")
    return (dealt.withColumn("rank", F.row_number().over(new_order)).join(firsts, ["shard", "piece"])
            .select("record.*", "shard", (F.col("first") + F.col("rank") - 1).cast("long").alias("slot")))
