"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (long columns a and b) the smallest node
    reachable from it: rows (node, root).

    Each round hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones. Nothing changes any more after a
    number of rounds that grows with the logarithm of the longest path. Links
    with a null end are left out; an empty table gives an empty one.
    """
    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .filter("node <> root").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = written(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = written(smaller.filter("node <> root").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
