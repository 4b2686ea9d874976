"""Running totals over a table that is too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.session import materialize


def running_total(df: DataFrame, by: Sequence[str], order: str, outputs: dict[str, str]) -> DataFrame:
    """For each column in ``outputs`` add the column it names there: the sum over the rows of the same ``by`` group
    (never null) up to this one in ascending ``order``, which is distinct within a group.

    Rows are dealt out by ranges, summed within each range, and raised by the
    totals of the group's earlier ranges, so a long group spreads over many tasks.
    """
    dealt = materialize(df.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_range", *by).agg(*[F.sum(c).alias(c) for c in outputs]) \
        .select("_range", *by, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in outputs])
    within = Window.partitionBy("_range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.join(before, ["_range", *by]).select(
        *df.columns, *[(F.sum(c).over(within) + F.col(f"_before_{c}")).alias(name) for c, name in outputs.items()])
