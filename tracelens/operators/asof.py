"""The last event before another one, over a table that is too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.session import materialize


def last_before(rows: DataFrame, events: DataFrame, by: str, time: str, name: str) -> DataFrame:
    """``rows`` with ``name``: of the ``events`` (columns ``by``, ``time`` and ``name``) with the same
    ``by``, that of the latest one strictly before the row's time; of several at one time, the smallest.

    Both are dealt out together by ranges of time, and the last event of each
    range is carried over to later ones, so a group of any size spreads over many tasks.
    """
    micros = F.unix_micros(F.col(time).cast("timestamp")).alias("_at")
    first = events.groupBy(by, micros).agg(F.min(name).alias(name))
    both = first.select(by, "_at", F.struct("_at", name).alias("_event"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row")) \
        .unionByName(rows.select(by, micros, F.lit(None).cast(f"struct<_at: bigint, {name}: string>").alias("_event"), F.struct("*").alias("_row")))
    dealt = materialize(both.repartitionByRange(by, "_at").withColumn("_range", F.spark_partition_id()))
    earlier_ranges = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("_range", by).agg(F.max("_event").alias("_last")).select("_range", by, F.max("_last").over(earlier_ranges).alias("_carried"))
    earlier = Window.partitionBy("_range", by).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = dealt.withColumn("_before", F.max("_event").over(earlier)).where(F.col("_row").isNotNull()).join(carried, ["_range", by])
    return found.select("_row.*", F.coalesce("_before", "_carried").getField(name).alias(name))
