"""How far sums over groups of rows could differ by chance: redraws of the groups with replacement.

Rows of one file or device resemble each other, so whole groups are redrawn,
not rows. A redraw takes as many groups as there are. How often it takes each
isn't drawn group by group: the groups are dealt into a fixed number of blocks,
the picks are first divided among the blocks, and each block then divides its
own among its groups, equal groups at once. This gives the same chances, needs
no shuffle of single picks, and a task holds only its sums per redraw.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.schema import col
from tracelens.session import materialize

REDRAWS = 4000
BLOCKS = 256


def redrawn_sums(groups: DataFrame, columns: Sequence[str], *, redraws: int = REDRAWS, seed: int = 1234) -> DataFrame:
    """The sums of integer ``columns`` (never null) in each redraw of the rows of ``groups``.

    One row per redraw: redraw (from 0) and the sums; none if ``groups`` is
    empty. The same rows and seed give the same result in any partitioning.
    """
    names = list(columns)
    schema = ", ".join(["redraw int", *[f"`{c}` long" for c in names]])
    kinds = materialize(groups.groupBy(*[col(c).cast("long").alias(c) for c in names]).agg(F.count(F.lit(1)).alias("_n"))
                        .withColumn("_block", F.pmod(F.xxhash64(*[col(c) for c in names]), F.lit(BLOCKS)).cast("int")))
    sizes = {r["_block"]: r["n"] for r in kinds.groupBy("_block").agg(F.sum("_n").alias("n")).orderBy("_block").collect()}
    if not sizes:
        return groups.sparkSession.createDataFrame([], schema)
    total = sum(sizes.values())
    shares = np.array(list(sizes.values())) / total
    drawn = np.random.default_rng(seed).multinomial(total, shares, size=redraws)
    picks = groups.sparkSession.sparkContext.broadcast({block: drawn[:, i] for i, block in enumerate(sizes)})

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, current = np.zeros((redraws, len(names)), dtype=np.int64), None
        for frame in frames:
            for block, n, *values in frame[["_block", "_n", *names]].itertuples(index=False):
                if block != current:
                    current, rows_left, picks_left = block, sizes[block], picks.value[block].copy()
                    rng = np.random.default_rng([seed, block])
                taken = rng.binomial(picks_left, n / rows_left)
                sums += taken[:, None] * np.array(values, dtype=np.int64)
                rows_left -= n
                picks_left -= taken
        if current is not None:
            yield pd.DataFrame({"redraw": np.arange(redraws, dtype=np.int32), **{c: sums[:, i] for i, c in enumerate(names)}})

    dealt = kinds.repartition("_block").sortWithinPartitions("_block", *[col(c) for c in names])
    return dealt.mapInPandas(divide, schema).groupBy("redraw").agg(*[F.sum(col(c)).alias(c) for c in names])
