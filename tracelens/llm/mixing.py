"""Mixing sources to target weights, in whole documents.

Each source gets a budget of words by its weight. Documents are counted by
their exact size, most of a budget is spread evenly over all sizes, and the
words that remain are a subset-sum problem over the documents left, solved by
bounded-knapsack dynamic programming over the counts. Which documents of a
size are taken is then drawn from a seed. So budgets are met to the word
wherever sizes allow it, and a source's own mix of long and short texts stays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.tables import small_side, written
from tracelens.operators.running import running_total

#: Times that a document may be taken.
MOST_COPIES = 2
#: Part of a budget that the dynamic programming spends, in sizes of the
#: longest document; its arrays are that long. Small sources are left to it whole.
RESERVE = 8


def subset_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take, at most ``counts``, for a sum as near to ``budget`` as can be (of two, the lower).

    Sizes come in one after another. ``last`` and ``used`` tell for every sum
    with which size it was first reached, and with how many items of it. No
    step is made once the sum is as near as multiples of the common divisor get.
    """
    chosen = np.zeros(len(sizes), np.int64)
    sizes_left = sizes[counts > 0]
    if budget <= 0 or not len(sizes_left):
        return chosen
    divisor = int(np.gcd.reduce(sizes_left))
    ideal = (budget + (divisor - 1) // 2) // divisor * divisor
    end = budget + int(sizes_left.max()) + 1
    last, used = np.full(end, -1, np.int32), np.zeros(end, np.int32)
    last[0] = len(sizes)
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        if last[min(ideal, end - 1)] >= 0:
            break
        if not count:
            continue
        turns = -(-end // size)
        reached = np.zeros(turns * size, bool)
        reached[:end] = last >= 0
        turn = np.arange(turns, dtype=np.int32)[:, None]
        nearest = np.maximum.accumulate(np.where(reached.reshape(turns, size), turn, np.int32(-1)), axis=0)
        needed = np.where(nearest >= 0, turn - nearest, 0).ravel()[:end]
        new = np.flatnonzero((needed > 0) & (needed <= count))
        last[new], used[new] = i, needed[new]
    sums = np.flatnonzero(last >= 0)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        size = last[at]
        chosen[size] = used[at]
        at -= int(used[at]) * int(sizes[size])
    return chosen


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int = 0) -> tuple[int, np.ndarray]:
    """How often to take every document, and how many of each size once more, to spend ``budget``.

    ``sizes`` are distinct and above 0."""
    total = int(sizes @ counts)
    copies = min(int(budget // total), MOST_COPIES) if total else 0
    extra = np.zeros(len(sizes), np.int64)
    rest = round(budget - copies * total)
    if not total or copies == MOST_COPIES or rest <= 0:
        return copies, extra
    spread, owed = max(0.0, rest - RESERVE * float(sizes.max())) / total, 0.0
    for i in np.argsort(-sizes):
        owed += spread * sizes[i] * counts[i]
        extra[i] = min(max(int(owed // sizes[i]), 0), counts[i])
        owed -= float(extra[i] * sizes[i])
    order = np.random.default_rng(seed).permutation(len(sizes))
    extra[order] += subset_sum(sizes[order], (counts - extra)[order], rest - int(extra @ sizes))
    return copies, extra


def source_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Adds ``target`` to rows with ``source_size`` and ``weight``: shares of
    ``budget`` by weight, of which none exceeds ``MOST_COPIES`` times its
    source's size; what is over goes to the others by weight."""
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    level, full = 0.0, -1
    while True:
        filled = F.col("weight") * level >= most
        now, fixed, weight = sources.agg(F.count_if(filled), F.sum(F.when(filled, most)), F.sum(F.when(~filled, F.col("weight")))).first()
        if now == full or not weight:
            break
        full, level = now, (budget - (fixed or 0.0)) / weight
    return sources.withColumn("target", F.when(filled, most).otherwise(F.least(F.col("weight") * level, most)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float, size: str = "size", source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size`` and ``target`` of its source, and
    ``copies``, the number of times (0 to ``MOST_COPIES``) the mix takes the document.

    The mix is ``share`` times as large as all documents together. Sources, in
    order of their names and null last, have the ``weights`` in turn. Documents
    of size 0 or null are never taken. Equal rows are documents of their own;
    an empty table gives an empty one. Columns with the names of the added ones
    are replaced. The same rows and seed give the same copies in any layout.
    """
    added = ("source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    columns = [F.col(f"`{c}`") for c in kept]
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(">"))  # sorts a null last
    draw = F.struct(F.xxhash64(F.lit(seed), *columns).alias("hash"), F.monotonically_increasing_id().alias("row"))
    rows = written(docs.select(F.struct(*columns).alias("record"), name.alias("name"), F.coalesce(f"`{size}`", F.lit(0)).cast("long").alias("words"),
                               draw.alias("draw"), F.lit(1).alias("one")), "mixing-documents")
    counts = written(rows.groupBy("name", "words").agg(F.count("*").alias("n")), "mixing-counts")

    totals = counts.groupBy("name").agg(F.sum(F.col("words") * F.col("n")).alias("source_size")).withColumn("one", F.lit(1))
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    sources = written(running_total(totals, [], "name", {"one": "place"}).select("name", "source_size", turn.alias("weight")), "mixing-sources")
    everything = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = written(source_targets(sources, share * everything).select("name", "source_size", "target"), "mixing-targets")

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("words")
        copies, extra = fit_budget(table["words"].to_numpy(), table["n"].to_numpy(), float(table["target"].iloc[0]), seed)
        return table[["name", "words"]].assign(always=copies, extra=extra)

    budgets = counts.filter("words > 0").join(small_side(targets), "name").select("name", "words", "n", "target")
    plan = written(budgets.groupBy("name").applyInPandas(fit, "name string, words long, always int, extra long"), "mixing-plan")
    placed = running_total(rows, ["name", "words"], "draw", {"one": "place"})
    copies = F.coalesce(F.col("always") + (F.col("place") <= F.col("extra")).cast("int"), F.lit(0))
    return (placed.join(small_side(plan), ["name", "words"], "left").join(small_side(targets), "name")
            .select("record.*", "source_size", "target", copies.alias("copies")))


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
