"""Text statistics and robust multivariate outliers.

A document is described by a few statistics of its words and lines. Per
language and source, a minimum-covariance-determinant estimate finds where
most documents lie, from the densest part of the group, so that junk can't
bend it. A document far from that centre (Mahalanobis distance) is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.tables import let, row_key, small_side, written

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Documents a language and source need for an estimate of their own; smaller
#: sources of a language are estimated together.
MIN_GROUP = 200
#: Share of a group that the estimate rests on, and rounds of improving it.
CORE_SHARE = 0.75
ROUNDS = 4
#: The statistics as they enter the distance, and the least spread taken for
#: each: many groups have no symbols or repeats at all, and a single one
#: would else be infinitely far out. They are small enough for each statistic
#: to reject a document alone: where a group has no repeats, from six repeated
#: lines or a third of the words in repeated runs on.
VECTOR: dict[str, tuple[Callable[[], Column], float]] = {
    "length": (lambda: F.log1p("n_words"), 0.5),
    "word_length": (lambda: F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), 0.05),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.greatest("n_words", F.lit(1))), 0.05),
    "lines": (lambda: F.log1p("n_dup_lines"), 0.35),
    "repeats": (lambda: F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))), 0.1),
}
#: Quantiles of the chi-square distribution with five degrees of freedom:
#: the median, and the one that one in 100,000 documents of a normal group exceeds.
CHI2_MEDIAN, CHI2_LIMIT = 4.351, 30.856


def repeated_words(words: Column) -> Column:
    """Number of words inside a run of three words that the text has twice or more."""
    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
                           F.lit(0), lambda s, n: s + n)

    def twice(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        equal = let(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(x.run == F.get(o, i - 1).run, F.lit(False))
                                                | F.coalesce(x.run == F.get(o, i + 1).run, F.lit(False))))
        return let(F.sort_array(F.transform(equal, lambda x: x.at)), covered)

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    runs = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(twice(r)))


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each
    whole text, with the columns ``keep``. A null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACES), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                          F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                          repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(*keep, found.alias("of_words"), F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                       let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")).select(
        *keep, "of_words.n_words", "of_words.word_chars", "n_symbols", "n_dup_lines", "of_words.n_repeat_words")


def with_base_rules(statistics: DataFrame) -> DataFrame:
    """Adds base_failed: too few words, or over half of them in repeated runs."""
    return statistics.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def distance() -> Column:
    """Squared Mahalanobis distance from the columns m_i (centre) and w_ij
    (inverse Cholesky factor of the covariance)."""
    names = list(VECTOR)
    total = F.lit(0.0)
    for i in range(len(names)):
        part = sum(((F.col(names[j]) - F.col(f"m_{j}")) * F.col(f"w_{i}_{j}") for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def whitening(estimates: DataFrame) -> DataFrame:
    """From centres m_i and covariances c_ij, the inverse Cholesky factor w_ij.

    One select, in which each factor refers to those named before it."""
    n = range(len(VECTOR))
    factors = []
    for i in n:
        for j in range(i + 1):
            rest = " - ".join([f"c_{i}_{j}", *[f"l_{i}_{k} * l_{j}_{k}" for k in range(j)]])
            factors.append(f"{f'sqrt(greatest({rest}, 1e-9))' if i == j else f'({rest}) / l_{j}_{j}'} AS l_{i}_{j}")
    for j in n:
        for i in range(j, len(VECTOR)):
            known = "1" if i == j else f"-({' + '.join(f'l_{i}_{k} * w_{k}_{j}' for k in range(j, i))})"
            factors.append(f"{known} / l_{i}_{i} AS w_{i}_{j}")
    return estimates.selectExpr("*", *factors).select("cell", *[f"m_{i}" for i in n], *[f"w_{i}_{j}" for i in n for j in range(i + 1)])


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and whitening matrix per ``cell`` of the densest part of its rows."""
    names, floors = list(VECTOR), [floor for _, floor in VECTOR.values()]
    quartiles = vectors.groupBy("cell").agg(*[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, name in enumerate(names)])
    spread = [(F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349 for i in range(len(names))]
    estimates = quartiles.select("cell", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))],
                                 *[(spread[i] * spread[i] + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
                                   for i in range(len(names)) for j in range(i + 1)])
    for _ in range(ROUNDS):
        near = vectors.join(small_side(written(whitening(estimates), "quality-estimates")), "cell").withColumn("d", distance())
        core = near.groupBy("cell").agg(F.percentile_approx("d", CORE_SHARE).alias("limit"), F.percentile_approx("d", 0.5).alias("middle"))
        moments = near.join(small_side(written(core, "quality-cores")), "cell").filter("d <= limit").groupBy("cell").agg(
            *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"v_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
        estimates = moments.select("cell", *[f"m_{i}" for i in range(len(names))],
                                   *[(F.col(f"v_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
                                     for i in range(len(names)) for j in range(i + 1)])
    final = written(whitening(estimates), "quality-estimates")
    middle = vectors.join(small_side(final), "cell").groupBy("cell").agg(F.percentile_approx(distance(), 0.5).alias("middle"))
    return written(final.join(middle, "cell"), "quality-estimates")


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its statistics, base_failed, distance (squared,
    scaled so that half of a normal group lies within the usual median; null
    where base_failed), kept, and row, a hash of id, text, language and source.

    Estimates rest on the documents that pass the base rules. A null language
    or source is a value of its own.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                        row_key(doc_id, text, lang, source).alias("row"))
    found = written(with_base_rules(text_statistics(named, keep=("doc_id", "lang", "source", "row"))), "quality-statistics")
    group = ["lang", "source"]
    keyed = found.withColumns({g: F.coalesce(F.concat(F.lit("="), g), F.lit("")) for g in group})
    sizes = keyed.filter("not base_failed").groupBy(*group).agg(F.count("*").alias("n"))
    cells = written(sizes.select(*group, F.when(F.col("n") >= MIN_GROUP, F.to_json(F.struct(*group))).otherwise(F.to_json(F.struct("lang"))).alias("cell")),
                    "quality-cells")
    vectors = (keyed.filter("not base_failed").select("*", *[make().alias(name) for name, (make, _) in VECTOR.items()])
               .join(small_side(cells), group))
    scaled = distance() * F.lit(CHI2_MEDIAN) / F.greatest("middle", F.lit(CHI2_MEDIAN))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = vectors.join(small_side(robust_estimates(vectors)), "cell").select(*columns, scaled.alias("distance"), "row")
    failed = found.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), "row")
    out = judged.unionByName(failed).withColumn("kept", F.coalesce(F.col("distance") <= CHI2_LIMIT, F.lit(False)))
    return out.select(F.col("doc_id").alias(doc_id), *columns[1:], "distance", "kept", "row")


def passing_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, unchanged."""
    failed = written(quality_verdicts(docs, doc_id, text, lang, source).filter("not kept").select(F.col("row").alias("failed")).distinct(), "quality-failed")
    return docs.join(small_side(failed), row_key(doc_id, text, lang, source) == failed.failed, "left_anti")
