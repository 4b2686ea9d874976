"""Parsing delimited text records into typed columns, with rejects kept apart.

A line that does not parse is never silently dropped or turned into nulls:
the parsers return the rejected lines apart, with their key, text and a
reason, so callers can count or store them (``libsvm_vectors`` leaves them
to ``libsvm_pairs``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.numeric import DECIMAL_PATTERN
from tracelens.operators.text import split_literal

# One LIBSVM ``index:value`` pair: a 1-based integer index and a decimal value.
LIBSVM_PAIR_PATTERN = r"^[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$(?![\s\S])"


def is_decimal(c: Column) -> Column:
    """True where the text is a plain decimal number (no spaces)."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def named_fields(df: DataFrame, positions: dict[str, int], *, key: str = "line_no", line: str = "line",
                 delimiter: str = ",", min_fields: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Split each line on a literal delimiter (quotes not interpreted, empty fields
    kept) and name the fields at the given positions; all stay strings. Lines
    with fewer than ``min_fields`` fields (default: enough for every position)
    are rejected with reason 'field_count'."""
    need = min_fields if min_fields is not None else max(positions.values()) + 1
    split = df.select(F.col(key), F.col(line), split_literal(F.col(line), delimiter).alias("_f"))
    ok = F.size("_f") >= need
    parsed = split.where(ok).select(F.col(key), *[F.col("_f")[i].alias(name) for name, i in positions.items()])
    rejected = split.where(~ok).select(F.col(key), F.col(line), F.lit("field_count").alias("reason"))
    return parsed, rejected


def decimal_columns(df: DataFrame, columns: Sequence[str], *, key: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Cast text columns to double where all of them are decimals; other rows are
    rejected with reason 'not_numeric'."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & is_decimal(F.col(c))
    typed = df.where(ok).select(*[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])
    rejected = df.where(~ok).select(F.col(key), F.lit("not_numeric").alias("reason"))
    return typed, rejected


def labelled_points(df: DataFrame, n_features: int, *, key: str = "line_no", line: str = "line",
                    delimiter: str = " ") -> tuple[DataFrame, DataFrame]:
    """Dense labelled points: exactly ``1 + n_features`` decimal tokens separated by
    single spaces (empty tokens count as bad). Returns ``(key, label, features
    array<double>)`` and rejects with reason 'token_count' or 'not_numeric'."""
    toks = df.select(F.col(key), F.col(line), split_literal(F.col(line), delimiter).alias("_t"))
    count_ok = F.size("_t") == n_features + 1
    numeric_ok = F.forall("_t", lambda t: F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False)))
    good = toks.where(count_ok & numeric_ok)
    parsed = good.select(F.col(key), F.col("_t")[0].cast("double").alias("label"),
                         F.transform(F.slice("_t", 2, n_features), lambda t: t.cast("double")).alias("features"))
    reason = F.when(~count_ok, F.lit("token_count")).otherwise(F.lit("not_numeric"))
    rejected = toks.where(~(count_ok & numeric_ok)).select(F.col(key), F.col(line), reason.alias("reason"))
    return parsed, rejected


def indexes_in_order(pairs: Column, n_features: int | None = None) -> Column:
    """Whether the indexes of ``index:value`` texts ascend from 1 on, up to ``n_features`` if given."""
    indexes = F.transform(pairs, lambda p: F.split(p, ":")[0].try_cast("int"))
    previous = F.slice(F.concat(F.array(F.lit(0)), indexes), 1, F.size(indexes))
    ascending = F.forall(F.zip_with(indexes, previous, lambda k, prev: F.coalesce(k > prev, F.lit(False))), lambda ok: ok)
    if n_features is None:
        return ascending
    return ascending & (F.coalesce(F.array_max(indexes), F.lit(0)) <= n_features)


def _libsvm_tokens(df: DataFrame, n_features: int | None, key: str, line: str) -> DataFrame:
    """Lines that are neither blank nor comments, their tokens ``_t``, and whether they are valid, ``_ok``."""
    body = df.where((F.trim(F.col(line)) != F.lit("")) & ~F.col(line).startswith("#"))
    toks = body.select(F.col(key), F.col(line), F.split(F.trim(F.col(line)), " +", -1).alias("_t"))
    pairs = F.slice("_t", 2, 1 << 30)
    pair_ok = F.forall(pairs, lambda t: F.coalesce(t.rlike(LIBSVM_PAIR_PATTERN), F.lit(False)))
    ok = is_decimal(F.col("_t")[0]) & F.when(F.size("_t") > 1, pair_ok & indexes_in_order(pairs, n_features)).otherwise(F.lit(True))
    return toks.withColumn("_ok", ok)


def binary_libsvm_lines(df: DataFrame, n_features: int, *, key: str = "line_no",
                        line: str = "line") -> tuple[DataFrame, DataFrame]:
    """LIBSVM lines labelled 0 or 1 with finite values, as ``(lines, rejected)``; tokens
    of the lines kept are separated by single spaces."""
    toks = _libsvm_tokens(df, n_features, key, line)
    finite = F.forall(F.slice("_t", 2, 1 << 30), lambda t: F.coalesce(
        F.abs(F.split(t, ":")[1].try_cast("double")) < F.lit(float("inf")), F.lit(False)))
    ok = F.when(F.col("_ok"), F.col("_t")[0].try_cast("double").isin(0.0, 1.0) & finite).otherwise(F.lit(False))
    return (toks.where(ok).select(F.col(key), F.array_join("_t", " ").alias(line)),
            toks.where(~ok).select(F.col(key), F.col(line), F.lit("not_libsvm").alias("reason")))


def libsvm_pairs(df: DataFrame, n_features: int | None = None, *, key: str = "line_no",
                 line: str = "line") -> tuple[DataFrame, DataFrame, DataFrame]:
    """LIBSVM lines as ``(pairs, labels, rejected)``: ``pairs`` has one
    ``(key, label, index, value)`` row per ``index:value`` pair with 0-based
    indexes, ``labels`` one ``(key, label)`` row per parsed line (also lines
    with no pairs). Blank lines and lines starting with '#' are skipped;
    lines whose label or pairs do not parse, or whose indexes do not ascend
    from 1 on (up to ``n_features`` if given), are rejected."""
    toks = _libsvm_tokens(df, n_features, key, line)
    good = toks.where("_ok")
    exploded = good.select(F.col(key), F.col("_t")[0].cast("double").alias("label"),
                           F.explode(F.slice("_t", 2, 1 << 30)).alias("_p"))
    pairs = exploded.select(F.col(key), "label",
                            (F.split("_p", ":")[0].cast("int") - 1).alias("index"),
                            F.split("_p", ":")[1].cast("double").alias("value"))
    labels = good.select(F.col(key), F.col("_t")[0].cast("double").alias("label"))
    rejected = toks.where("not _ok").select(F.col(key), F.col(line), F.lit("not_libsvm").alias("reason"))
    return pairs, labels, rejected


def libsvm_vectors(df: DataFrame, n_features: int, *, key: str = "line_no", line: str = "line",
                   output: str = "features") -> DataFrame:
    """Parsed LIBSVM lines as ``(key, label, <output> vector)`` without a shuffle.

    Each line's ascending indexes become gaps between neighbours, and the
    dense row is the concatenation of (gap zeros, value) segments padded to
    ``n_features``. Every lambda sees only its own arguments, so each row's
    tokens are split once (a lookup per position would rebuild the row's
    pairs for every position). The vector assembler then stores the row
    sparsely when that is smaller. Lines that are not valid LIBSVM
    (unparsable, indexes not strictly ascending, or outside
    ``1..n_features``) are left out; ``libsvm_pairs`` reports them.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector

    body = df.where((F.trim(F.col(line)) != F.lit("")) & ~F.col(line).startswith("#"))
    toks = body.select(F.col(key), F.split(F.trim(F.col(line)), " +", -1).alias("_t"))
    pairs = F.slice("_t", 2, 1 << 30)
    pair_ok = F.forall(pairs, lambda t: F.coalesce(t.rlike(LIBSVM_PAIR_PATTERN), F.lit(False)))
    parsed = toks.where(is_decimal(F.col("_t")[0]) & pair_ok).select(
        F.col(key), F.col("_t")[0].cast("double").alias("label"),
        F.transform(pairs, lambda p: F.split(p, ":")[0].cast("int") - 1).alias("_k"),
        F.transform(pairs, lambda p: F.split(p, ":")[1].cast("double")).alias("_v"))
    previous = F.slice(F.concat(F.array(F.lit(-1)), F.col("_k")), 1, F.size("_k"))
    gaps = F.zip_with("_k", previous, lambda k, prev: k - prev - 1)
    in_range = F.forall(gaps, lambda g: g >= 0) & (F.coalesce(F.array_max("_k"), F.lit(-1)) < n_features)
    segments = F.flatten(F.zip_with(gaps, "_v", lambda g, v: F.concat(F.array_repeat(F.lit(0.0), g), F.array(v))))
    dense = F.concat(segments, F.array_repeat(F.lit(0.0), F.lit(n_features) - F.size(segments)))
    rows = parsed.where(in_range).select(F.col(key), "label", array_to_vector(dense).alias("_dense"))
    return VectorAssembler(inputCols=["_dense"], outputCol=output).transform(rows).drop("_dense")
