"""Aligning and merging tables whose columns differ.

Trace exports from different firmware carry different column sets, in
different orders and sometimes different numeric widths. ``merge_by_name``
stacks them by column name: columns come in first-seen order, absent columns
are null and numeric types widen. Non-numeric clashes are reported by column
name instead of failing deep inside the union.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StructType


class TypeClashError(ValueError):
    """Two inputs give one column types that cannot be widened to one."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces stay literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    return F.col(quoted(name))


def drop_index_column(df: DataFrame, name: str = "_c0") -> DataFrame:
    """Remove the row-number column; a no-op when it is absent."""
    return df.drop(name) if name in df.columns else df


def _compatible(a: DataType, b: DataType) -> bool:
    if a == b or isinstance(a, NullType) or isinstance(b, NullType):
        return True
    return isinstance(a, NumericType) and isinstance(b, NumericType)


def check_type_clashes(frames: Sequence[tuple[str, DataFrame]]) -> None:
    """Raise ``TypeClashError`` naming every column whose types cannot widen."""
    seen: dict[str, tuple[str, DataType]] = {}
    clashes: list[str] = []
    for label, df in frames:
        for field in df.schema.fields:
            if field.name in seen and not isinstance(seen[field.name][1], NullType):
                first_label, first_type = seen[field.name]
                if not _compatible(first_type, field.dataType):
                    clashes.append(
                        f"{field.name}: {first_type.simpleString()} in {first_label}, "
                        f"{field.dataType.simpleString()} in {label}"
                    )
            else:
                seen[field.name] = (label, field.dataType)
    if clashes:
        raise TypeClashError("columns with clashing types: " + "; ".join(clashes))


def merged_column_order(frames: Sequence[DataFrame]) -> list[str]:
    """All column names in first-seen order."""
    names: list[str] = []
    for df in frames:
        for name in df.columns:
            if name not in names:
                names.append(name)
    return names


def merge_by_name(frames: Sequence[DataFrame] | Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack tables by column name, keeping duplicates.

    Columns come in first-seen order; a column missing from a table is null
    in its rows; numeric types widen (int with bigint gives bigint). Accepts
    plain DataFrames or ``(label, DataFrame)`` pairs, the label only naming
    inputs in clash messages. Names must match exactly, case included.
    """
    pairs = [f if isinstance(f, tuple) else (f"input {i}", f) for i, f in enumerate(frames)]
    if not pairs:
        raise ValueError("merge_by_name needs at least one table")
    check_type_clashes(pairs)
    names = list(dict.fromkeys(name for _, df in pairs for name in df.columns))
    # Lined up by position: a union by name would take names that differ in case for one.
    aligned = [df.select(*[col(n) if n in df.columns else F.lit(None).alias(n) for n in names]) for _, df in pairs]
    return reduce(DataFrame.union, aligned)


def pad_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add each column of ``schema`` missing from ``df`` as typed nulls, in one projection."""
    present_cols = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in present_cols]
    return df.select(*[col(c) for c in df.columns], *extra)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick and order columns by exact name."""
    return df.select(*[col(n) for n in names])


def label_first(df: DataFrame, label: str = "response") -> DataFrame:
    """Move the label column to the front; the others keep their order."""
    return df.select(col(label), *[col(c) for c in df.columns if c != label])


def with_source(df: DataFrame, source: str, column: str = "source") -> DataFrame:
    """Prefix a constant column naming where the rows came from."""
    return df.select(F.lit(source).alias(column), *[col(c) for c in df.columns])
