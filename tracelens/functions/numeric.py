"""Numeric helpers: missing-value tests, percentages, number patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. ``$`` alone would also match before
# a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$(?![\s\S])"
# An integer as text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$(?![\s\S])"


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(c: Column, dtype: DataType) -> Column:
    """True where the value is null, or NaN in a floating-point column."""
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(c: Column, dtype: DataType) -> Column:
    """The value, with NaN turned into null for floating-point columns."""
    if is_floating(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def percentage(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded half away from zero; null if undefined."""
    return F.round(F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double")), digits)


def shortest_decimal_text(c: Column) -> Column:
    """A double in the fewest decimal digits that read back as the same number,
    without an exponent and with at least one fraction digit (0.25, 256.0).

    Spark's own text has these digits; where it has an exponent, the point is
    moved by it. NaN and infinities keep Spark's text.
    """
    text = c.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]", ""), "0+$", "")
    point = F.substring_index(text, "E", -1).try_cast("int") + 1  # digits before the point
    size = F.length(digits)
    moved = F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)) \
        .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size), F.lit(".0"))) \
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size)))
    return F.when(text.contains("E"), F.concat(sign, moved)).otherwise(text)
