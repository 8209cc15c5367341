"""Rounding, number parsing and formatting, and row-wise arithmetic."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def rounded(value: Column, places: int) -> Column:
    """Round with halves to even. Unlike ``bround`` this builds no decimal object per value."""
    scale = 10.0**places
    return normalise_negative_zero(rint(value * scale) / scale)


def normalise_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0; the two compare equal but print differently."""
    return value + 0.0


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for words, 'NaN', exponents and thousands separators."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def format_money(amount: Column, null_value: str) -> Column:
    """Format an amount with exactly two decimal places, or return ``null_value`` if it is null."""
    return when(amount.isNull(), null_value).otherwise(format_string("%.2f", amount))


def row_sum(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, values)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = row_sum(coalesce(value, lit(0.0)) for value in values)
    return try_divide(total, row_sum(value.isNotNull().cast("int") for value in values))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def to_feature_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return array(*[col(name).cast("double") for name in columns])
