"""Exact arithmetic for quantities and monetary values, which remain decimals until output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of ``value``, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Dividing high-precision decimals directly would round the quotient to six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``, returning ``low`` for nulls."""
    return least(greatest(value, lit(low)), lit(high))


def median_of_three(a: Column, b: Column, c: Column) -> Column:
    """Return the median of three values, which is robust to a single outlier."""
    return clamp(a, least(b, c), greatest(b, c))


def floor_quotient(numerator: Column, denominator: Column) -> Column:
    """Perform exact floor division. The denominator must be positive."""
    return call_function("div", numerator - pmod(numerator, denominator), denominator)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient half away from zero. The denominator must be positive."""
    magnitude = call_function(
        "div", F.abs(numerator) * 2 + denominator, denominator * 2
    )
    return when(numerator < 0, -magnitude).otherwise(magnitude)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for use in notebooks and dashboards."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
