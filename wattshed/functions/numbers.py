"""Helpers for finite values, numeric parsing and decimal arithmetic on doubles.

Thresholds are specified in decimal, and floating-point error shifts them: ``60.1 - 60`` exceeds ``0.1``. Computing
each threshold in decimal, once per row of the small lookup table, lets the large table use plain comparisons.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"

# Pairs of decimal types, one low-precision and one high-precision, that Spark can multiply without rounding.
PRODUCT_DECIMAL_TYPES = (
    ("decimal(14,6)", "decimal(23,20)"),
    ("decimal(25,17)", "decimal(12,8)"),
)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def ratio_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def decimal_sum(left: Column, right: Column) -> Column:
    """Add as decimals and return the nearest double. Falls back to double addition on decimal overflow."""
    exact_sum = left.try_cast("decimal(36,18)") + right.try_cast("decimal(36,18)")
    return F.coalesce(exact_sum.cast("double"), left + right)


def decimal_product(left: Column, right: Column, places: int | None = None) -> Column:
    """Multiply as decimals and return the nearest double, first rounding half to even if ``places`` is given.

    Falls back to double multiplication if the operands do not fit any of the supported decimal type pairs.
    """

    def round_to_double(product: Column) -> Column:
        return (product if places is None else F.bround(product, places)).cast("double")

    exact_products = []
    for left_type, right_type in PRODUCT_DECIMAL_TYPES:
        left_decimal = left.try_cast(left_type)
        right_decimal = right.try_cast(right_type)
        is_lossless = (left_decimal.cast("double") == left) & (
            right_decimal.cast("double") == right
        )
        exact_products.append(
            F.when(is_lossless, round_to_double(left_decimal * right_decimal))
        )
    return F.coalesce(*exact_products, round_to_double(left * right))


def sample_stddev(value: Column) -> Column:
    """Compute a group's sample standard deviation, returning exactly 0 if it has multiple values and all are equal."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain Spark cast would also accept "NaN", "1d" and "0x1p3"."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
