"""Safe numeric parsing and arithmetic for dirty data. These expressions never raise, with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "NaN", "1d" and "0x1p3", so validate first. Possessive quantifiers keep matching linear.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinities; never null. Uses comparisons to allow predicate pushdown."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse decimal text as a finite double, ignoring surrounding spaces; return null for anything else."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an ``int`` or ``bigint``, ignoring surrounding spaces; return null for "1.0", invalid text or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero; return null if the number is not finite or overflows a 32-bit integer."""
    return F.when((number > -(2.0**31) - 1) & (number < 2.0**31), number.cast("int"))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round down to the nearest multiple of ``step``, preserving the input type."""
    remainder = number % step
    return number - remainder - F.when(remainder < 0, step).otherwise(0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sample_std(number: Column) -> Column:
    """Compute the sample standard deviation: exactly 0 for a constant column and null for fewer than two values.

    Merging partial moments can leave a rounding error of 1e-15 for a constant column, which a scaler would amplify.
    """
    is_constant = (F.count(number) > 1) & (F.min(number) == F.max(number))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(number))


def total(counts: Column) -> Column:
    """Sum the counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))
