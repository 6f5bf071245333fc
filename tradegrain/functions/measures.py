"""Column expressions for weights and values. None of them depends on the session's ANSI setting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, try_divide, when


def is_finite(measure: Column | str) -> Column:
    """Check whether a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(measure) < math.inf


def positive_or_null(measure: Column) -> Column:
    """Return the measure if it is finite and positive, otherwise null."""
    return when((measure > 0) & (measure < math.inf), measure)


def null_to_zero(measure: Column | str) -> Column:
    """Replace null with zero. Unlike ``fillna``, this preserves NaN."""
    return coalesce(measure, lit(0))


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_where(condition: Column, measure: str) -> Column:
    """Sum a measure over the rows that match a condition, returning zero if there are none."""
    return null_to_zero(F.sum(when(condition, col(measure))))


def gap_index(exported: Column | str, imported: Column | str) -> Column:
    """Compute ``(e - i) / (e + i)`` with null as zero: 1 if only the exporter reports, -1 if only the importer does.

    Division by zero follows floating-point rules: NaN for 0/0, otherwise an infinity with the numerator's sign.
    """
    difference = null_to_zero(exported) - null_to_zero(imported)
    total = null_to_zero(exported) + null_to_zero(imported)
    return coalesce(try_divide(difference, total), difference * math.inf)


def clamp(measure: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the measure to ``[low, high]``, preserving nulls."""
    return when(measure < low, low).when(measure > high, high).otherwise(measure)


def clamped_exp(exponent: Column) -> Column:
    """Compute the exponential, clamping the exponent to avoid double overflow and underflow."""
    return exp(clamp(exponent, -700.0, 700.0))


def max_where(condition: Column, measure: str) -> Column:
    """Return the maximum of a measure over the rows that match a condition, or null if there are none."""
    return F.max(when(condition, col(measure)))
