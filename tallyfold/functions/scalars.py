"""Scalar functions for numbers, dates and feature names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A divisor this close to zero is rounding noise, and dividing by it would give a huge, meaningless ratio.
NEAR_ZERO = 1e-12


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(F.abs(number) < math.inf, number)


def safe_divide(
    numerator: Column, divisor: Column, near_zero: float = NEAR_ZERO
) -> Column:
    """Return the quotient, or null if it is not finite or the divisor is within ``near_zero`` of zero."""
    return finite_or_null(numerator / F.when(F.abs(divisor) > near_zero, divisor))


def logistic(number: Column) -> Column:
    """Apply the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-number))


def year_month(date: Column | str) -> Column:
    """Format a date as ``yyyyMM``, e.g. ``202403``."""
    return F.date_format(date, "yyyyMM")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of whole days between two dates or timestamps, ignoring daylight saving transitions."""
    return F.timestamp_diff(
        "DAY", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    ).cast("int")


def name_token(name: Column | str, index: int) -> Column:
    """Return the underscore-separated token at ``index`` (0-based, negative from the end), or null if out of range."""
    return F.try_element_at(
        F.split(name, "_"), F.lit(index + 1 if index >= 0 else index)
    )
