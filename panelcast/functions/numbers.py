"""Numeric parsing and cleanup. Throughout the library, missing numbers are null, never NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators to avoid division by zero.
EPSILON = 1e-9

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal numbers.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring leading and trailing spaces. Return null for invalid input."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spark treats NaN as the largest value, whereas aggregates skip nulls."""
    return F.nanvl(number, F.lit(None).cast("double"))


def snap_to_zero(number: Column, tolerance: float = 1e-12) -> Column:
    """Round near-zero values to 0 so that floating-point error is not mistaken for a directional signal."""
    return F.when(F.abs(number) < tolerance, 0.0).otherwise(number)
