"""Strict number parsing for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.util import as_col

# A finite decimal: optional sign, digits with an optional point, exponent.
DECIMAL_REGEX = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A decimal integer with an optional sign and nothing else.
INTEGER_REGEX = r"^[+-]?\d+\z"


def parse_decimal(text) -> Column:
    """The value of a finite decimal number as a double, else NULL.

    ``NaN``, infinities, comma decimals, empty and other text give NULL.
    """
    c = as_col(text)
    v = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_REGEX) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_int32(text) -> Column:
    """A 32-bit signed decimal integer, else NULL (spaces and fractions fail)."""
    c = as_col(text)
    return F.when(c.rlike(INTEGER_REGEX), c.try_cast("int"))


def parse_int64(text) -> Column:
    """A 64-bit signed decimal integer, else NULL."""
    c = as_col(text)
    return F.when(c.rlike(INTEGER_REGEX), c.try_cast("bigint"))
