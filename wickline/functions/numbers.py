"""Column expressions for parsing and validating numeric values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

_DECIMAL_PATTERN = r"[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(inity)?)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return true for finite numbers greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def is_decimal(text: Column | str) -> Column:
    """Check whether a string is a decimal number, allowing a sign, an exponent and space padding."""
    return as_column(text).rlike(rf"\A *{_DECIMAL_PATTERN} *\z")


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string to the nearest 32-bit float; return null for any other input."""
    return when(is_decimal(text), as_column(text).try_cast("float"))


def parse_number(text: Column | str) -> Column:
    """Parse like :func:`parse_decimal`, but also accept ``NaN``, ``Inf`` and ``Infinity``.

    A cast alone would also accept Java literals such as ``1.5f`` and ``0x1p3``.
    """
    text = as_column(text)
    return when(
        text.rlike(rf"\A *({_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}) *\z"),
        text.try_cast("float"),
    )
