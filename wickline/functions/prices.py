"""Price metrics computed from a single OHLCV bar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least

from wickline.functions.numbers import finite_or_null, is_positive, safe_divide
from wickline.schema import CLOSE, HIGH, LOW, OPEN, VALUES


def finite_values() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces NaN and infinite OHLCV values with null."""
    return {name: finite_or_null(name) for name in VALUES}


def swing() -> Column:
    """Return the high-low range as a fraction of the high; null if either is null or non-finite."""
    return 1 - safe_divide(finite_or_null(LOW), finite_or_null(HIGH))


def open_close_ratio() -> Column:
    """Return open divided by close, so the largest values indicate the largest price drops."""
    return safe_divide(finite_or_null(OPEN), finite_or_null(CLOSE))


def has_valid_range() -> Column:
    """Check that low and high are finite and positive, and that low does not exceed high."""
    return is_positive(LOW) & is_positive(HIGH) & (col(LOW) <= col(HIGH))


def body_top() -> Column:
    """Return the larger of open and close; null only if both are null or non-finite."""
    return greatest(finite_or_null(OPEN), finite_or_null(CLOSE))


def body_bottom() -> Column:
    """Return the smaller of open and close; null only if both are null or non-finite."""
    return least(finite_or_null(OPEN), finite_or_null(CLOSE))
