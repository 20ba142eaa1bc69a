"""Durations, UTC timestamp arithmetic and the trading calendar.

All calculations use Unix epoch time, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    least,
    lit,
    pmod,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from wickline.functions.numbers import as_column
from wickline.schema import RECEIVED, TIME

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Supported lookback units.
UNIT_SECONDS = {"minutes": MINUTE, "hours": HOUR, "days": DAY, "weeks": WEEK}

# Bar timestamp format used by vendors.
TIME_PATTERN = "yyyy.MM.dd HH:mm"
_TIME_REGEX = r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}\z"

# The market opens on Sunday at 22:00 UTC and trades for five days. 1970-01-04 was a Sunday.
_WEEK_OPEN_OFFSET = 3 * DAY + 22 * HOUR
_TRADING_WEEK_SECONDS = 5 * DAY

# A trading date ends at 17:00 in New York.
_MARKET_ZONE = "America/New_York"
_DAY_CLOSE_OFFSET = 17 * HOUR

# Excel serial dates count days from 1899-12-30; this is the serial date of 1970-01-01.
_UNIX_EPOCH_EXCEL_SERIAL = 25_569
# The first second of year 1 and the last of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(size: int, unit: str) -> int:
    """Convert ``size`` minutes, hours, days or weeks of elapsed time to seconds."""
    if unit not in UNIT_SECONDS:
        raise ValueError(
            f"Unknown unit {unit!r}; use one of {', '.join(UNIT_SECONDS)}."
        )
    if not isinstance(size, Integral) or size < 0:
        raise ValueError(
            f"A lookback is a whole number that is not negative, got {size!r}."
        )
    return int(size) * UNIT_SECONDS[unit]


def instant(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains ``time``."""
    return floor(unix_seconds(time) / seconds)


def is_period_boundary(time: Column | str, seconds: int) -> Column:
    """Check whether ``time`` is at the start of an epoch-aligned period of length ``seconds``."""
    return pmod(unix_seconds(time), lit(seconds)) == 0


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``time``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(time, HOUR), lit(24)).cast("int")


def from_utc_clock(reading: Column | str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` value to a timestamp, interpreting it as UTC."""
    return timestamp_seconds(
        (as_column(reading) - expr(_EPOCH_NTZ)).cast("decimal(18,6)")
    )


def to_utc_clock(time: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` value in UTC."""
    return expr(_EPOCH_NTZ) + unix_micros(time) * expr("INTERVAL '0.000001' SECOND")


def parse_time(text: Column | str) -> Column:
    """Parse a valid UTC timestamp that exactly matches :data:`TIME_PATTERN`; otherwise return null."""
    text = as_column(text)
    iso_text = concat(replace(text, lit("."), lit("-")), lit(":00Z"))
    return when(text.rlike(_TIME_REGEX), iso_text.try_cast("timestamp"))


def format_time(time: Column | str) -> Column:
    """Format a timestamp in UTC using :data:`TIME_PATTERN`."""
    iso_minute = substring(to_utc_clock(time).cast("string"), 1, len(TIME_PATTERN))
    return replace(iso_minute, lit("-"), lit("."))


def from_day_count(days: Column | str) -> Column:
    """Convert an Excel serial date to a timestamp, to the nearest minute; null outside years 1-9999."""
    minutes = F.round(as_column(days).try_cast("double") * (DAY // MINUTE))
    seconds = minutes * MINUTE - _UNIX_EPOCH_EXCEL_SERIAL * DAY
    return timestamp_seconds(
        when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds).cast("long")
    )


def trading_date(time: Column | str) -> Column:
    """Return the trading date, which rolls over to the next day at 17:00 New York time."""
    return utc_date(
        add_seconds(from_utc_timestamp(time, _MARKET_ZONE), DAY - _DAY_CLOSE_OFFSET)
    )


def trading_seconds(time: Column | str) -> Column:
    """Return cumulative seconds excluding weekend closures; differences give elapsed trading time."""
    since_first_open = unix_seconds(time) - _WEEK_OPEN_OFFSET
    seconds_this_week = least(
        pmod(since_first_open, lit(WEEK)), lit(_TRADING_WEEK_SECONDS)
    )
    return floor(since_first_open / WEEK) * _TRADING_WEEK_SECONDS + seconds_this_week


def arrived_late(allowed_seconds: int = HOUR) -> Column:
    """Check whether a row was received more than ``allowed_seconds`` after its bar's timestamp."""
    return col(RECEIVED) > add_seconds(TIME, allowed_seconds)
