"""Column names, table schemas and time series specifications."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime

PAIR = "currency_pair"
TIME = "bar_time"
OPEN = "open_price"
HIGH = "high_price"
LOW = "low_price"
CLOSE = "close_price"
VOLUME = "volume"
BAR_ID = "bar_id"
RECEIVED = "received_at"
FILE_PATH = "file_path"

PRICES = (OPEN, HIGH, LOW, CLOSE)
VALUES = (*PRICES, VOLUME)
BAR_COLUMNS = (PAIR, TIME, *VALUES)

# The vendor file header, and the names of its raw string columns before casting.
HEADER = ("Time", "Open", "High", "Low", "Close", "Volume")
TEXT_COLUMNS = (
    "time_text",
    "open_text",
    "high_text",
    "low_text",
    "close_text",
    "volume_text",
)

# Tables written by other tools often use the lowercased vendor header as column names.
SHORT_NAMES = dict(zip((name.lower() for name in HEADER), (TIME, *VALUES)))

# The major pairs, in priority order for routing a file that matches more than one.
MAJOR_PAIRS = ("EURUSD", "USDJPY", "AUDUSD", "GBPUSD", "USDCAD")

# Rankings start here so that 2020 volatility does not dominate them; also the training cutoff.
CUTOFF = datetime(2021, 1, 1, tzinfo=UTC)

_PRICE_FIELDS = ", ".join(f"{name} float" for name in PRICES)
CLEANED_SCHEMA = f"{PAIR} string, {TIME} timestamp, {_PRICE_FIELDS}, {VOLUME} float"
RESAMPLED_SCHEMA = f"{PAIR} string, {TIME} timestamp, {_PRICE_FIELDS}, {VOLUME} double"
DELIVERED_SCHEMA = f"{BAR_ID} bigint, {CLEANED_SCHEMA}, {RECEIVED} timestamp"
REVISION_SCHEMA = (
    f"revision_id bigint, {CLEANED_SCHEMA}, withdrawn boolean, sent_at timestamp"
)
STAGED_ARCHIVE_SCHEMA = f"{FILE_PATH} string, modified_at timestamp, file_text string"


@dataclass(frozen=True)
class Series:
    """Specification of how a table is partitioned into time series.

    Rows with a null timestamp or any null key belong to no series.

    Attributes:
        keys: Columns that identify a series.
        time: Timestamp column that orders the series, read at second precision.
        step: Minimum interval between consecutive bars in seconds, used to size units of work.
        sequence: Optional integer column that breaks ties between rows with the same timestamp.
        unique: Whether rows are known to be unique by keys and time, so operators can skip a check.
    """

    keys: tuple[str, ...] = (PAIR,)
    time: str = TIME
    step: int = 60
    sequence: str | None = None
    unique: bool = False

    @property
    def instant(self) -> list[str]:
        """The key and time columns that identify a single point in a series."""
        return [*self.keys, self.time]

    def deduplicated(self) -> Series:
        """Return a copy describing this series after deduplication by keys and time."""
        return replace(self, sequence=None, unique=True)

    def split_by(self, *keys: str) -> Series:
        """Return a copy further partitioned by ``keys``."""
        return replace(self, keys=(*self.keys, *keys))


MINUTELY = Series(step=60)
DELIVERED = Series(step=60, sequence=BAR_ID)
REVISIONS = Series(step=60, sequence="revision_id")
HOURLY = Series(step=3_600)
DAILY = Series(step=86_400)


def minute_series(columns: list[str]) -> Series:
    """Return the minute bar series, with ``bar_id`` as the sequence column if present."""
    return DELIVERED if BAR_ID in columns else MINUTELY
