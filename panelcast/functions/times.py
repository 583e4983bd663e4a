"""UTC timestamp arithmetic, independent of the session time zone and the system clock."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Inclusive range of epoch seconds for the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Long enough to cover that entire range; longer windows would overflow.
MAX_WINDOW_DAYS = 4_000_000


def to_micros(interval: timedelta) -> int:
    """Convert an interval to microseconds."""
    return interval // timedelta(microseconds=1)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    if interval <= timedelta(0):
        raise ValueError(f"The interval must be positive, not {interval}.")
    ts_micros = F.unix_micros(ts)
    return F.timestamp_micros(ts_micros - F.pmod(ts_micros, F.lit(to_micros(interval))))


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are rejected, as they depend on the local time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone.")
    return to_micros(dt - EPOCH)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def window_start(end: Column, window_days: Column) -> Column:
    """Return the timestamp ``window_days`` 24-hour days before ``end``."""
    clamped_days = F.greatest(F.least(window_days, F.lit(MAX_WINDOW_DAYS)), F.lit(-1))
    return F.timestamp_micros(F.unix_micros(end) - clamped_days * to_micros(DAY))


def in_window(end: datetime, window_days: int) -> Column:
    """Check that ``ts`` is within ``window_days`` before ``end``, inclusive. Supports Parquet predicate pushdown."""
    return F.col("ts").between(
        window_start(timestamp_lit(end), F.lit(window_days)), timestamp_lit(end)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a time zone. Return null for invalid input."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp. Return null for invalid input."""
    seconds = text.try_cast("bigint")
    return F.timestamp_seconds(F.when(seconds.between(*EPOCH_SECONDS_RANGE), seconds))
