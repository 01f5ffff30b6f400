"""Exchange-local timestamp helpers. They never use the session time zone, so DST changes do not affect results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamp formats: d/M/yyyy H:m as a full match, and yyyy-MM-dd HH:mm as a prefix.
_DAY_FIRST_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{1,2})\z"
)
_YEAR_FIRST_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"

# Using the earliest valid timestamp as the epoch keeps durations non-negative, so truncation always rounds down.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_day_first_timestamp(column: str) -> Column:
    """Parse a minute-feed timestamp such as '2/4/2024 8:05', returning null if it is malformed or invalid."""
    # One regex both validates and reorders: malformed input matches the second branch, leaving only the separators.
    return F.regexp_replace(
        column, f"{_DAY_FIRST_PATTERN}|^(?s).*", "$3-$2-$1 $4"
    ).try_cast("timestamp_ntz")


def parse_year_first_timestamp(column: str) -> Column:
    """Parse the first 16 characters of an hourly-feed timestamp, ignoring any trailing seconds or time zone."""
    return F.regexp_extract(column, _YEAR_FIRST_PATTERN, 0).try_cast("timestamp_ntz")


def to_epoch_minutes(timestamp: Column | str, step: Column | int = 1) -> Column:
    """Convert ``timestamp`` to minutes since 0001-01-01, rounded down to a multiple of ``step``."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.floor((timestamp - F.expr(_EPOCH)).cast("bigint") / (60 * step)) * step


def from_epoch_minutes(epoch_minutes: Column | str) -> Column:
    """Convert minutes since 0001-01-01 to a timestamp."""
    return F.timestamp_add("MINUTE", epoch_minutes, F.expr(_EPOCH))


def interval_start(timestamp: Column | str, minutes: Column | int) -> Column:
    """Truncate ``timestamp`` to the start of its interval. Intervals that evenly divide a day align to midnight."""
    return from_epoch_minutes(to_epoch_minutes(timestamp, minutes))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return interval_start(timestamp, 60)
