"""UTC time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period of ``seconds``."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def millis_to_timestamp(epoch_millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    millis = col(epoch_millis)
    return timestamp_millis(when(millis.between(0, _MAX_EPOCH_MILLIS), millis))
