"""UTC date and hour expressions that use epoch arithmetic, so results are independent of the session time zone.

An *epoch hour* is the number of whole hours since the Unix epoch. Consecutive hours differ by one, even at midnight.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY

# Range limit of a nanosecond timestamp (years 1677 to 2262). Larger values mean the source used a different unit.
MAX_EPOCH_SECONDS = 9_223_372_036

# Faulty clocks can produce any of 213,000 dates. Partitioning by `day_bucket` caps the partition count at this value.
DAY_BUCKETS = 2048


def to_event_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null if out of range."""
    return when(
        epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        timestamp_seconds(epoch_seconds),
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the epoch hour containing a timestamp."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def epoch_hour_to_date(hour: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return date_from_unix_date(floor(hour / HOURS_PER_DAY).cast("int"))


def hour_of_day(hour: Column) -> Column:
    """Return the UTC hour of day (0-23) of an epoch hour."""
    return pmod(hour, lit(HOURS_PER_DAY)).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_hour_to_date(epoch_hour(timestamp))


def day_bucket(day: Column) -> Column:
    """Return the epoch day modulo `DAY_BUCKETS`. Only dates more than five years apart share a bucket."""
    return pmod(unix_date(day), lit(DAY_BUCKETS)).alias("day_slot")


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day (0-23) of a timestamp."""
    return hour_of_day(epoch_hour(timestamp))


def is_weekend(day: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5


def write_timestamp(now: datetime | None = None) -> Column:
    """Return a single timestamp for all rows in a write: ``now`` if given, otherwise the write's start time."""
    return current_timestamp() if now is None else lit(now)
