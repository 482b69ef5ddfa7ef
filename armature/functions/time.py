"""Calendar helpers on instants that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400
_HOUR_SECONDS = 3600


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / _HOUR_SECONDS) * _HOUR_SECONDS)


def epoch_seconds_date(seconds: Column) -> Column:
    """UTC date of a number of seconds since the epoch (fractions allowed)."""
    return F.date_from_unix_date(F.floor(seconds / _DAY_SECONDS).try_cast("int"))


def shard_date(shard: Column) -> Column:
    """A ``yyyyMMdd`` shard name as a date; NULL when it is not a valid day."""
    return F.try_to_date(shard, "yyyyMMdd")
