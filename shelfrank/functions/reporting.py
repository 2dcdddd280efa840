"""Grouping and aggregation expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    floor,
    length,
    lit,
    unix_seconds,
    weekday,
    when,
)

_SECONDS_PER_DAY = 86_400


def power_of_two_bucket(count: Column | str) -> Column:
    """Round ``count`` down to a power of two, returning 0 if it is 0 or null."""
    count = col(count) if isinstance(count, str) else count
    return when(count > 0, F.pow(2, length(F.bin(count)) - 1)).otherwise(0).cast("long")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp_col)
    return date_sub(day, weekday(day))
