"""Extract UTC date and time parts from epoch seconds.

Values are computed arithmetically rather than via timestamps, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    dayofyear,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
REVIEW_PERIODS = ("review_year", "review_week", "review_hour")


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY))


def utc_year(seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds."""
    return year(utc_date(seconds))


def utc_week(seconds: Column) -> Column:
    """Return the UTC week of the year (1-53). Unlike ISO weeks, week 1 is always 1 to 7 January."""
    return ceil(dayofyear(utc_date(seconds)) / 7).cast("int")


def utc_hour(seconds: Column) -> Column:
    """Return the UTC hour of the day (0-23)."""
    return floor(pmod(seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def hour_start(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def review_periods(rated_at_col: str = "rated_at") -> dict[str, Column]:
    """Return review year, week and hour expressions keyed by column name, for use with ``withColumns``."""
    seconds = col(rated_at_col)
    return dict(
        zip(REVIEW_PERIODS, (utc_year(seconds), utc_week(seconds), utc_hour(seconds)))
    )
