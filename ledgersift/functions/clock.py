"""Expressions for time-of-day strings and day numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

# H:M:S, one or two ASCII digits each. Unlike `$`, `\z` rejects a trailing newline.
_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_valid_time(time_col: str = "txn_time") -> Column:
    """Return whether the string is a valid time of day, or null for null input."""
    return F.col(time_col).rlike(_TIME_PATTERN)


def extract_hour(time_col: str = "txn_time") -> Column:
    """Return the hour (0 to 23), or null if the time is invalid."""
    return F.when(
        is_valid_time(time_col), F.substring_index(time_col, ":", 1).try_cast("int")
    )


def night_flag(hour: Column) -> Column:
    """Return 1 from 22:00 until 06:00, otherwise 0. A null hour returns 0."""
    return F.when(hour.isin(*NIGHT_HOURS), 1).otherwise(0)


def moment(day_col: str = "txn_date", time_col: str = "txn_time") -> Column:
    """Return seconds since the start of day 0, or null if the day is missing or the time is invalid."""
    hours = F.substring_index(time_col, ":", 1).try_cast("int")
    minutes = F.substring_index(F.substring_index(time_col, ":", 2), ":", -1).try_cast(
        "int"
    )
    seconds = F.substring_index(time_col, ":", -1).try_cast("int")
    seconds_since_midnight = F.when(
        is_valid_time(time_col), hours * 3600 + minutes * 60 + seconds
    )
    return F.col(day_col).cast("long") * SECONDS_PER_DAY + seconds_since_midnight
