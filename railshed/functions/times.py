"""Date and local timestamp expressions, independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railshed.functions.columns import ColumnOrName, as_column

# A plain cast would also accept date-only strings, surrounding whitespace and time zone suffixes.
LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?\z"


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with optional fractional seconds; return null for any other format."""
    text = as_column(text)
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def service_date(text: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp string, or null if it cannot be parsed."""
    return parse_local_time(text).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    day = as_column(day).cast("date")
    return F.date_sub(day, F.weekday(day))
