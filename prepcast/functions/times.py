"""Wall-clock times. All are TIMESTAMP_NTZ, so no result depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import day, hour, lit, make_timestamp_ntz, month, when, year

from prepcast.functions.values import as_column, complex_literal

# yyyy-MM-dd HH:mm:ss with optional fractional seconds. A cast alone would also accept many other formats.
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp, returning null if it does not match ``TIME_PATTERN`` or is not a valid date and time."""
    text = as_column(text)
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def whole_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 0001-01-01. Avoids ``timestamp_diff``, which uses the session time zone."""
    return (
        as_column(timestamp) - lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    ).cast("long")


def day_name(day_of_week: Column) -> Column:
    """Return the English name of a day of the week, where Monday is 0."""
    return complex_literal(DAY_NAMES, "array<string>")[day_of_week]


def is_weekend(day_of_week: Column) -> Column:
    return day_of_week >= DAY_NAMES.index("Saturday")


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )
