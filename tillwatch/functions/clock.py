"""Parse, format and bucket timestamps in UTC.

Calendar fields are derived from epoch seconds, so no result depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from tillwatch.functions.basic import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
MONTH = 30 * DAY

MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a date with an optional time, fractional seconds and zone offset (default UTC).

    Any other format returns null, including the looser forms that a plain cast would accept.
    """
    text = as_column(text)
    zoned_text = (
        when(text.rlike(rf"\A{_DATE}[ T]{_TIME}{_FRACTION}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE}[ T]{_TIME}{_FRACTION}{_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_DATE}\z"), concat(text, lit(" 00:00:00Z")))
    )
    return zoned_text.try_cast("timestamp")


def parse_utc(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for any other format."""
    text = as_column(text)
    zoned_text = when(text.rlike(rf"\A{_DATE} {_TIME}\z"), concat(text, lit("Z")))
    return zoned_text.try_cast("timestamp")


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    fields = (
        utc_hour(timestamp),
        pmod(epoch_period(timestamp, MINUTE), lit(60)),
        pmod(unix_seconds(timestamp), lit(60)),
    )
    time = concat_ws(":", *(lpad(field.cast("string"), 2, "0") for field in fields))
    return concat(utc_date(timestamp).cast("string"), lit(" "), time)


def epoch_period(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of periods of the given length since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(epoch_period(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the hour in UTC, from 0 to 23."""
    return pmod(epoch_period(timestamp, HOUR), lit(24)).cast("int")


def weekday_from_sunday(timestamp: ColumnOrName) -> Column:
    """Return the day of the week in UTC, from 1 for Sunday to 7 for Saturday."""
    return dayofweek(utc_date(timestamp))


def weekday_from_monday(timestamp: ColumnOrName) -> Column:
    """Return the day of the week in UTC, from 0 for Monday to 6 for Sunday."""
    return weekday(utc_date(timestamp))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the UTC date."""
    return date_sub(utc_date(timestamp), weekday_from_monday(timestamp))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, after flooring each to a whole second."""
    return unix_seconds(end) - unix_seconds(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def seconds_before(timestamp: ColumnOrName, seconds: int) -> Column:
    """Subtract elapsed seconds from a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) - seconds * MICROS_PER_SECOND)


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight UTC."""
    return timestamp_seconds(epoch_period(timestamp, DAY) * DAY)
