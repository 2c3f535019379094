"""UTC timestamp arithmetic, computed in epoch microseconds to be independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    length,
    lit,
    pmod,
    regexp_replace,
    substr,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from tailback.functions.columns import ColumnOrName, as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def micros(span: timedelta) -> int:
    return span // MICROSECOND


def format_interval(span: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and time windows."""
    return f"{span // MILLISECOND} milliseconds"


def shift_time(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding an interval would count days in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + micros(span))


def period_index(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``span`` that contains the timestamp."""
    return floor_div(unix_micros(timestamp), micros(span))


def floor_time(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Round a timestamp down to an epoch-aligned multiple of ``span``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(span))))


def ceil_time(timestamp: ColumnOrName, span: timedelta) -> Column:
    """Round a timestamp up to an epoch-aligned multiple of ``span``."""
    return floor_time(shift_time(timestamp, span - MICROSECOND), span)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string, defaulting to UTC if it has no offset. Return null for any other input.

    A plain cast would use the session time zone and assign today's date to a time-only string.
    """
    text = as_column(text)
    padding = substr(lit("0000-00-00T00:00:00"), length(text) + 1)
    normalized = (
        when(text.rlike(rf"\A{_DATE}{_MINUTES}{_SECONDS}{_ZONE}\z"), text)
        .when(
            text.rlike(rf"\A{_DATE}(?:{_MINUTES}(?:{_SECONDS})?)?\z"),
            concat(text, padding, lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATE}{_MINUTES}{_ZONE}\z"),
            regexp_replace(text, _MINUTES, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")
