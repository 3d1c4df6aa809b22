"""Strict date parsing and UTC calendar arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    sequence,
    substring,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from spendloom.functions.text import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike `lit`, this supports any year, since callers may request ranges from year 1."""
    return lit(day.isoformat()).cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null if invalid. A plain cast would also accept `2024-2`."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading YYYY-MM-DD of a date or timestamp string, or return null if invalid."""
    return parse_iso_date(substring(text, 1, 10))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYYMMDD date, or return null if invalid."""
    text = as_column(text)
    iso_text = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_text.try_cast("date"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from string components, or return null if one is missing or the date is invalid."""
    text = concat_ws("-", year, month, day)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def periods_since_epoch(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add seconds to a timestamp, preserving microsecond precision."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from start to end, inclusive. A reversed range returns null, which explodes to no rows."""
    start_day = unix_date(start)
    end_day = unix_date(end)
    return when(
        start_day <= end_day,
        transform(sequence(start_day, end_day), lambda day: date_from_unix_date(day)),
    )
