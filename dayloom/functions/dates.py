"""Helpers for run dates, date folders and NTZ timestamps, independent of the session time zone."""

import re
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    timestamp_add,
    timestamp_diff,
    when,
)

from dayloom.errors import InvalidRunDate

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TOKYO_OFFSET = "INTERVAL 9 HOURS"


def parse_run_date(run_date: str | date) -> date:
    """Parse a YYYYMMDD or YYYY-MM-DD run date, or raise `InvalidRunDate`."""
    text = str(run_date)
    if not re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise InvalidRunDate(f"run date {text!r} is neither YYYYMMDD nor YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidRunDate(f"run date {text!r} is not a real date") from error


def format_folder_name(day: date) -> str:
    """Format a date as a YYYYMMDD folder name."""
    return day.isoformat().replace("-", "")


def parse_folder_date(folder: Column) -> Column:
    """Parse a YYYYMMDD folder name as a date, returning null if invalid."""
    iso_date = concat_ws(
        "-", folder.substr(1, 4), folder.substr(5, 2), folder.substr(7, 2)
    )
    return when(folder.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def date_literal(day: date) -> Column:
    """Return a DATE literal column."""
    return expr(f"DATE '{day}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal column for a naive UTC datetime."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date column's value is in `days`."""
    return col(column).isin([date_literal(day) for day in sorted(days)])


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    in_range = micros.between(-62_135_596_800_000_000, 253_402_300_799_999_999)
    return when(in_range, timestamp_add("MICROSECOND", micros, expr(_EPOCH)))


def to_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp)


def to_tokyo_date(timestamp: Column) -> Column:
    """Convert a UTC timestamp to the local date in Tokyo."""
    return (timestamp + expr(_TOKYO_OFFSET)).cast("date")
