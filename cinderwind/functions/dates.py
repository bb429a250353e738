"""Strict date parsing and UTC calendar arithmetic. Malformed input parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from cinderwind.functions.numbers import ColumnOrName, to_column

SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Epoch seconds of 0001-01-01 and 10000-01-01, the bounds of the valid timestamp range.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800

# Meteorological seasons of the northern hemisphere, by month.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict, zero-padded ``yyyy-MM-dd`` format."""
    text = to_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text).try_cast("date")


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date, ignoring any time of day that follows."""
    return parse_date(substring(text, 1, 10))


def parse_timestamp(text: ColumnOrName, allow_date_only: bool = False) -> Column:
    """Parse strict ``yyyy-MM-ddTHH:mm:ss`` as UTC, optionally accepting a date-only value as midnight."""
    text = to_column(text)
    parsed = when(text.rlike(rf"\A{_DATE}T{_TIME}\z"), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )
    return (
        coalesce(parsed, utc_midnight(parse_date(text))) if allow_date_only else parsed
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, truncating fractional seconds; null outside the years 1 to 9999."""
    whole_seconds = to_column(seconds).try_cast("long")
    return timestamp_seconds(
        when(whole_seconds.between(_FIRST_SECOND, _END_SECOND - 1), whole_seconds)
    )


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    return unix_micros(timestamp) / 1e6


def utc_midnight(date: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / 3600).cast("int")


def hhmm_minutes(text: ColumnOrName) -> Column:
    """Convert an HHMM time, such as ``0130`` or ``130.0``, to minutes since midnight."""
    text = to_column(text)
    hhmm = when(text.rlike(r"\A\d{1,4}(?:\.0)?\z"), substring_index(text, ".", 1)).cast(
        "int"
    )
    return when((hhmm < 2400) & (hhmm % 100 < 60), hhmm - (hhmm / 100).cast("int") * 40)


def month_to_season(month: ColumnOrName, default: str | None = None) -> Column:
    """Map a month number to its northern-hemisphere season, or ``default`` if the month is null."""
    month = to_column(month)
    season_cases = [
        when(month.isin(*months), season) for season, months in SEASONS.items()
    ]
    return coalesce(*season_cases, lit(default))
