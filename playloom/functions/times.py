"""UTC date and timestamp helpers, computed from epoch values so that they don't depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_extract,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MICROS_PER_SECOND = 1_000_000
_START_OF_YEAR_10000 = 253_402_300_800

_CLIENT_TIME_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|([+-](?:[01][0-9]|2[0-3]):[0-5][0-9]))?\z"
)


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int"))


def utc_date(time: Column) -> Column:
    return _epoch_seconds_to_date(unix_seconds(time))


def in_date_range(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows Parquet predicate pushdown."""
    start, end = (
        (day - date(1970, 1, 1)).days * DAY_SECONDS for day in (start_date, end_date)
    )
    return (time >= timestamp_seconds(lit(start))) & (
        time < timestamp_seconds(lit(end + DAY_SECONDS))
    )


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(time)
    return timestamp_seconds(seconds - pmod(seconds, lit(HOUR_SECONDS)))


def utc_month(seconds: Column) -> Column:
    """Format epoch seconds as ``YYYY-MM``, returning null before 1970 and after 9999."""
    in_range = (seconds >= 0) & (seconds < _START_OF_YEAR_10000)
    return when(
        in_range, substring(_epoch_seconds_to_date(seconds).cast("string"), 1, 7)
    )


def utc_text(time: Column) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, such as ``2026-03-08T09:24:04.476000+00:00``."""
    second_of_day = pmod(unix_seconds(time), lit(DAY_SECONDS))
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(time).cast("string"),
        floor(second_of_day / HOUR_SECONDS),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
        pmod(unix_micros(time), lit(MICROS_PER_SECOND)),
    )


def client_time_micros(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]`` into epoch microseconds, returning null if invalid.

    Timestamps without a zone are treated as UTC. The offset is applied manually because Spark rejects offsets beyond
    18 hours.
    """
    local_time = nullif(regexp_extract(text, _CLIENT_TIME_PATTERN, 1), lit(""))
    offset = regexp_extract(text, _CLIENT_TIME_PATTERN, 2)
    minutes = substring(offset, 2, 2).try_cast("bigint") * 60 + substring(
        offset, 5, 2
    ).try_cast("bigint")
    offset_minutes = coalesce(
        when(offset.startswith("-"), -minutes).otherwise(minutes), lit(0)
    )
    return (
        unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
        - offset_minutes * 60 * MICROS_PER_SECOND
    )
