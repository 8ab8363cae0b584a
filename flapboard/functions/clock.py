"""Date and time helpers for ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` are avoided because they convert through the session time zone
and return incorrect results around its daylight saving time (DST) transitions.
"""

from collections.abc import Collection
from datetime import date, datetime, timezone
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    lit,
    minute,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

LOCAL_TIMEZONE = "Europe/Brussels"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp.

    Returns null outside the years 1 to 9999, which also rejects most values given in milliseconds.
    """
    valid_seconds = when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    return timestamp_add("SECOND", valid_seconds, expr(_EPOCH))


def to_local(utc_timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to the rail network's local time."""
    return convert_timezone(lit("UTC"), lit(LOCAL_TIMEZONE), utc_timestamp)


def to_utc(local_timestamp: Column | str) -> Column:
    """Convert the rail network's local time to UTC, using the earlier instant if ambiguous."""
    return convert_timezone(lit(LOCAL_TIMEZONE), lit("UTC"), local_timestamp)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def epoch_minute(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to minutes since the Unix epoch, rounded down."""
    days = unix_date(to_date(timestamp)).cast("bigint")
    return (days * 24 + hour(timestamp)) * 60 + minute(timestamp)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries from ``start`` to ``end``; negative if ``end`` is earlier."""
    return epoch_minute(end) - epoch_minute(start)


def is_on_dates(column: str, days: Collection[str]) -> Column:
    """Check whether ``column`` falls on any given ISO date, using ranges for predicate pushdown."""
    indexed_dates = enumerate(sorted(set(map(date.fromisoformat, days))))
    range_predicates = []
    for _, consecutive in groupby(
        indexed_dates, lambda pair: pair[1].toordinal() - pair[0]
    ):
        dates = [day for _, day in consecutive]
        range_predicates.append(
            f"{column} >= DATE '{dates[0]}' AND {column} < DATE '{dates[-1]}' + 1"
        )
    return expr(" OR ".join(range_predicates) or "false")
