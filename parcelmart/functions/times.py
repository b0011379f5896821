"""Date and time expressions for local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

SECONDS_PER_DAY = 86_400

# Sentinel expiry date for current versions.
END_OF_TIME = "DATE '9999-12-31'"

_PERIOD_UNITS = {"MONTHLY": "month", "QUARTERLY": "quarter", "YEARLY": "year"}


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def date_key(day: str) -> str:
    """Convert a date or timestamp to an integer key in yyyyMMdd format."""
    return f"year({day}) * 10000 + month({day}) * 100 + day({day})"


def is_weekend(day: str) -> str:
    return f"dayofweek({day}) IN (1, 7)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, negative if `end` is earlier."""
    return f"CAST({end} - {start} AS bigint)"


def minutes_between(start: str, end: str) -> str:
    """Return the whole minutes from `start` to `end`, truncated toward zero."""
    return f"({seconds_between(start, end)} DIV 60)"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to integer epoch seconds for sorting and bucketing."""
    return seconds_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)


def date_from_epoch_seconds(seconds: str) -> str:
    """Convert an `epoch_seconds` value to a date."""
    return f"date_from_unix_date(int(floor({seconds} / {SECONDS_PER_DAY})))"


def explode_periods(day: str, *date_types: str) -> str:
    """Generate one (date_type, date_value) row per period type, with the start date of the period containing `day`."""
    period_starts = {"DAILY": day} | {
        name: f"trunc({day}, '{unit}')" for name, unit in _PERIOD_UNITS.items()
    }
    stack_args = ", ".join(
        f"'{date_type}', {period_starts[date_type]}" for date_type in date_types
    )
    return f"stack({len(date_types)}, {stack_args}) AS (date_type, date_value)"
