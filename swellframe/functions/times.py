"""SQL expressions for timestamps and periods. Timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from swellframe.functions.sql import literal, matches
from swellframe.model.times import (
    CATALOG_PERIOD_PATTERN,
    QUERY_PERIOD_PATTERN,
    TIMESTAMP_PATTERN,
    Frequency,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(time: str) -> str:
    """Convert to Unix epoch microseconds. Unlike a cast to ``timestamp``, this ignores the session time zone."""
    return f"(({time} - {_EPOCH}) DIV {_MICROSECOND})"


def from_epoch_micros(micros: str) -> str:
    """Convert Unix epoch microseconds to a timestamp."""
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def as_utc(time: str, data_type: str) -> str:
    """Convert a column of time-zone-aware timestamps, dates or timestamp strings to ``timestamp_ntz`` in UTC."""
    if data_type == "timestamp":
        return from_epoch_micros(f"unix_micros({time})")
    return (
        parse_time_text(time)
        if data_type == "string"
        else f"CAST({time} AS TIMESTAMP_NTZ)"
    )


def as_number(value: str, data_type: str) -> str:
    """Convert a coordinate to a number for computing differences: epoch microseconds for timestamps, else a double."""
    return epoch_micros(value) if data_type == "timestamp_ntz" else f"double({value})"


def parse_time_text(text: str) -> str:
    """Parse an ISO date, or a datetime with an optional zone offset, to UTC. Invalid input yields null."""
    pattern = literal(TIMESTAMP_PATTERN)
    local_time = f"try_cast(regexp_extract({text}, {pattern}, 1) AS TIMESTAMP_NTZ)"
    zone = f"regexp_extract({text}, {pattern}, 2)"
    offset = f"CAST(IF({zone} = '', '00:00', {zone}) AS INTERVAL HOUR TO MINUTE)"
    return f"IF({matches(text, TIMESTAMP_PATTERN)}, {local_time} - {offset}, NULL)"


def parse_query_period(text: str) -> str:
    """Parse a signed period such as ``-P1DT12H`` into an interval. Invalid input yields null."""
    return f"({_period(text, QUERY_PERIOD_PATTERN, (86_400, 3_600, 60, 1))} * IF(startswith({text}, '-'), -1, 1))"


def parse_catalog_period(text: str) -> str:
    """Parse the days, hours and minutes of a catalog period into an interval. Invalid input yields null."""
    return _period(text, CATALOG_PERIOD_PATTERN, (86_400, 3_600, 60))


def _period(text: str, pattern: str, seconds_per_group: tuple[int, ...]) -> str:
    seconds = " + ".join(
        f"double(concat('0', regexp_extract({text}, {literal(pattern + '$')}, {group}))) * {unit_seconds}"
        for group, unit_seconds in enumerate(seconds_per_group, start=1)
    )
    return f"IF({matches(text, pattern)}, try_multiply(INTERVAL '1' SECOND, try_cast({seconds} AS BIGINT)), NULL)"


def period_start(time: str, frequency: Frequency) -> str:
    """Truncate ``time`` to the start of its ``frequency`` period."""
    if frequency.unit == "month":
        epoch_month = f"((year({time}) - 1970) * 12 + month({time}) - 1)"
        start_month = f"{epoch_month} - pmod({epoch_month} - {frequency.origin}, {frequency.length})"
        return f"CAST(add_months(DATE '1970-01-01', {start_month}) AS TIMESTAMP_NTZ)"
    return f"({time} - {_MICROSECOND} * pmod({epoch_micros(time)} - {frequency.origin}, {frequency.length}))"
