"""Parsing and formatting of timestamps, periods and frequencies in queries and catalog entries."""

from __future__ import annotations

import datetime as dt
import re
import warnings
from dataclasses import dataclass
from typing import Any, Literal

import numpy as np
import pandas as pd
from pandas.tseries import offsets
from pandas.tseries.frequencies import to_offset

# ISO 8601 patterns, compatible with both the Python and Java regex engines.
# A date with an optional time and time zone; captures the local time and the UTC offset.
TIMESTAMP_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?|$))(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?"
# A signed period with at least one component; captures days, hours, minutes and seconds.
QUERY_PERIOD_PATTERN = r"-?P(?=T?\d)(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?"
# An archive period or forecast horizon; captures days, hours and minutes and ignores the other components.
CATALOG_PERIOD_PATTERN = (
    r"P(?:\d+Y)?(?:\d+M)?(?:(\d+)D)?T?(?:(\d+)H)?(?:(\d+)M)?(?:\d+(?:\.\d+)?S)?"
)

# Individual queries also accept weeks, fractional values and pandas shorthand such as -7D.
_NUMBER_PATTERN = r"(\d+(?:\.\d+)?)"
_ISO_PERIOD_PATTERN = rf"-?P(?=T?\d)(?:{_NUMBER_PATTERN}W)?(?:{_NUMBER_PATTERN}D)?(?:T(?:{_NUMBER_PATTERN}H)?(?:{_NUMBER_PATTERN}M)?(?:{_NUMBER_PATTERN}S)?)?"
_ISO_UNITS = ("weeks", "days", "hours", "minutes", "seconds")
_SHORT_PERIOD_PATTERN = rf"[-+]?{_NUMBER_PATTERN} ?(?:W|D|d|h|min|s|ms|us).*"

EPOCH = dt.datetime(1970, 1, 1)
_DAY_MICROS = 86_400_000_000


def utc_now() -> dt.datetime:
    """Return the current time as a naive UTC datetime."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def to_utc(value: Any) -> dt.datetime:
    """Convert a string, date or timestamp to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    timestamp = (
        pd.Timestamp(value)
        if isinstance(value, (str, dt.date, np.datetime64))
        else pd.NaT
    )
    if timestamp is pd.NaT:
        raise ValueError(f"{value!r} is not a time")
    return (
        timestamp.tz_convert(None) if timestamp.tzinfo else timestamp
    ).to_pydatetime(warn=False)


def to_time_or_period(value: Any) -> dt.datetime | dt.timedelta | None:
    """Parse a time filter value as a timestamp, a signed period relative to now, or None (unbounded).

    Periods in years or months are rejected because they have no fixed length.
    """
    if value is None:
        return None
    if isinstance(value, (dt.timedelta, np.timedelta64)):
        return pd.Timedelta(value).to_pytimedelta()
    if isinstance(value, str) and value.startswith(("P", "-P")):
        match = re.fullmatch(_ISO_PERIOD_PATTERN, value, re.ASCII)
        if not match:
            raise ValueError(
                f"{value!r} is not a period in weeks, days, hours, minutes and seconds"
            )
        period = dt.timedelta(**dict(zip(_ISO_UNITS, map(float, match.groups("0")))))
        return -period if value.startswith("-") else period
    if isinstance(value, str) and re.fullmatch(_SHORT_PERIOD_PATTERN, value):
        return pd.Timedelta(value).to_pytimedelta()
    return to_utc(value)


def to_catalog_period(value: str | dt.timedelta) -> dt.timedelta:
    """Parse an archive period or forecast horizon. Years, months and seconds are accepted but ignored."""
    text = format_iso_period(value) if isinstance(value, dt.timedelta) else value
    match = re.fullmatch(CATALOG_PERIOD_PATTERN, text, re.ASCII)
    if not match:
        raise ValueError(f"{text!r} is not an unsigned ISO 8601 period")
    return dt.timedelta(
        **dict(zip(("days", "hours", "minutes"), map(int, match.groups("0"))))
    )


def format_iso_period(period: dt.timedelta) -> str:
    """Format a period as an ISO 8601 duration."""
    return ("-" if period < dt.timedelta(0) else "") + pd.Timedelta(
        abs(period)
    ).isoformat()


@dataclass(frozen=True)
class Frequency:
    """Tumbling windows of ``length`` units, aligned to ``origin`` units after the Unix epoch."""

    unit: Literal["microsecond", "month"]
    length: int
    origin: int = 0

    @property
    def is_under_an_hour(self) -> bool:
        return self.unit == "microsecond" and self.length < _DAY_MICROS // 24

    @classmethod
    def parse(cls, text: str | Frequency) -> Frequency:
        """Parse a pandas frequency such as ``6h``, ``1D``, ``W``, ``MS``, ``QS-DEC`` or ``YS``.

        Windows are always labelled by their start time. ``W`` ends on Sunday and therefore starts on Monday.
        """
        if isinstance(text, Frequency):
            return text
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", FutureWarning)
            offset = to_offset(text)
        match offset:
            case _ if offset.n <= 0:
                raise ValueError(f"Frequency {text!r} is not positive")
            case offsets.Tick() | offsets.Day() if offset.nanos % 1000 == 0:
                return cls("microsecond", offset.nanos // 1000)
            case offsets.Week(weekday=last_day):
                first_day = (last_day + 1 - EPOCH.weekday()) % 7
                return cls(
                    "microsecond", 7 * offset.n * _DAY_MICROS, first_day * _DAY_MICROS
                )
            case offsets.MonthBegin() | offsets.MonthEnd():
                return cls("month", offset.n)
            case offsets.QuarterBegin(startingMonth=first_month):
                return cls("month", 3 * offset.n, (first_month - 1) % 3)
            case offsets.QuarterEnd(startingMonth=last_month):
                return cls("month", 3 * offset.n, last_month % 3)
            case offsets.YearBegin(month=first_month):
                return cls("month", 12 * offset.n, first_month - 1)
            case offsets.YearEnd(month=last_month):
                return cls("month", 12 * offset.n, last_month % 12)
        raise ValueError(
            f"Frequency {text!r} does not divide time into back-to-back periods"
        )
