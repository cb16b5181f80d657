"""Timezone-naive UTC timestamps: glider clocks, microsecond arithmetic and strict parsing."""

import re
from datetime import date, timedelta

from driftwing.functions.text import matches

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
LAST_CLOCK_SECOND = 2**31 - 1


def to_epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"unix_micros(cast({timestamp} AS TIMESTAMP_LTZ))"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"cast(timestamp_micros({micros}) AS TIMESTAMP_NTZ)"


def seconds_between(start: str, end: str) -> str:
    """Return `end - start` in signed fractional seconds."""
    return f"(({to_epoch_micros(end)} - {to_epoch_micros(start)}) / 1e6)"


def year_month(timestamp: str) -> str:
    """Format a timestamp as `yyyy-MM`, which sorts chronologically."""
    return f"date_format({timestamp}, 'yyyy-MM')"


def day_bounds(start_date: date, end_date: date) -> tuple[str, str]:
    """Return the half-open timestamp bounds of an inclusive date range."""
    return (
        f"TIMESTAMP_NTZ'{start_date}'",
        f"TIMESTAMP_NTZ'{end_date + timedelta(days=1)}'",
    )


def in_date_range(timestamp: str, start_date: date, end_date: date) -> str:
    """Build an inclusive date range filter that supports predicate pushdown."""
    start, end = day_bounds(start_date, end_date)
    return f"({timestamp} >= {start} AND {timestamp} < {end})"


def clock_micros(seconds: str) -> str:
    """Convert a clock reading from seconds to microseconds, rounded to the nearest integer."""
    return f"floor({seconds} * 1e6 + 0.5D)"


def clock_time(seconds: str) -> str:
    """Convert a glider clock reading to a timestamp; null outside the non-negative int32 range."""
    valid_seconds = f"if({seconds} BETWEEN 0 AND {LAST_CLOCK_SECOND}, {seconds}, NULL)"
    return from_epoch_micros(clock_micros(valid_seconds))


def parse_timestamp_strict(text: str, fmt: str) -> str:
    """Parse a timestamp in a fixed-width format such as `dd/MM/yyyy HH:mm`; null if invalid.

    Spark's built-in parsers accept some padded or short fields and raise on others, depending on
    session settings. This requires the exact field widths in `fmt` and a valid date and time.
    """
    pattern = re.sub("[yMdHms]", "[0-9]", re.escape(fmt))
    year, month, day, hour, minute, second = (
        (
            f"try_cast(substr({text}, {fmt.index(field) + 1}, {len(field)}) AS INT)"
            if field in fmt
            else "0"
        )
        for field in ("yyyy", "MM", "dd", "HH", "mm", "ss")
    )
    timestamp = (
        f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second})"
    )
    return f"if({matches(text, pattern)} AND {year} > 0 AND {second} < 60, {timestamp}, NULL)"
