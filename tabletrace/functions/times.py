"""Formatting and arithmetic for UTC timestamps stored as `TIMESTAMP_NTZ`.

Spark's `date_format` and `timestampdiff` convert these values through the session time zone, which
shifts any that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_RECORDED_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.(\d{1,3})\z"


def format_timestamp_millis(ts: str) -> str:
    """Format as `yyyy-MM-dd HH:mm:ss.SSS`, truncating rather than rounding."""
    text = f"CAST({ts} AS STRING)"
    return f"concat(left({text}, 19), '.', rpad(substring({text}, 21, 3), 3, '0'))"


def format_file_timestamp(ts: str) -> str:
    """Format as `yyyy_MM_dd_HH_mm_ss_SSS`."""
    return f"translate({format_timestamp_millis(ts)}, '- :.', '____')"


def format_day(ts: str) -> str:
    """Format as `yyyyMMdd`."""
    return f"replace(CAST(CAST({ts} AS DATE) AS STRING), '-', '')"


def format_month(ts: str) -> str:
    """Format as `yyyyMM`, or `undated` for null, for use as a partition value."""
    return f"coalesce(left({format_day(ts)}, 6), 'undated')"


def parse_recorded_time(text: str) -> str:
    """Parse an archive entry's timestamp, returning null if it is invalid.

    Older recorders do not zero-pad the milliseconds: `.45` and `.045` both mean 45 ms.
    """
    seconds = f"regexp_extract({text}, r'{_RECORDED_TIME_PATTERN}', 1)"
    millis = f"lpad(regexp_extract({text}, r'{_RECORDED_TIME_PATTERN}', 2), 3, '0')"
    return f"try_cast(concat({seconds}, '.', {millis}) AS TIMESTAMP_NTZ)"


def millis_between(start: str, end: str) -> str:
    """Return the number of whole milliseconds from `start` to `end`."""
    return f"(({end} - {start}) DIV INTERVAL '0.001' SECOND)"


def epoch_millis(ts: str) -> str:
    """Return whole milliseconds since the Unix epoch."""
    return millis_between(_EPOCH, ts)


def epoch_micros(ts: str) -> str:
    """Return microseconds since the Unix epoch."""
    return f"(({ts} - {_EPOCH}) DIV INTERVAL '0.000001' SECOND)"


def truncate_to_hour(ts: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"({ts} - INTERVAL '0.000001' SECOND * pmod({epoch_micros(ts)}, 3600000000))"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `epoch_micros`."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * {micros})"
