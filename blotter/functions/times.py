"""Expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``to_timestamp``, ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the
session time zone and shift timestamps in a daylight-saving gap. These expressions avoid that.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import literal_sql

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

_MINUTE_OR_SECOND_PATTERN = r":[0-5]\d"
_TIME_12H_PATTERN = (
    rf"(?:0?[1-9]|1[0-2]){_MINUTE_OR_SECOND_PATTERN}{_MINUTE_OR_SECOND_PATTERN} [AP]M"
)
_TIME_24H_PATTERN = (
    rf"(?:[01]?\d|2[0-3]){_MINUTE_OR_SECOND_PATTERN}(?:{_MINUTE_OR_SECOND_PATTERN})?"
)
_US_TIMESTAMP_PATTERN = (
    rf"\A\d\d?/\d\d?/(?!0000)\d{{4}}(?: {_TIME_12H_PATTERN}| {_TIME_24H_PATTERN})?\z"
)
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]){_MINUTE_OR_SECOND_PATTERN}{_MINUTE_OR_SECOND_PATTERN}(?:\.\d++)?)?\z"


def parse_time(
    text: str, formats: Sequence[str] = (), fallback_formats: Sequence[str] = ()
) -> Column:
    """Parse a timestamp, truncated to seconds; unsupported formats and invalid dates return null.

    The built-in formats are ``M/d/yyyy h:mm:ss AM|PM``, ``M/d/yyyy[ H:mm[:ss]]`` and
    ``yyyy-MM-dd[ HH:mm:ss[.fraction]]``, where ``T`` may replace the space. Spark datetime
    patterns in ``formats``, such as ``dd.MM.yyyy HH:mm``, are tried in order before those, and
    ``fallback_formats`` after them.
    """
    regex_iso_sql = (
        rf"regexp_replace({text}, r'\A(\d+)/(\d+)/(\d+)( [\d:]+)?.*', '$3-$1-$2$4')"
    )
    # Fast path: nearly all timestamps are zero-padded, and substr is cheaper than a second regex.
    substr_iso_sql = f"""concat(substr({text}, 7, 4), '-', substr({text}, 1, 2), '-', substr({text}, 4, 2),
        substr({text}, 11, 9))"""
    normalised_sql = f"""CASE
        WHEN {text} RLIKE r'{_US_TIMESTAMP_PATTERN}' THEN IF(octet_length({text}) = 22, {substr_iso_sql}, {regex_iso_sql})
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN left({text}, 19) END"""
    # PM adds twelve hours, except at noon; 12 AM is midnight.
    hour_offset_sql = f"""CASE WHEN contains({text}, ' 12:') THEN IF(endswith({text}, 'AM'), -12, 0)
        WHEN endswith({text}, 'PM') THEN 12 ELSE 0 END"""
    built_in_sql = f"try_cast({normalised_sql} AS TIMESTAMP_NTZ) + {hour_offset_sql} * INTERVAL '1' HOUR"
    preferred_exprs, fallback_exprs = (
        [_parse_with_pattern_sql(text, p) for p in patterns]
        for patterns in (formats, fallback_formats)
    )
    return F.expr(
        f"coalesce({', '.join([*preferred_exprs, built_in_sql, *fallback_exprs])})"
    )


def _parse_with_pattern_sql(text: str, pattern: str) -> str:
    # Parse as UTC so the result is independent of the session time zone.
    instant_sql = f"try_to_timestamp({text} || ' Z', {literal_sql(f'{pattern} X')})"
    return f"{_EPOCH} + unix_seconds({instant_sql}) * INTERVAL '1' SECOND"


def format_time(time: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.expr(f"substring_index(CAST({time} AS STRING), '.', 1)")


def month_start(time: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({time} AS DATE), 'MONTH')")


def epoch_micros_sql(time: str) -> str:
    """Return SQL for the microseconds since 1970-01-01, without time zone conversion."""
    return f"(({time} - {_EPOCH}) DIV INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '1' SECOND")
