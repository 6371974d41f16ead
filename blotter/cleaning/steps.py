"""Individual cleaning steps. Each preserves all rows and passes other columns through."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import parse_number
from blotter.functions.text import (
    capitalise_runs,
    name_sql,
    null_if_missing_sql,
    strip_space,
)
from blotter.functions.times import format_time, parse_time


def null_missing_values(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and missing-value tokens such as ``N/A`` with null."""
    return _transform_columns(
        rows, columns, lambda column: F.expr(null_if_missing_sql(column))
    )


def parse_timestamps(
    rows: DataFrame, columns: Iterable[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse strings as ``TIMESTAMP_NTZ``, truncated to seconds; unparseable values become null.

    ``formats`` are Spark datetime patterns to try before the built-in US and ISO formats.
    """
    return _transform_columns(rows, columns, lambda column: parse_time(column, formats))


def format_timestamps(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format timestamps as canonical ``yyyy-MM-dd HH:mm:ss`` strings."""
    return _transform_columns(rows, columns, format_time)


def retype_timestamps(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast canonical strings, as in a cleaned export, to timestamps; other strings fail the job."""

    def cast_strict(column: str) -> Column:
        timestamp_sql = f"try_cast({column} AS TIMESTAMP_NTZ)"
        return F.expr(
            f"""IF({column} <=> left(string({timestamp_sql}), 19), {timestamp_sql},
            raise_error('Not a time of the form yyyy-MM-dd HH:mm:ss: ' || {column}))"""
        )

    return _transform_columns(rows, columns, cast_strict)


def coerce_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse decimal strings as doubles; unparseable values become null."""
    return _transform_columns(rows, columns, parse_number)


def null_zero_coordinates(
    rows: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Replace (0, 0), the source system's sentinel for a missing location, with nulls."""
    both_zero = f"{name_sql(latitude)} = 0 AND {name_sql(longitude)} = 0"
    return _transform_columns(
        rows, [latitude, longitude], lambda c: F.expr(f"IF({both_zero}, NULL, {c})")
    )


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls with each column's default value."""
    return rows.fillna(dict(defaults))


def strip_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing whitespace, which may leave an empty string."""
    return _transform_columns(rows, columns, strip_space)


def title_case(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert strings to title case, treating each run of letters as a word."""
    return _transform_columns(rows, columns, capitalise_runs)


def flag_valid_interval(
    rows: DataFrame, start: str = "start_ts", end: str = "end_ts"
) -> DataFrame:
    """Add ``date_valid``: true if the end is at or after the start, false if either is null."""
    is_valid = f"{name_sql(end)} >= {name_sql(start)}"
    return rows.withColumn("date_valid", F.expr(f"coalesce({is_valid}, false)"))


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    return rows.withColumns({column: transform(name_sql(column)) for column in columns})
