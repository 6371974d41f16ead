"""The incident cleaning pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cleaning import steps
from blotter.errors import require_columns
from blotter.functions.text import null_if_missing_sql
from blotter.functions.times import parse_time
from blotter.operators.ranking import keep_first
from blotter.sources.layout import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

# Maps each raw timestamp column to its cleaned name.
TIME_COLUMNS = {
    "dispatch_date_time": "dispatch_ts",
    "start_date_time": "start_ts",
    "end_date_time": "end_ts",
}
COORDINATES = ("latitude", "longitude")

# Default values for a missing city or state.
DEFAULTS = {"city": "UNKNOWN", "state": "MD"}

HAS_ID = f"({null_if_missing_sql('incident_id')}) IS NOT NULL"

VALUE_SCHEMA = """dispatch_ts TIMESTAMP_NTZ, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
    crime_name1 STRING, city STRING, state STRING, latitude DOUBLE, longitude DOUBLE,
    place STRING, block_address STRING, remarks STRING"""
VALUE_COLUMNS = tuple(column.split()[0] for column in VALUE_SCHEMA.split(","))
CLEANED_COLUMNS = ("incident_id", "row_no", *VALUE_COLUMNS, "date_valid")


@dataclass(frozen=True)
class Rules:
    """Source-specific cleaning settings: column ``defaults`` and additional timestamp formats.

    ``time_formats`` are tried before the built-in formats, and ``fallback_time_formats`` after.
    """

    defaults: Mapping[str, str] = field(default_factory=DEFAULTS.copy)
    time_formats: Sequence[str] = ()
    fallback_time_formats: Sequence[str] = ()

    def parse_time(self, column: str) -> Column:
        """Parse a string column as a timestamp using these rules."""
        return parse_time(column, self.time_formats, self.fallback_time_formats)


def clean_incidents(
    raw_df: DataFrame, order_by: str = "row_no", rules: Rules = Rules()
) -> DataFrame:
    """Clean and deduplicate on ``incident_id``, keeping the first row by the SQL ``order_by``.

    Missing ids are treated as a single id. Only duplicates are dropped; rows with invalid dates
    are kept and flagged. Values are parsed after the single shuffle, for the retained rows only.
    """
    return _cast_and_clean(
        keep_first(standardise(raw_df), ["incident_id"], order_by), rules
    )


def get_latest_records(raw_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the cleaned row with the highest ``row_no`` per incident, excluding missing ids."""
    return clean_incidents(raw_df.filter(HAS_ID), "row_no DESC", rules)


def clean_values(raw_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Clean the values of every row as ``clean_incidents`` does, without deduplicating."""
    return _cast_and_clean(standardise(raw_df), rules)


def standardise(raw_df: DataFrame) -> DataFrame:
    """Validate required columns, add missing optional ones and set missing-value tokens to null."""
    require_columns(raw_df, REQUIRED_COLUMNS, "the raw incidents")
    dtypes = dict(raw_df.dtypes)
    missing_columns = {
        name: F.expr("string(NULL)") for name in OPTIONAL_COLUMNS if name not in dtypes
    }
    string_columns = [name for name, dtype in dtypes.items() if dtype == "string"]
    return steps.null_missing_values(raw_df, string_columns).withColumns(
        missing_columns
    )


def _cast_and_clean(df: DataFrame, rules: Rules) -> DataFrame:
    return (
        df.withColumns({name: rules.parse_time(name) for name in TIME_COLUMNS})
        .withColumnsRenamed(TIME_COLUMNS)
        .transform(steps.coerce_numeric, COORDINATES)
        .transform(steps.null_zero_coordinates)
        .transform(steps.fill_defaults, rules.defaults)
        .transform(steps.strip_text, ["city"])
        .transform(steps.title_case, ["city"])
        .transform(steps.flag_valid_interval)
    )
