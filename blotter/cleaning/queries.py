"""Cleaning jobs over the tables in a data directory.

Besides the full pipeline, each step can be run on its own to compare its input and output values.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from blotter.cleaning import incidents, steps
from blotter.cleaning.audit import audit_cleaning
from blotter.cleaning.incidents import (
    CLEANED_COLUMNS,
    COORDINATES,
    DEFAULTS,
    TIME_COLUMNS,
)
from blotter.functions.severity import severity
from blotter.operators.counts import count_incidents
from blotter.operators.ranking import keep_first
from blotter.sources.archive import restore_files
from blotter.sources.incident_csv import read_delivery, write_csv
from blotter.sources.layout import HEADERS
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table, replace_parquet


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the export to one typed row per incident, and save the result."""
    cleaned_df = incidents.clean_incidents(_read_export(spark, data_dir)).select(
        *CLEANED_COLUMNS
    )
    return replace_parquet(
        cleaned_df, f"{create_scratch_folder(spark, 'cleaning')}/cleaned"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows affected by each cleaning rule, and save the counts."""
    audit_df = audit_cleaning(_read_export(spark, data_dir))
    return replace_parquet(
        audit_df, f"{create_scratch_folder(spark, 'cleaning')}/audit"
    )


def severity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and classify the export, and count its incidents by city and severity."""
    return count_incidents(
        incidents.clean_incidents(_read_export(spark, data_dir)), "city", severity()
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files as strings, save the rejects and return the accepted rows."""
    scratch_dir = create_scratch_folder(spark, "scan")
    inbox_dir = restore_files(
        read_table(spark, data_dir, "export_files"), f"{scratch_dir}/inbox"
    )
    delivery = read_delivery(spark, inbox_dir)
    replace_parquet(delivery.set_aside(), f"{scratch_dir}/set_aside")
    return delivery.accepted().select("file_no", "record_pos", *HEADERS)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export to CSV and return it as strings, with numeric coordinates."""
    cleaned_df = incidents.clean_incidents(_read_export(spark, data_dir)).select(
        *CLEANED_COLUMNS
    )
    written_df = write_csv(
        cleaned_df, f"{create_scratch_folder(spark, 'cleaning')}/csv"
    )
    return steps.coerce_numeric(written_df, COORDINATES)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's three timestamps, raw and parsed."""
    return steps.parse_timestamps(
        _read_with_originals(spark, data_dir, TIME_COLUMNS), TIME_COLUMNS
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's three timestamps, raw and as canonical strings."""
    return steps.format_timestamps(parse_timestamps(spark, data_dir), TIME_COLUMNS)


def retype_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's three timestamps, raw and cast back from canonical strings."""
    return steps.retype_timestamps(format_timestamps(spark, data_dir), TIME_COLUMNS)


def flag_valid_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's start and end, and whether they form a valid interval."""
    timestamps_df = parse_timestamps(spark, data_dir).withColumnsRenamed(TIME_COLUMNS)
    return steps.flag_valid_interval(
        timestamps_df.select("row_no", "start_ts", "end_ts")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's coordinates, raw and parsed as doubles."""
    return steps.coerce_numeric(
        _read_with_originals(spark, data_dir, COORDINATES), COORDINATES
    )


def null_zero_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's coordinates, raw and with (0, 0) set to null."""
    return steps.null_zero_coordinates(coerce_numeric(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's city and state, raw and with defaults for missing values."""
    return steps.fill_defaults(
        _read_with_originals(spark, data_dir, DEFAULTS), DEFAULTS
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's city, raw and without leading or trailing whitespace."""
    return steps.strip_text(_read_with_originals(spark, data_dir, ["city"]), ["city"])


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's city, raw and in title case."""
    return steps.title_case(_read_with_originals(spark, data_dir, ["city"]), ["city"])


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first export row for each incident id, without parsing its values."""
    return keep_first(
        incidents.standardise(_read_export(spark, data_dir)), ["incident_id"], "row_no"
    )


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_export")


def _read_with_originals(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    raw_aliases = [f"{name} AS raw_{name}" for name in columns]
    df = _read_export(spark, data_dir).selectExpr("row_no", *raw_aliases, *columns)
    return steps.null_missing_values(df, columns)
