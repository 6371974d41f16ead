"""Data quality checks over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.quality import date_formats, deliveries, files, places, profile
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table, read_tables, replace_parquet, table_path


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered CSV files: headers, field counts and duplicate files."""
    return files.check_files(read_table(spark, data_dir, "export_files"))


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid batches for loading, quarantine the rest and return the validation results."""
    raw = read_table(spark, data_dir, "incident_export")
    return deliveries.route_batches_by_quality(
        raw, create_scratch_folder(spark, "gate")
    )


def detect_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each batch's date formats to identify which time formats to add."""
    return date_formats.detect_date_formats(
        read_table(spark, data_dir, "incident_export")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what keep-first deduplication discards for each incident."""
    return deliveries.duplicate_conflicts(
        read_table(spark, data_dir, "incident_export")
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned export with the warehouse by incident id."""
    return deliveries.reconcile(
        *read_tables(spark, data_dir, "crime_incidents", "incident_export")
    )


def data_dictionary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the incident table's data dictionary, using its Parquet files' schema."""
    data_dictionary = profile.profile_columns(
        spark.read.parquet(table_path(data_dir, "crime_incidents"))
    )
    return replace_parquet(
        data_dictionary, f"{create_scratch_folder(spark, 'profile')}/data_dictionary"
    )


def city_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a reference city for each misspelt city name."""
    return places.repair_city_names(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def misplaced_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose coordinates are out of range or far from their reported city."""
    return places.misplaced_incidents(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for coordinates that are swapped or have the wrong sign."""
    return places.repair_coordinates(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )
