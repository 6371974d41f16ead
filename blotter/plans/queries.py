"""End-to-end jobs that read the tables in a data directory and write to scratch space."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.cleaning.incidents import COORDINATES, VALUE_COLUMNS, Rules
from blotter.cleaning.steps import coerce_numeric
from blotter.operators.batches import split_by_quantiles
from blotter.plans.analysis_batch import run_analysis_batch
from blotter.plans.city_report import publish_city_report
from blotter.plans.clean_files import VALIDITY_HEADER, clean_each_file, clean_files
from blotter.plans.held_batches import RELEASE, QualityGatedLoader
from blotter.plans.recurring_run import create_inbox_loader, run_and_publish
from blotter.reports.districts import count_by_city_and_month
from blotter.sources.archive import restore_files
from blotter.sources.catalog import attach_tables, create_scratch_database
from blotter.sources.layout import HEADERS
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table, read_tables
from blotter.warehouse.load import IncidentTable
from blotter.warehouse.versions import VersionPublisher

DOTTED_TIME_FORMATS = ("M.d.yyyy h:mm:ss a", "M.d.yyyy[ H:mm[:ss]]")

# Key columns of each standard analysis.
_ANALYSIS_KEYS = {
    "severity_by_district": ("district", "severity"),
    "monthly_trend": ("district", "month"),
    "shift_profile": ("weekday", "shift"),
    "dispatch_delay": ("severity", "NULL"),
    "high_rate_cities": ("city", "NULL"),
    "geo_hotspots": ("district", "rank"),
}


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered CSV files into a CSV directory and return its standard columns."""
    written = clean_files(
        spark, _inbox(spark, data_dir), create_scratch_folder(spark, "export")
    )
    header_to_column = {header: name for name, header in HEADERS.items()} | {
        VALIDITY_HEADER: "date_valid"
    }
    standard_schema = StructType.fromDDL(
        ", ".join(f"{name} STRING" for name in header_to_column.values())
    )
    renamed = written.toDF(
        *(header_to_column.pop(header, "other") for header in written.columns)
    )
    return coerce_numeric(renamed.to(standard_schema), COORDINATES)


def clean_files_keep_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each delivered CSV file, preserving its layout, and return a row per written field."""
    fields = clean_each_file(
        spark, _inbox(spark, data_dir), create_scratch_folder(spark, "export")
    )
    coordinate_headers = ", ".join(f"'{HEADERS[name]}'" for name in COORDINATES)
    is_numeric_sql = f"record_pos > 0 AND header IN ({coordinate_headers})"
    return fields.selectExpr(
        "bigint(substring_index(source, '.', 1)) AS file_no",
        "record_pos",
        "column_pos",
        f"IF({is_numeric_sql}, NULL, value) AS text_value",
        f"double(IF({is_numeric_sql}, value, NULL)) AS number_value",
    )


def files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load and label the delivered CSV files, and publish their counts as version 1."""
    cities = read_table(spark, data_dir, "cities")
    database = create_scratch_database(spark, "report")
    return publish_city_report(spark, _inbox(spark, data_dir), cities, database)


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard analyses as one batch and report the size of each stored result."""
    database = create_scratch_database(spark, "analysis")
    attach_tables(
        spark, data_dir, database, "crime_incidents", "cities", "shifts", "targets"
    )
    return run_analysis_batch(spark, database)


def refresh_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one warehouse from the export, then from the files, and read both published versions.

    Returns one row per analysis result row, with its keys cast to strings.
    """
    stored, raw, history = read_tables(
        spark, data_dir, "crime_incidents", "incident_export", "analysis_version"
    )
    database = create_scratch_database(spark, "recurring")
    publisher = VersionPublisher(spark, database)
    publisher.import_history(history)
    attach_tables(spark, data_dir, database, "cities", "shifts", "targets")
    IncidentTable(spark, database).start_from(stored)
    run_and_publish(spark, database, 1, export=raw)
    run_and_publish(spark, database, 2, inbox=_inbox(spark, data_dir))
    results = (
        publisher.read(f"{analysis}_versions").selectExpr(
            "version_id",
            f"'{analysis}' AS analysis",
            *(f"string({key}) AS key_{i}" for i, key in enumerate(keys, start=1)),
            "incidents",
            "input_rows AS table_rows",
        )
        for analysis, keys in _ANALYSIS_KEYS.items()
    )
    return reduce(DataFrame.unionByName, results)


def release_held_batches(
    spark: SparkSession,
    data_dir: str,
    time_formats: Sequence[str] = DOTTED_TIME_FORMATS,
) -> DataFrame:
    """Load the export through the quality gate, then release batches fixed by ``time_formats``."""
    loader = QualityGatedLoader(spark, create_scratch_database(spark, "gated"))
    loader.load(read_table(spark, data_dir, "incident_export"))
    loader.release(Rules(fallback_time_formats=time_formats))
    released_flag_sql = f"load_id = '{RELEASE}' AS released"
    return loader.incidents.read().selectExpr(
        "incident_id",
        "row_no",
        "batch_no",
        released_flag_sql,
        *VALUE_COLUMNS,
        "date_valid",
    )


def warehouse_new_columns(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Append the delivered files with schema evolution and count the values in the new columns."""
    stored, archive = read_tables(spark, data_dir, "crime_incidents", "export_files")
    inbox = create_scratch_folder(spark, "inbox")
    loader = create_inbox_loader(
        spark, create_scratch_database(spark, "growing"), inbox, new_columns=True
    )
    loader.incidents.start_from(stored)
    for files in split_by_quantiles(archive, "file_no", num_batches):
        loader.catch_up(loader.watch(restore_files(files, inbox)))
    return loader.columns.value_counts()


def _inbox(spark: SparkSession, data_dir: str) -> str:
    return restore_files(
        read_table(spark, data_dir, "export_files"),
        create_scratch_folder(spark, "inbox"),
    )
