"""Warehouse jobs that run on the tables in a data directory.

Each job builds its tables in scratch space, so the data directory is never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.incidents import VALUE_COLUMNS, clean_incidents
from blotter.functions.severity import severity
from blotter.operators.batches import split_by_quantiles, split_at_boundaries
from blotter.operators.counts import count_incidents
from blotter.operators.joins import join_lookup
from blotter.sources.bucketed import estimate_bucket_count
from blotter.sources.catalog import (
    attach_tables,
    replace_table,
    scan_table,
    create_scratch_database,
)
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table, read_tables
from blotter.warehouse import buckets, corrections, partitions, restatements, versions
from blotter.warehouse.compaction import TARGET_FILE_BYTES, compact
from blotter.warehouse.delay_medians import DelayMedians
from blotter.warehouse.load import INCIDENT_TABLE, load_warehouse
from blotter.warehouse.refresh import WITHDRAWAL, CountedIncidents, VersionedRefresh


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned export into a partitioned, bucketed catalog table and read it back."""
    cleaned_df = clean_incidents(read_table(spark, data_dir, "incident_export"))
    return load_warehouse(
        cleaned_df, create_scratch_database(spark, "warehouse"), with_origins=False
    )


def catalog_scan(
    spark: SparkSession, data_dir: str, table: str = INCIDENT_TABLE
) -> DataFrame:
    """Register a table from the data directory in the catalog and return a full scan of it."""
    database = create_scratch_database(spark, "catalog")
    attach_tables(spark, data_dir, database, table)
    return scan_table(spark, database, table)


def partitioned_table(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Partition the incidents by year, add one year's late reports and summarise the table."""
    existing_df, raw_df = read_tables(
        spark, data_dir, "crime_incidents", "incident_export"
    )
    database = create_scratch_database(spark, "by_year")
    partitions.append_by_year(existing_df, database, INCIDENT_TABLE)
    partitions.add_late_reports(raw_df, database, INCIDENT_TABLE, year)
    return partitions.summarise_years(scan_table(spark, database, INCIDENT_TABLE))


def bucketed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incidents and reviews as tables co-bucketed by incident id, then join them."""
    incidents_df, reviews_df = read_tables(
        spark, data_dir, "crime_incidents", "severity_reviews"
    )
    database = create_scratch_database(spark, "by_id")
    num_buckets = estimate_bucket_count(incidents_df)
    return buckets.join_review_summaries(
        buckets.store_bucketed(incidents_df, database, INCIDENT_TABLE, num_buckets),
        buckets.store_bucketed(reviews_df, database, "severity_reviews", num_buckets),
    )


def compact_incident_table(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the incidents in one batch per load year, then compact each partition.

    Each returned row includes its partition's file count before and after compaction.
    """
    incidents_df = read_table(spark, data_dir, "crime_incidents")
    database = create_scratch_database(spark, "compaction")
    years = sorted(incidents_df.selectExpr("year(loaded_at)").distinct().collect())
    for batch_df in split_at_boundaries(
        incidents_df, "loaded_at", [f"{y:04d}-01-01" for (y,) in years[1:]]
    ):
        partitions.append_by_year(batch_df, database, INCIDENT_TABLE)
    report_df = compact(spark, database, INCIDENT_TABLE, target_bytes)
    partition_key = F.expr("coalesce(string(start_year), 'none') AS partition")
    compacted_df = scan_table(spark, database, INCIDENT_TABLE).select(
        "record_no",
        "incident_id",
        "start_ts",
        "city",
        "loaded_at",
        "start_year",
        partition_key,
    )
    file_counts_df = report_df.select(partition_key, "files_before", "files_after")
    return join_lookup(compacted_df, file_counts_df, ["partition"]).drop("partition")


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten latest analysis versions from the catalog."""
    return versions.latest_versions(catalog_scan(spark, data_dir, versions.LOG_TABLE))


def publish_version(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01"
) -> DataFrame:
    """Publish counts by city and severity as of ``cutoff`` and as of now, then read both back."""
    incidents_df, history_df = read_tables(
        spark, data_dir, "crime_incidents", "analysis_version"
    )
    publisher = versions.VersionPublisher(
        spark, create_scratch_database(spark, "published")
    )
    publisher.import_history(history_df)
    initial_df, _ = split_at_boundaries(incidents_df, "loaded_at", [cutoff])
    for snapshot_df in (initial_df, incidents_df):
        counts_df = count_incidents(snapshot_df, "city", severity())
        publisher.publish({"city_severity": counts_df}, input_rows=snapshot_df.count())
    return publisher.read("city_severity")


def incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Append new incidents from the export in batches and return the updated counts."""
    return _build_refreshed_warehouse(spark, data_dir, batches).counts()


def withdraw_deliveries(
    spark: SparkSession, data_dir: str, batch_nos: Sequence[int] = (17, 31)
) -> DataFrame:
    """Load the export, roll back the given deliveries and return the table.

    Rows from the initial table have a ``record_no``, and rows from the export have a ``row_no``.
    ``replaced`` flags rows inserted to replace a withdrawn row.
    """
    warehouse = _build_refreshed_warehouse(spark, data_dir, batches=2)
    warehouse.withdraw(batch_nos, read_table(spark, data_dir, "incident_export"))
    return warehouse.incidents.read().selectExpr(
        "IF(row_no IS NULL, record_no, NULL) AS record_no",
        "row_no",
        "incident_id",
        f"load_id <=> '{WITHDRAWAL}' AS replaced",
        *VALUE_COLUMNS,
    )


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, str] = ("2023-07-01", "2025-01-01"),
) -> DataFrame:
    """Simulate failure recovery over three refresh runs, interrupting one and repeating another.

    The published versions match those of three uninterrupted runs.
    """
    raw_df = read_table(spark, data_dir, "incident_export")
    first_batch, second_batch, third_batch = split_at_boundaries(
        raw_df, "received_at", cutoffs
    )
    database = create_scratch_database(spark, "refresh")
    interrupted_job = VersionedRefresh(spark, database)
    interrupted_job.run(1, first_batch)
    interrupted_job.append(2, second_batch)

    restarted_job = VersionedRefresh(spark, database)
    restarted_job.run(2, second_batch)
    restarted_job.run(3, third_batch)
    restarted_job.run(3, third_batch)
    return restarted_job.counts()


def refresh_delay_medians(
    spark: SparkSession, data_dir: str, cutoff: str = "2021-07-01"
) -> DataFrame:
    """Build monthly median delays as of ``cutoff``, then refresh groups affected by later rows."""
    incidents_df = read_table(spark, data_dir, "crime_incidents")
    initial_df, new_df = split_at_boundaries(incidents_df, "loaded_at", [cutoff])
    medians = DelayMedians(spark, create_scratch_folder(spark, "medians"))
    medians.build(initial_df)
    medians.refresh(1, incidents_df, new_df)
    return medians.read()


def upsert_corrections(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the export into the existing incidents, applying the latest record for each id."""
    existing_df, raw_df = read_tables(
        spark, data_dir, "crime_incidents", "incident_export"
    )
    table = corrections.CorrectedIncidents(spark, create_scratch_folder(spark, "merge"))
    table.start_from(existing_df)
    for batch_id, batch_df in enumerate(
        split_by_quantiles(raw_df, "row_no", batches), start=1
    ):
        table.merge(batch_id, batch_df)
    return table.read()


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of each exported incident, with validity periods."""
    history_df = corrections.incident_history(
        read_table(spark, data_dir, "incident_export")
    )
    return replace_table(
        history_df, create_scratch_database(spark, "history"), "incident_history"
    )


def counts_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time counts for every past analysis version."""
    tables = read_tables(
        spark, data_dir, "crime_incidents", "analysis_version", "cities"
    )
    return restatements.counts_by_version(*tables)


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monthly figures changed across the ten latest versions."""
    tables = read_tables(spark, data_dir, "crime_incidents", "analysis_version")
    return restatements.version_diff(*tables)


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the warehouse ingestion lag for each month's incidents."""
    return restatements.reporting_lag(read_table(spark, data_dir, "crime_incidents"))


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, batches: int
) -> CountedIncidents:
    existing_df, raw_df = read_tables(
        spark, data_dir, "crime_incidents", "incident_export"
    )
    warehouse = CountedIncidents(spark, create_scratch_database(spark, "refresh"))
    warehouse.start_from(existing_df)
    for batch_df in split_by_quantiles(raw_df, "row_no", batches):
        warehouse.refresh(batch_df)
    return warehouse
