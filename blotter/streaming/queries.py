"""Entry points that run the streaming jobs on the historical data in a data directory.

The data is split into ``num_batches`` batches. The stream stops after each and resumes from its
checkpoint for the next, as a scheduled job would. Tables are stored in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.batches import split_by_quantiles
from blotter.sources.archive import restore_files
from blotter.sources.catalog import create_scratch_database
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table, read_tables
from blotter.streaming.counts import (
    CorrectedCounts,
    WatermarkedDailyCounts,
    DistrictWindowCounts,
)
from blotter.streaming.episodes import AddressEpisodes
from blotter.streaming.ingest import (
    DispatchAlerts,
    CsvFolderLoader,
    IncidentStreamLoader,
)
from blotter.streaming.job import backfill
from blotter.streaming.reviews import ReviewMatcher


def stream_clean_incidents(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Clean the export as it arrives and append each incident exactly once."""
    job = IncidentStreamLoader(
        spark,
        create_scratch_folder(spark, "feed"),
        create_scratch_database(spark, "feed"),
    )
    return backfill(
        job, num_batches, row_no=read_table(spark, data_dir, "incident_export")
    )


def stream_dispatch_breaches(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Raise one alert for each incoming incident whose dispatch delay exceeds its target."""
    raw, targets = read_tables(spark, data_dir, "incident_export", "targets")
    job = DispatchAlerts(spark, create_scratch_folder(spark, "alerts"), targets)
    return backfill(
        job, num_batches, row_no=raw.drop("place", "block_address", "remarks")
    )


def stream_csv_folder(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load CSV files as they arrive in a landing folder, and return the ledger."""
    job = CsvFolderLoader(
        spark,
        create_scratch_folder(spark, "drop_folder"),
        create_scratch_database(spark, "drops"),
    )
    for files in split_by_quantiles(
        read_table(spark, data_dir, "export_files"), "file_no", num_batches
    ):
        job.catch_up(job.watch(restore_files(files, f"{job.folder}/inbox")))
    return job.result().drop("file")


def stream_corrected_counts(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Maintain counts by city and severity as corrections move incidents between groups."""
    raw = read_table(spark, data_dir, "incident_export")
    job = CorrectedCounts(spark, create_scratch_folder(spark, "corrected"))
    return backfill(
        job, num_batches, row_no=raw.drop("place", "block_address", "remarks")
    )


def stream_district_windows(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Maintain 24-hour sliding window counts per district as incidents are loaded."""
    incidents, cities = read_tables(spark, data_dir, "crime_incidents", "cities")
    job = DistrictWindowCounts(spark, create_scratch_folder(spark, "windows"), cities)
    input_df = incidents.select("loaded_at", "city", "start_ts", "crime_name1")
    return backfill(job, num_batches, loaded_at=input_df)


def stream_late_rows(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Count the export's rows by day, routing late and undated rows to a side table."""
    job = WatermarkedDailyCounts(spark, create_scratch_folder(spark, "daily_close"))
    return backfill(
        job, num_batches, batch_no=read_table(spark, data_dir, "incident_export")
    )


def stream_address_episodes(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Sessionize incidents into episodes per street block as they are loaded."""
    incidents = read_table(spark, data_dir, "crime_incidents")
    job = AddressEpisodes(spark, create_scratch_folder(spark, "episodes"))
    input_df = incidents.select("loaded_at", "city", "block_address", "start_ts")
    return backfill(job, num_batches, loaded_at=input_df)


def stream_review_match(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Join severe incidents to their reviews, including incidents with none within 30 days."""
    incidents, reviews = read_tables(
        spark, data_dir, "crime_incidents", "severity_reviews"
    )
    job = ReviewMatcher(spark, create_scratch_folder(spark, "review_match"))
    input_df = incidents.select("loaded_at", "record_no", "incident_id", "crime_name1")
    return backfill(job, num_batches, loaded_at=input_df, reviewed_at=reviews)
