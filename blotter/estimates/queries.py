"""Estimation and sampling jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.estimates import addresses, delays, id_filter, sampling
from blotter.sources.scratch import create_scratch_folder
from blotter.sources.tables import read_table, read_tables, replace_parquet


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an address sketch per district and year, and estimate distinct counts from them."""
    sketches_df = addresses.address_sketches(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )
    saved_df = replace_parquet(
        sketches_df, f"{create_scratch_folder(spark, 'estimates')}/address_sketches"
    )
    return addresses.estimate_distinct_addresses(saved_df)


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the block addresses with at least a thousandth of the incidents that have an address."""
    return addresses.frequent_addresses(read_table(spark, data_dir, "crime_incidents"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 dispatch delays per district and severity."""
    return delays.estimate_delay_quantiles(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 incidents per district and severity for analysts to review."""
    return sampling.review_sample(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def seen_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored ids, and probe it to identify new incoming ids."""
    stored_df, raw_df = read_tables(
        spark, data_dir, "crime_incidents", "incident_export"
    )
    filter_dir = f"{create_scratch_folder(spark, 'estimates')}/id_filter"
    return id_filter.probe_id_filter(
        raw_df, replace_parquet(id_filter.build_id_filter(stored_df), filter_dir)
    )
