"""Entry points that run reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.reports import addresses, delays, districts, timing, trends
from blotter.sources.catalog import replace_table, create_scratch_database
from blotter.sources.tables import read_table, read_tables


def severity_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each district's severity distribution."""
    return districts.severity_by_district(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per district and month, with the month-over-month change."""
    return districts.monthly_trend(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def city_trend_significance(
    spark: SparkSession, data_dir: str, first_year: int = 2018, last_year: int = 2021
) -> DataFrame:
    """Test each city's incident counts for a significant trend, accounting for seasonality."""
    incidents, cities = read_tables(spark, data_dir, "crime_incidents", "cities")
    return trends.compute_city_trends(incidents, cities, first_year, last_year)


def high_rate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose per-capita incident rate exceeds the pooled rate of the listed cities."""
    return districts.high_rate_cities(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every subtotal by district, year, severity and premises as a table for dashboards."""
    cube = districts.dashboard_cube(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )
    return replace_table(
        cube, create_scratch_database(spark, "dashboards"), "dashboard_cube"
    )


def shift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe incidents per weekday and shift."""
    return timing.shift_profile(
        *read_tables(spark, data_dir, "crime_incidents", "shifts")
    )


def hour_of_week_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incident counts per severity and hour of the week."""
    return timing.hour_of_week_risk(read_table(spark, data_dir, "crime_incidents"))


def rolling_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's daily count against its previous four weeks and flag spikes."""
    return timing.rolling_city_counts(read_table(spark, data_dir, "crime_incidents"))


def peak_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent incidents per district and month."""
    return timing.peak_open_incidents(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def dispatch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from start to dispatch for each severity against its target."""
    return delays.dispatch_delay(
        *read_tables(spark, data_dir, "crime_incidents", "targets")
    )


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street blocks with repeat incidents and measure how quickly they recur."""
    return addresses.repeat_addresses(read_table(spark, data_dir, "crime_incidents"))


def double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events reported under multiple IDs, which deduplication by ID misses."""
    return addresses.double_reports(read_table(spark, data_dir, "crime_incidents"))
