"""Entry points that run the spatial jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import read_table, read_tables
from blotter.spatial import density, hotspots, near_repeats, patrol


def geo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three grid cells with the most incidents in each district."""
    return hotspots.geo_hotspots(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with high incident counts into hotspot zones."""
    return hotspots.hotspot_zones(read_table(spark, data_dir, "crime_incidents"))


def density_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed incident density for every non-empty grid cell."""
    return density.density_heatmap(read_table(spark, data_dir, "crime_incidents"))


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every incident, count subsequent incidents within 200 metres and one week."""
    return near_repeats.near_repeat_counts(
        read_table(spark, data_dir, "crime_incidents")
    )


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-severity incidents within 200 metres and one week of each other into chains."""
    return near_repeats.near_repeat_chains(
        read_table(spark, data_dir, "crime_incidents")
    )


def patrol_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place five patrol posts in each district by clustering its incident locations."""
    return patrol.patrol_posts(
        *read_tables(spark, data_dir, "crime_incidents", "cities")
    )
