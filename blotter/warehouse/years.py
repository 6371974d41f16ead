"""Helpers for partitioning incident tables by year and swapping partition locations."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import literal_sql
from blotter.sources.catalog import describe_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_start_year(incidents: DataFrame) -> DataFrame:
    """Add the partition column; incidents with a null ``start_ts`` go to the null partition."""
    return incidents.withColumn("start_year", F.year("start_ts"))


def is_year_sql(year: int | None) -> str:
    """Return a SQL predicate that selects the partition for ``year``."""
    return "start_year IS NULL" if year is None else f"start_year = {year:d}"


def new_rewrite_folder(spark: SparkSession, database: str, table: str) -> str:
    """Return a unique path for rewritten partitions, hidden from readers of the table directory."""
    return f"{describe_table(spark, database, table)['Location']}/_rewritten/{uuid.uuid4().hex}"


def year_partition_path(folder: str, year: int | None) -> str:
    """Return the path of the ``start_year`` partition for ``year`` under ``folder``."""
    return f"{folder}/start_year={_NULL_PARTITION if year is None else year}"


def switch_year(spark: SparkSession, name: str, year: int | None, location: str) -> str:
    """Set a year partition's location in one catalog update and return its previous location."""
    partition_spec = f"PARTITION (start_year = {'NULL' if year is None else year})"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_spec}")
    metadata = spark.sql(f"DESCRIBE TABLE EXTENDED {name} {partition_spec}").collect()
    spark.sql(
        f"ALTER TABLE {name} {partition_spec} SET LOCATION {literal_sql(location)}"
    )
    return next(row.data_type for row in metadata if row.col_name == "Location")
