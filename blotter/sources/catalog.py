"""Helpers for databases and tables in the Spark catalog."""

import atexit
import re
import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import InputError
from blotter.functions.text import literal_sql, name_sql
from blotter.sources import filesystem
from blotter.sources.scratch import materialize, create_scratch_folder
from blotter.sources.tables import SCHEMAS, table_path

_PARTITION_FOLDER_PATTERN = re.compile(r"(?P<root>.*?)(/\w+=[^/]*)+(?=/[^/]*$)")


def table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{name_sql(database)}.{name_sql(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = f"LOCATION {literal_sql(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name_sql(database)} {location_clause}")


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in scratch space and return its name."""
    database = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, create_scratch_folder(spark, prefix))
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(_drop_scratch_database, spark, database)
    return database


def _drop_scratch_database(spark: SparkSession, database: str) -> None:
    """Drop a scratch database so its persistent catalog entry does not outlive its files."""
    if SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {name_sql(database)} CASCADE")


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the directory where a database stores its tables."""
    metadata = spark.sql(f"DESCRIBE DATABASE {name_sql(database)}").collect()
    return dict(metadata)["Location"]


def attach_tables(
    spark: SparkSession, data_dir: str, database: str, *tables: str
) -> None:
    """Register inputs from ``data_dir`` as external tables, skipping any that already exist."""
    for table in tables:
        if spark.catalog.tableExists(table_name(database, table)):
            continue
        path = filesystem.qualify_path(spark, table_path(data_dir, table))
        if not filesystem.matching(spark, path):
            raise InputError(f"The input table {table} is absent: there is no {path}.")
        spark.sql(
            f"CREATE TABLE {table_name(database, table)} ({SCHEMAS[table]}) "
            f"USING parquet LOCATION {literal_sql(path)}"
        )


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read every column of a table by database and table name."""
    name = table_name(database, table)
    if not spark.catalog.tableExists(name):
        raise InputError(f"The table {database}.{table} does not exist.")
    # Streams write through their own session, which leaves this session's file listing stale.
    spark.catalog.refreshTable(name)
    return spark.table(name)


def snapshot(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Return a point-in-time snapshot of a table that excludes rows appended later.

    A Parquet table consisting of exactly the files in its directories is read by path, which pins
    the file listing. Any other table is materialized in scratch space.
    """
    df = scan_table(spark, database, table)
    metadata = describe_table(spark, database, table)
    if metadata.get("Provider") == "parquet":
        files = set(df.inputFiles())
        folders_by_root = defaultdict(set)
        for match in filter(
            None, map(_PARTITION_FOLDER_PATTERN.match, map(unquote, files))
        ):
            folders_by_root[match["root"]].add(filesystem.escape_glob(match[0]))
        scans = [
            spark.read.schema(df.schema).option("basePath", root).parquet(*folders)
            for root, folders in folders_by_root.items()
        ] or [spark.read.schema(df.schema).parquet(metadata["Location"])]
        snapshot_df = reduce(DataFrame.unionByName, scans)
        if set(snapshot_df.inputFiles()) == files and snapshot_df.columns == df.columns:
            return snapshot_df
    return materialize(df)


def replace_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Create or overwrite a table with ``df`` and return the saved table."""
    name = table_name(database, table)
    df.write.saveAsTable(name, format="parquet", mode="overwrite")
    return df.sparkSession.table(name)


def describe_table(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, with keys such as ``Location`` and ``Num Buckets``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, table)}").collect()
    return {row.col_name: row.data_type for row in rows}
