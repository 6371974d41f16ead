"""Partition-level reads and writes for incident tables partitioned by ``start_year``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.incidents import Rules, clean_incidents
from blotter.errors import InputError
from blotter.operators.joins import filter_new_rows
from blotter.sources.catalog import scan_table, describe_table, table_name
from blotter.sources.scratch import materialize
from blotter.warehouse.load import IncidentTable
from blotter.warehouse.years import with_start_year


def append_by_year(incidents_df: DataFrame, database: str, table: str) -> None:
    """Append incidents to a table partitioned by start year, creating it if needed."""
    df = with_start_year(incidents_df)
    schema_ddl = df.schema.toNullable().toDDL()
    df.sparkSession.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {table_name(database, table)} ({schema_ddl})
        USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (start_year)"""
    )
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    _insert(df.hint("rebalance", "start_year"), database, table, overwrite=False)


def read_year(spark: SparkSession, database: str, table: str, year: int) -> DataFrame:
    """Read a single year, pruning all other partitions."""
    return scan_table(spark, database, table).filter(f"start_year = {year:d}")


def add_late_reports(
    raw_df: DataFrame, database: str, table: str, year: int, rules: Rules = Rules()
) -> None:
    """Rewrite one year's partition to include late-arriving reports.

    Supports tables created by ``IncidentTable`` or ``append_by_year``. Late reports are the cleaned
    incidents from ``raw_df`` that start in ``year`` and whose id is not in any partition, so the
    operation is idempotent. The old files are replaced only after all new files are written, and
    other partitions are unaffected.
    """
    spark = raw_df.sparkSession
    existing_df = scan_table(spark, database, table)
    metadata = describe_table(spark, database, table)
    incoming_df = with_start_year(clean_incidents(raw_df, rules=rules)).filter(
        f"start_year = {year:d}"
    )
    late_df = filter_new_rows(materialize(incoming_df), existing_df, "incident_id")
    if "Num Buckets" in metadata:
        IncidentTable(spark, database, table).revise(
            existing_df.limit(0), late_df, f"late reports {year}"
        )
        return
    if "partitionoverwritemode=dynamic" not in str(metadata).lower():
        raise InputError(
            f"{database}.{table} is not set up to have single years replaced."
        )
    partition_df = read_year(spark, database, table, year).unionByName(
        late_df.withColumnRenamed("received_at", "loaded_at"), allowMissingColumns=True
    )
    _insert(partition_df, database, table, overwrite=True)


def summarise_years(df: DataFrame) -> DataFrame:
    """Return the incident count and the earliest and latest start time by year and city."""
    return df.groupBy("start_year", "city").agg(
        F.expr("count(*) AS incidents"),
        F.expr("min(start_ts) AS first_start"),
        F.expr("max(start_ts) AS last_start"),
    )


def _insert(df: DataFrame, database: str, table: str, overwrite: bool) -> None:
    columns = scan_table(df.sparkSession, database, table).columns
    df.select(*columns).write.insertInto(table_name(database, table), overwrite)
