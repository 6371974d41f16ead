"""Schemas and I/O for input tables, each stored as ``<name>.parquet`` in a data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.errors import require_columns
from blotter.sources import filesystem
from blotter.sources.layout import OPTIONAL_COLUMNS

SCHEMAS = {
    "incident_export": """
        row_no BIGINT, batch_no BIGINT, received_at TIMESTAMP_NTZ, incident_id STRING,
        dispatch_date_time STRING, start_date_time STRING, end_date_time STRING,
        crime_name1 STRING, city STRING, state STRING, latitude STRING, longitude STRING,
        place STRING, block_address STRING, remarks STRING""",
    "export_files": "file_no BIGINT, file_name STRING, csv_text STRING",
    "crime_incidents": """
        record_no BIGINT, incident_id STRING, dispatch_ts TIMESTAMP_NTZ, start_ts TIMESTAMP_NTZ,
        end_ts TIMESTAMP_NTZ, crime_name1 STRING, city STRING, state STRING, latitude DOUBLE,
        longitude DOUBLE, place STRING, block_address STRING, remarks STRING,
        loaded_at TIMESTAMP_NTZ""",
    "severity_reviews": """
        review_id BIGINT, incident_id STRING, reviewed_at TIMESTAMP_NTZ, verdict STRING""",
    "lookup_requests": "lookup_id BIGINT, city STRING, start_ts TIMESTAMP_NTZ, incident_id STRING",
    "range_requests": "range_id BIGINT, city STRING, from_ts TIMESTAMP_NTZ, to_ts TIMESTAMP_NTZ",
    "cities": """
        city STRING, district STRING, population BIGINT, centre_lat DOUBLE, centre_lon DOUBLE""",
    "shifts": "shift STRING, from_hour INT, to_hour INT",
    "targets": "severity STRING, target_seconds BIGINT",
    "severity_rules": "rule_id BIGINT, rule_set STRING, tier INT, severity STRING, keyword STRING",
    "analysis_version": "version_id BIGINT, created_at TIMESTAMP_NTZ, run_kind STRING, note STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def list_input_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables present in ``data_dir``."""
    return [
        name
        for name in SCHEMAS
        if filesystem.matching(spark, table_path(data_dir, name))
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Spark returns nulls for declared columns that are missing from the files. The incident export
    comes from an external system, so its required columns are validated first.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name == "incident_export":
        required = [column for column in df.columns if column not in OPTIONAL_COLUMNS]
        require_columns(spark.read.parquet(path), required, path)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def replace_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and read it back."""
    spark = df.sparkSession
    filesystem.ensure_safe_overwrite(spark, folder)
    df.write.parquet(folder, mode="overwrite")
    return spark.read.schema(df.schema).parquet(folder)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as log entries, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
