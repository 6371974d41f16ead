"""File-to-file cleaning jobs for incident CSVs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.incidents import (
    TIME_COLUMNS,
    Rules,
    clean_incidents,
    clean_values,
)
from blotter.errors import InputError
from blotter.functions.text import literal_sql
from blotter.operators.ranking import keep_first
from blotter.parallel import run_concurrently
from blotter.session import tune_for_small_files
from blotter.sources import filesystem
from blotter.sources.bucketed import estimate_sort_tasks
from blotter.sources.csv_records import scan_files, read_records
from blotter.sources.csv_syntax import record_sql, values_sql
from blotter.sources.incident_csv import (
    DELIVERY_ORDER,
    Delivery,
    as_text,
    read_delivery,
    write_csv,
)
from blotter.sources.layout import HEADERS
from blotter.sources.scratch import materialize, short_lived_scratch
from blotter.sources.tables import replace_parquet
from blotter.sources.text_files import write_file_per_source

VALIDITY_HEADER = "Date_Valid"

_CLEANED_COLUMNS = {
    **{header: TIME_COLUMNS.get(name, name) for name, header in HEADERS.items()},
    VALIDITY_HEADER: "date_valid",
}

log = logging.getLogger(__name__)


@short_lived_scratch()
def clean_files(
    spark: SparkSession, source: str, output: str, rules: Rules = Rules()
) -> DataFrame:
    """Clean a CSV file or directory and write the result as CSV to ``<output>/cleaned``.

    The output header is the union of the accepted files' headers in first-seen order, followed by
    ``Date_Valid``. Rejected files and over-long records are written to ``<output>/set_aside``
    with the rejection reason. Existing output is overwritten. Returns the written data as
    string columns.
    """
    delivery = _read(spark, source, output)

    def write_cleaned() -> DataFrame:
        cleaned = clean_incidents(delivery.accepted(), DELIVERY_ORDER, rules)
        headers = {
            c.key: c.header for c in delivery.columns() if c.header != VALIDITY_HEADER
        }
        headers[VALIDITY_HEADER] = VALIDITY_HEADER
        output_columns = [
            _CLEANED_COLUMNS.get(key, F.col("other_columns")[key]) for key in headers
        ]
        return write_csv(
            cleaned.select(*output_columns), f"{output}/cleaned", list(headers.values())
        )

    return run_concurrently(
        spark, write_cleaned, lambda: _write_rejects(delivery, output)
    )[0]


def clean_each_file(
    spark: SparkSession, source: str, output: str, rules: Rules = Rules()
) -> DataFrame:
    """Clean each CSV file independently into one file in ``<output>/cleaned/source=<file name>``.

    Each output file preserves its input's columns and record order. ``Date_Valid`` is appended
    unless the input already has it. Otherwise behaves like ``clean_files``. Returns the written
    ``header`` and ``value`` for each ``source``, ``record_pos`` (0 is the header) and ``column_pos``.
    """
    # A file's source name is its path relative to the input directory.
    root_sql = literal_sql(filesystem.qualify_path(spark, source) + "/")
    path_sql = filesystem.decode_uri_sql("file")
    cleaned_dir = f"{output}/cleaned"
    source_name_sql = f"""CASE WHEN startswith({path_sql}, {root_sql}) THEN substr({path_sql}, length({root_sql}) + 1)
        WHEN {path_sql} || '/' = {root_sql} THEN substring_index({path_sql}, '/', -1) ELSE {path_sql} END"""
    with short_lived_scratch(), tune_for_small_files(spark):
        delivery = _read(spark, source, output)
        filesystem.ensure_safe_overwrite(spark, cleaned_dir)
        _write_rejects(delivery, output)
        write_file_per_source(
            _build_records_in_source_layout(delivery, source_name_sql, rules),
            cleaned_dir,
            "record_pos",
        )
    return _read_fields(spark, cleaned_dir)


def _read(spark: SparkSession, source: str, output: str) -> Delivery:
    cleaned_path, source_path = (
        filesystem.qualify_path(spark, path) for path in (f"{output}/cleaned", source)
    )
    if cleaned_path.startswith(f"{source_path}/"):
        raise InputError(
            f"{output} lies in {source}, so the next run would read it as a delivery."
        )
    return read_delivery(spark, source)


def _write_rejects(delivery: Delivery, output: str) -> None:
    rejects = replace_parquet(delivery.set_aside(), f"{output}/set_aside")
    counts = rejects.selectExpr(
        "count_if(record_pos = 0)", "count_if(record_pos > 0)"
    ).first()
    log.info("Set aside %d files and %d records in %s/set_aside", *counts, output)


def _build_records_in_source_layout(
    delivery: Delivery, source_name_sql: str, rules: Rules
) -> DataFrame:
    """Build each file's header and cleaned CSV records, co-locating them with a single shuffle."""
    # Cast the file name to binary so cleaning never treats it as a missing value.
    rows = delivery.with_headers().withColumn(
        "source", F.expr(f"binary({source_name_sql})")
    )
    num_partitions = estimate_sort_tasks(
        delivery.files, rows.sparkSession.sparkContext.defaultParallelism
    )
    rows = rows.repartition(num_partitions, "source").withColumn(
        "is_header", F.expr("record_pos = 0")
    )
    deduplicated = keep_first(
        rows, ["source", "is_header", "incident_id"], "record_pos"
    )
    cleaned = clean_values(deduplicated, rules)
    known_values = F.map_from_arrays(
        F.lit(list(_CLEANED_COLUMNS)),
        F.array(
            *(as_text(cleaned.schema[column]) for column in _CLEANED_COLUMNS.values())
        ),
    )
    validity_sql = literal_sql(VALIDITY_HEADER)
    extra_header_sql = (
        f"IF(array_contains(keys, {validity_sql}), array(), array({validity_sql}))"
    )
    layout_columns = (
        F.expr(f"{column} || {extra_header_sql} AS {column}")
        for column in ("keys", "headers")
    )
    source_window = "PARTITION BY source ORDER BY record_pos ROWS UNBOUNDED PRECEDING"
    field_values_sql = (
        "transform(keys, key -> coalesce(known[key], other_columns[key]))"
    )
    csv_record_sql = record_sql(f"IF(record_pos = 0, headers, {field_values_sql})")
    return (
        cleaned.select(
            "source",
            "record_pos",
            "other_columns",
            known_values.alias("known"),
            *layout_columns,
        )
        .withColumn("keys", F.expr(f"first(keys) OVER ({source_window})"))
        .filter("keys IS NOT NULL")
        .selectExpr(
            "string(source) AS source", "record_pos", f"{csv_record_sql} AS record"
        )
    )


def _read_fields(spark: SparkSession, cleaned_dir: str) -> DataFrame:
    # The source name is escaped twice: once in the partition directory and again in the file URI.
    partition_value_sql = filesystem.decode_uri_sql(
        "regexp_extract(file, r'/source=([^/]*)/[^/]*$', 1)"
    )

    def add_file_metadata(files: DataFrame) -> DataFrame:
        return files.withColumns(
            {
                "source": F.expr(filesystem.decode_uri_sql(partition_value_sql)),
                "headers": F.expr(values_sql("header")),
            }
        ).drop("header")

    with tune_for_small_files(spark):
        files = scan_files(spark.read, filesystem.escape_glob(cleaned_dir))
        # Spark packs the largest files into the same task, so repartition to avoid skew.
        files = files.repartition(
            estimate_sort_tasks(files, spark.sparkContext.defaultParallelism), "file"
        )
        records = read_records(files, add_file_metadata).select(
            "source", "headers", "record_pos", "record"
        )
        records = materialize(records)
    fields = records.selectExpr(
        "*", f"posexplode({values_sql('record')}) AS (place, value)"
    )
    return fields.selectExpr(
        "source",
        "bigint(record_pos) AS record_pos",
        "place + 1 AS column_pos",
        "get(headers, place) AS header",
        "nullif(value, '') AS value",
    )
