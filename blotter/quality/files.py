"""Validate delivered CSV files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_lookup
from blotter.sources.csv_syntax import fields_sql, records_sql, values_sql
from blotter.sources.incident_csv import missing_headers_sql
from blotter.sources.layout import REQUIRED_COLUMNS
from blotter.sources.scratch import materialize


def check_files(archive: DataFrame) -> DataFrame:
    """Return each archived file's ``status``, record counts and the file it duplicates, if any.

    A file is ``empty`` if it has no header line, ``rejected`` if it lacks a required header, and
    ``accepted`` otherwise. Duplicates are detected by SHA-256 digest to avoid shuffling contents.
    """
    missing_sql = missing_headers_sql(values_sql("get(records, 0)"))
    file_stats = materialize(
        archive.selectExpr(
            "file_no",
            "sha2(csv_text, 256) AS digest",
            f"{records_sql('csv_text')} AS records",
        )
        .selectExpr(
            "file_no",
            "digest",
            f"coalesce(array_size({missing_sql}), {len(REQUIRED_COLUMNS)}) AS missing_headers",
            f"transform(records, record -> size({fields_sql('record')})) AS widths",
        )
        .selectExpr(
            "file_no",
            "digest",
            """CASE WHEN size(widths) = 0 THEN 'empty' WHEN missing_headers > 0 THEN 'rejected'
                ELSE 'accepted' END AS status""",
            "missing_headers",
            "bigint(greatest(size(widths) - 1, 0)) AS records",
            "bigint(size(filter(widths, width -> width < widths[0]))) AS short_records",
            "bigint(size(filter(widths, width -> width > widths[0]))) AS long_records",
        )
    )
    originals = file_stats.groupBy("digest").agg(F.expr("min(file_no) AS original"))
    return (
        join_lookup(file_stats, originals, ["digest"])
        .withColumn("copy_of", F.expr("nullif(original, file_no)"))
        .drop("digest", "original")
    )
