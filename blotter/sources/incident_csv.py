"""Read incident CSV deliveries using per-file headers, and write cleaned exports."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, TimestampNTZType

from blotter.errors import InputError
from blotter.functions.text import literal_sql, name_sql, null_if_missing_sql
from blotter.functions.times import format_time
from blotter.session import tune_for_small_files
from blotter.sources import filesystem
from blotter.sources.csv_records import (
    COMPRESSED_SUFFIX_PATTERN,
    WHOLE_FILE_BYTES,
    scan_files,
    read_records,
)
from blotter.sources.csv_syntax import field_sql, fields_sql, unquote_sql, values_sql
from blotter.sources.layout import HEADERS, REQUIRED_COLUMNS
from blotter.sources.scratch import materialize
from blotter.sources.tables import create_literal_df

# Arrival order is defined by the file name's numeric prefix, then by the file path.
DELIVERY_ORDER = "file_no NULLS LAST, file, record_pos"

# The default column limit of Spark's CSV reader.
MAX_COLUMNS = 20_480

REJECT_SCHEMA = (
    "file STRING, file_no BIGINT, record_pos BIGINT, reason STRING, record STRING"
)

_NO_HEADER_REASON = "no header line"
# Matches writer markers and metadata, plus names containing "=", which Spark does not ignore.
_MARKER_PATTERN = r"/_(SUCCESS|temporary|spark_metadata|(started|committed)_\d+|[^/]*(\.blotter|=[^/]*))$"
_FILE_NO_SQL = (
    r"try_cast(regexp_extract(file, r'/(-?\d+)[^/]*\z', 1) AS BIGINT) AS file_no"
)


@dataclass(frozen=True)
class Delivery:
    """CSV ``files``, their materialized ``parsed`` records and headers, and ``skipped`` files."""

    files: DataFrame
    parsed: DataFrame
    skipped: DataFrame | None = None

    def accepted(self) -> DataFrame:
        """Return the valid records, with all values as strings and missing values as null.

        ``file``, ``file_no`` and ``record_pos`` give each record's source position. Columns with
        unknown headers go in the ``other_columns`` map, under their keys from ``layouts``.
        """
        records = self.parsed.filter("reason IS NULL AND record_pos > 0")
        return records.drop("reason", "record", "headers", "keys")

    def with_headers(self) -> DataFrame:
        """Return the ``accepted`` records plus their files' ``layouts`` at position 0."""
        return self.parsed.filter("reason IS NULL").drop("reason", "record")

    def set_aside(self) -> DataFrame:
        """Return the rejects with their reasons: overlong records, and whole files at position 0."""
        rejected = self.parsed.filter("reason IS NOT NULL")
        rejected = rejected.select("file", "file_no", "record_pos", "reason", "record")
        return rejected if self.skipped is None else rejected.unionByName(self.skipped)

    def layouts(self) -> DataFrame:
        """Return each accepted file's ``headers`` and their unique column ``keys``."""
        headers = self.parsed.filter("reason IS NULL AND record_pos = 0")
        return headers.select("file", "file_no", "headers", "keys")

    def columns(self) -> list[Row]:
        """Return each column's ``key``, ``header`` and first ``file_no``, in arrival order."""
        arrival_order = (
            "struct(file_no IS NULL, file_no, file, place, headers[place] AS header)"
        )
        first_occurrences = (
            self.layouts()
            .selectExpr("*", "posexplode(keys) AS (place, key)")
            .groupBy("key")
            .agg(F.expr(f"min({arrival_order}) AS first"))
            .take(MAX_COLUMNS)
        )
        if len(first_occurrences) >= MAX_COLUMNS:
            raise InputError(
                f"The files have more different headers than {MAX_COLUMNS} columns hold."
            )
        first_occurrences.sort(key=lambda column: column.first)
        return [
            Row(key=key, header=first.header, file_no=first.file_no)
            for key, first in first_occurrences
        ]


def read_delivery(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> Delivery:
    """Read a CSV file or folder, resolving each file's columns from its own header.

    Subfolders and gzip or bzip2 files are included. Every file is either read or rejected, except
    markers such as ``_SUCCESS`` and in-progress files, whose names start with a dot.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"There is no file or folder {path}.")
    with tune_for_small_files(spark):
        files = scan_files(spark.read, path, whole_file_bytes)
        parsed = parse_delivery(files).parsed
    return Delivery(
        files, parsed, _skipped(path, files, parsed.filter("record_pos = 0"))
    )


def parse_delivery(files: DataFrame) -> Delivery:
    """Parse the output of ``scan_files``, such as one micro-batch of a file stream.

    Files missing a required header are rejected. Short records are padded with nulls, and
    records with more fields than their header are rejected.
    """
    return Delivery(
        files, materialize(_parse_records(read_records(files, _parse_header)))
    )


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return reject rows for the files at ``path`` that Spark's readers silently skip."""
    files = scan_files(spark.read, path)
    return _skipped(path, files, files)


def _skipped(path: str, files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    empty_files = filesystem.list_input_files(files).join(
        loaded_files.select("file"), "file", "left_anti"
    )
    spark = files.sparkSession
    hidden_rows = [
        [name]
        for name in filesystem.list_underscore_paths(spark, path)
        if not re.search(_MARKER_PATTERN, name)
    ]
    hidden_files = create_literal_df(spark, hidden_rows, "file STRING")
    return (
        empty_files.withColumn("reason", F.lit(_NO_HEADER_REASON))
        .unionByName(
            hidden_files.withColumn("reason", F.lit("name starts with an underscore"))
        )
        .selectExpr(
            "file", _FILE_NO_SQL, "0L AS record_pos", "reason", "string(NULL) AS record"
        )
    )


def missing_headers_sql(headers: str) -> str:
    """Build SQL to list the required headers missing from an array of headers."""
    required = ", ".join(literal_sql(HEADERS[column]) for column in REQUIRED_COLUMNS)
    return f"array_except(array({required}), {headers})"


def write_csv(
    df: DataFrame, folder: str, headers: Sequence[str] | None = None
) -> DataFrame:
    """Write CSV files with headers, overwriting previous output, and read them back as strings.

    Timestamps use ``yyyy-MM-dd HH:mm:ss`` and booleans ``True`` or ``False``. Nulls and empty
    strings both become empty fields, quotes are doubled, and spaces and line breaks are preserved.
    ``headers`` override the column names, and may be empty, duplicated or differ only in case.
    """
    spark, headers = df.sparkSession, headers or df.columns
    filesystem.ensure_safe_overwrite(spark, folder)
    df = df.toDF(*(f"column_{i}" for i in range(len(headers))))
    text_df = df.select(*(as_text(field).alias(field.name) for field in df.schema))
    csv_options = {"header": True, "escape": '"', "lineSep": "\n"}
    if all(headers) and len({header.lower() for header in headers}) == len(headers):
        text_df = text_df.toDF(*headers)
        text_df.write.csv(
            folder,
            mode="overwrite",
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **csv_options,
        )
    else:
        _write_as_lines(text_df, folder, headers)
    return spark.read.csv(
        folder, schema=text_df.schema, multiLine=True, **csv_options
    ).toDF(*headers)


def _write_as_lines(text_df: DataFrame, folder: str, headers: Sequence[str]) -> None:
    """Write CSV as plain text to support headers that Spark's CSV writer rejects.

    The header line is prepended to the first record of each partition.
    """
    header_expr = (
        f"concat_ws(',', {', '.join(field_sql(literal_sql(name)) for name in headers)})"
    )
    record_expr = f"concat_ws(',', {', '.join(map(field_sql, text_df.columns))})"
    is_first_row = f"monotonically_increasing_id() % {2**33} = 0"
    lines = text_df.selectExpr(
        rf"IF({is_first_row}, {header_expr} || '\n', '') || {record_expr} AS line"
    )
    if text_df.isEmpty():
        lines = text_df.sparkSession.range(1, numPartitions=1).selectExpr(
            f"{header_expr} AS line"
        )
    lines.write.options(maxRecordsPerFile=0, lineSep="\n").save(
        folder, "text", "overwrite"
    )


def as_text(field: StructField) -> Column:
    """Format a column as a string for CSV output."""
    name = name_sql(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return format_time(name)
    if isinstance(field.dataType, BooleanType):
        return F.expr(f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END")
    return F.expr(f"CAST({name} AS STRING)")


def _parse_header(files: DataFrame) -> DataFrame:
    """Replace ``header`` with the known and extra column positions and the missing headers."""
    known_headers = f"array({', '.join(map(literal_sql, HEADERS.values()))})"
    # Suffix duplicate headers with their occurrence index so that no column is lost.
    keys_expr = """transform(headers, (name, i) -> IF(array_position(headers, name) > i, name,
        concat(name, char(0), size(filter(slice(headers, 1, i), other -> other = name)))))"""
    return (
        files.withColumn("headers", F.expr(values_sql("header")))
        .withColumn("keys", F.expr(keys_expr))
        .withColumns(
            {
                "missing": F.expr(missing_headers_sql("keys")),
                "places": F.expr(
                    f"transform({known_headers}, name -> int(array_position(keys, name)) - 1)"
                ),
                "other_places": F.expr(
                    f"""map_from_entries(transform(array_except(keys, {known_headers}),
                name -> (name, int(array_position(keys, name)) - 1)))"""
                ),
                "width": F.expr("size(keys)"),
                "file_no": F.expr(_FILE_NO_SQL),
            }
        )
        .drop("header")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    reject_reason = f"""CASE
        WHEN is_oversized THEN 'record too large'
        WHEN record IS NULL AND file RLIKE r'{COMPRESSED_SUFFIX_PATTERN}$' THEN 'empty or damaged archive'
        WHEN record IS NULL THEN '{_NO_HEADER_REASON}'
        WHEN size(missing) > 0 THEN 'missing headers: ' || array_join(missing, ', ')
        WHEN size(fields) > width THEN concat(size(fields), ' fields under ', width, ' headers')
        END"""
    parsed = (
        records.filter("size(missing) = 0 OR record_pos = 0")
        .withColumn("fields", F.expr(fields_sql("record")))
        .selectExpr(
            "*",
            f"{reject_reason} AS reason",
            *(
                f"{unquote_sql(f'get(fields, places[{i}])')} AS {c}"
                for i, c in enumerate(HEADERS)
            ),
        )
    )
    other_value = null_if_missing_sql(unquote_sql("get(fields, i)"))
    return parsed.selectExpr(
        "file",
        "file_no",
        "bigint(record_pos) AS record_pos",
        *(f"{null_if_missing_sql(column)} AS {column}" for column in HEADERS),
        f"transform_values(other_places, (name, i) -> {other_value}) AS other_columns",
        "reason",
        "IF(reason IS NULL, NULL, record) AS record",
        *(
            f"IF(record_pos = 0, {column}, NULL) AS {column}"
            for column in ("headers", "keys")
        ),
    )
