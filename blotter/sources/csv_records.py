"""Split CSV files of any size into numbered records."""

import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blotter.operators.joins import join_lookup
from blotter.sources.csv_lines import NOT_EMPTY, number_lines
from blotter.sources.csv_syntax import records_sql
from blotter.sources.filesystem import load_files
from blotter.sources.scratch import materialize

WHOLE_FILE_BYTES = 16 * 1024 * 1024
# Cap the record size, since an unclosed quote turns the rest of the file into a single record.
MAX_RECORD_BYTES = 16 * 1024 * 1024

COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate)"
# Matches Spark's error message for a truncated or corrupt compressed file.
_CORRUPT_FILE_PATTERN = re.compile(
    rf"(?s)FAILED_READ_FILE.*? file (\S+{COMPRESSED_SUFFIX_PATTERN})\.\s.*"
    "(?:EOFException|ZipException|not a gzip|gzip stream|incorrect header|BZip2|DataFormat)"
)
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def scan_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Scan ``path`` recursively and return a batch or streaming DataFrame of its files.

    Small files have their content in ``text``. Large or compressed files are flagged ``by_lines``
    to be read line by line later.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    # Moved files keep their mtime, and by default streams skip files a week older than the latest.
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    files = reader.load(path, "binaryFile", schema).withColumn(
        "file", F.col("_metadata.file_path")
    )
    by_lines = f"""(_metadata.file_size > {whole_file_bytes}
        OR _metadata.file_name RLIKE r'{COMPRESSED_SUFFIX_PATTERN}$')"""
    small_files = files.filter(f"NOT {by_lines}").selectExpr(
        "file", "string(content) AS text", "false AS by_lines"
    )
    return small_files.union(files.filter(by_lines).selectExpr("file", "NULL", "true"))


def read_records(
    files: DataFrame, parse_header: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split the output of ``scan_files`` into one row per CSV record.

    Each row has ``file``, ``record_pos`` (0 for the header) and ``record``. The header is null if
    the file has only empty lines or cannot be decompressed. Records over ``MAX_RECORD_BYTES`` are
    flagged ``is_oversized`` and also set to null.

    ``parse_header`` replaces the ``header`` text with the metadata needed to parse the records,
    and is evaluated once per file. Small files are split within the task that reads them, without
    a shuffle. Large files are read in parallel input splits.
    """
    small_files = files.filter("NOT by_lines").selectExpr(
        "file", f"{records_sql('text')} AS records"
    )
    records = (
        parse_header(small_files.withColumn("header", F.expr("get(records, 0)")))
        .selectExpr("*", "posexplode_outer(records) AS (record_pos, record)")
        .drop("records")
        .fillna({"record_pos": 0})
        .withColumn(
            "is_oversized", F.expr(f"octet_length(record) > {MAX_RECORD_BYTES}")
        )
        .withColumn("record", F.expr("IF(is_oversized, NULL, record)"))
    )
    large_files = files.filter("by_lines").select("file")
    if large_files.count() == 0:
        return records
    large_files = materialize(large_files.distinct())
    assembled = _assemble_records(_read_lines(large_files))
    headers = assembled.filter("record_pos = 0").selectExpr("file", "record AS header")
    headerless = large_files.join(headers, "file", "left_anti").withColumn(
        "record_pos", F.lit(0)
    )
    header_metadata = materialize(
        parse_header(large_files.join(headers, "file", "left"))
    )
    assembled = assembled.unionByName(materialize(headerless), allowMissingColumns=True)
    return records.unionByName(join_lookup(assembled, header_metadata, ["file"]))


def _read_lines(files: DataFrame) -> DataFrame:
    """Read the files as numbered lines, skipping any file that fails to decompress."""
    corrupt_files = []
    while True:
        reader = files.sparkSession.read.format("text").option("lineSep", "\n")
        text_df = load_files(reader, files.filter(~F.col("file").isin(corrupt_files)))
        try:
            return materialize(number_lines(text_df))
        except (Py4JJavaError, PySparkException) as error:
            match = _CORRUPT_FILE_PATTERN.search(str(error).replace(":///", ":/"))
            if not match or match[1] in corrupt_files:
                raise
            corrupt_files.append(match[1])


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble records from the numbered lines of files that were read in splits.

    A task cannot know whether its split starts inside a quoted field, so each split is numbered
    for both cases. The actual start state is then resolved from one summary row per split.
    """
    record_keys = ["file", "record_pos"]
    indexed_lines = lines.join(
        materialize(_compute_split_start_states(lines)), ["file", "split"]
    ).selectExpr(
        "file",
        "split",
        "line_no",
        "line",
        "records_before + ended_before[entry] AS record_pos",
        "open_before[entry] = 0 AND open_after[entry] = 0 AS is_whole",
    )
    fits_one_line = f"is_whole AND octet_length(line) <= {MAX_RECORD_BYTES}"
    single_line = indexed_lines.filter(f"{fits_one_line} AND {NOT_EMPTY}").select(
        *record_keys, "line"
    )
    # Check record sizes before collecting their lines, so no row can exhaust a task's memory.
    fragments = indexed_lines.filter(f"NOT ({fits_one_line})")
    is_oversized = F.expr(
        f"sum(octet_length(line) + 1) - 1 > {MAX_RECORD_BYTES} AS is_oversized"
    )
    oversized = materialize(
        fragments.groupBy(*record_keys).agg(is_oversized).filter("is_oversized")
    )
    multiline = (
        join_lookup(fragments, oversized, record_keys, "left_anti")
        .groupBy(*record_keys)
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(split, line_no, line))).line, '\n') AS line"
            )
        )
    )
    record_expr = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    assembled = single_line.unionByName(multiline).selectExpr(*record_keys, record_expr)
    return assembled.unionByName(oversized, allowMissingColumns=True)


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's ``entry`` state (1 inside quotes, else 0) and preceding record count."""
    window = "PARTITION BY file ORDER BY split"
    splits = lines.groupBy("file", "split").agg(
        F.expr(_both_start_states_sql("max_by(open_after[{entry}], line_no)")).alias(
            "effect"
        ),
        F.expr(_both_start_states_sql("sum(ends[{entry}])")).alias("records"),
    )
    return (
        _propagate_quote_state(splits, window)
        .withColumn("entry", F.expr(f"lag(open_after[0], 1, 0) OVER ({window})"))
        .selectExpr(
            "file",
            "split",
            "entry",
            f"coalesce(sum(records[entry]) OVER ({window} {_PRECEDING_FRAME}), 0) AS records_before",
        )
    )


def _propagate_quote_state(segments: DataFrame, window: str) -> DataFrame:
    """Accumulate each text segment's quote state transition (``effect``) into ``open_after``.

    A segment preserves the state, toggles it, or sets it unconditionally. The state after a
    segment is therefore the last state that was set, with all later toggles applied.
    """
    last_set_expr = f"last(IF(effect[0] = effect[1], effect[0] + flips, NULL), true) OVER ({window})"
    state_template = "int((coalesce(last_set, {entry}) + flips) % 2)"
    return (
        segments.withColumn(
            "flips", F.expr(f"count_if(effect[0] > effect[1]) OVER ({window})")
        )
        .withColumn("last_set", F.expr(last_set_expr))
        .withColumn("open_after", F.expr(_both_start_states_sql(state_template)))
        .drop("effect", "flips", "last_set")
    )


def _both_start_states_sql(template: str) -> str:
    return f"array({template.format(entry=0)}, {template.format(entry=1)})"
