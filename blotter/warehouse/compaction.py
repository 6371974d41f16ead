"""Small-file compaction for tables partitioned by ``start_year``."""

import logging
import math
import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.errors import VerificationError, require_columns
from blotter.operators.skew import HotKeys
from blotter.sources.bucketed import write_bucket_files
from blotter.sources.catalog import scan_table, describe_table, table_name
from blotter.sources.tables import create_literal_df
from blotter.warehouse.years import (
    is_year_sql,
    new_rewrite_folder,
    switch_year,
    year_partition_path,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

log = logging.getLogger(__name__)


def compact(
    spark: SparkSession,
    database: str,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each partition that has more files than needed for the target file size.

    Compacted files are written to a new folder. Once row counts are verified, each partition's
    location is updated in a single catalog operation, so an interrupted compaction never loses or
    duplicates rows. The old files are no longer referenced but stay on disk for in-flight queries.
    Bucketing is preserved. Must not run concurrently with a load.

    Returns one row per partition: ``files_before``, ``files_after`` and, if it was rewritten, the
    ``retired_folder`` that can now be deleted.
    """
    df = scan_table(spark, database, table)
    metadata = describe_table(spark, database, table)
    require_columns(df, ["start_year"], f"{database}.{table}")
    bucket_keys = re.findall("`([^`]+)`", metadata.get("Bucket Columns", ""))
    num_buckets = int(metadata.get("Num Buckets", 1))
    old_stats = _collect_partition_stats(df)
    target_files = {
        y: num_buckets * math.ceil(s.bytes / num_buckets / target_bytes)
        for y, s in old_stats.items()
    }
    target_files = {
        year: count
        for year, count in target_files.items()
        if count < old_stats[year].files
    }

    new_stats = {}
    if target_files:
        output_dir = new_rewrite_folder(spark, database, table)
        writer = _rewrite(df, target_files, bucket_keys).write.partitionBy("start_year")
        writer = writer.option("maxRecordsPerFile", 0)
        if bucket_keys:
            write_bucket_files(writer, output_dir, bucket_keys, num_buckets, database)
        else:
            writer.parquet(output_dir)
        new_stats = _collect_partition_stats(
            spark.read.schema(df.schema).parquet(output_dir)
        )
        for year in target_files:
            if year not in new_stats or new_stats[year].rows != old_stats[year].rows:
                raise VerificationError(
                    f"The rewritten year {year} has other rows than the table."
                )
        for year in target_files:
            switch_year(
                spark,
                table_name(database, table),
                year,
                year_partition_path(output_dir, year),
            )
            log.info(
                "Compacted year %s; %s is no longer used", year, old_stats[year].folder
            )
    return create_literal_df(
        spark,
        [
            (
                year,
                stats.files,
                new_stats.get(year, stats).files,
                stats.folder if year in new_stats else None,
            )
            for year, stats in old_stats.items()
        ],
        "start_year INT, files_before BIGINT, files_after BIGINT, retired_folder STRING",
    )


def _collect_partition_stats(table: DataFrame) -> dict[int | None, Row]:
    file_stats = table.groupBy(
        "start_year", "_metadata.file_path", "_metadata.file_size"
    ).count()
    partition_stats = file_stats.groupBy("start_year").agg(
        F.expr("count(*) AS files"),
        F.expr("sum(file_size) AS bytes"),
        F.expr("sum(count) AS rows"),
        F.expr("regexp_replace(min(file_path), '/[^/]*$', '') AS folder"),
    )
    return {row.start_year: row for row in partition_stats.collect()}


def _rewrite(
    rows: DataFrame, target_files: dict[int | None, int], bucket_keys: list[str]
) -> DataFrame:
    """Repartition the selected years into disjoint task ranges, with one task per target file."""
    when_clauses, num_tasks = [], 0
    for year, count in target_files.items():
        when_clauses.append(
            f"WHEN {is_year_sql(year)} THEN {num_tasks} + int(pmod(_hash, {count}))"
        )
        num_tasks += count
    rows = rows.filter(" OR ".join(map(is_year_sql, target_files)))
    hash_sql = "xxhash64(*)"
    if bucket_keys:
        # Each task handles a single bucket, except that hot keys are salted across several tasks.
        salt_count_sql = HotKeys.find(rows, bucket_keys).pieces_sql()
        hash_sql = (
            f"hash({', '.join(bucket_keys)}) + pmod({hash_sql}, {salt_count_sql})"
        )
    return (
        rows.withColumn("_hash", F.expr(hash_sql))
        .repartitionById(num_tasks, F.expr(f"CASE {' '.join(when_clauses)} END"))
        .drop("_hash")
    )
