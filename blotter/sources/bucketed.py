"""Size and write bucketed Parquet for shuffle-free joins and aggregations on the bucket key."""

import math
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from blotter.operators.joins import has_unknown_source_size, source_bytes
from blotter.operators.skew import HotKeys, get_shuffle_partitions
from blotter.session import temporary_settings
from blotter.sources.catalog import create_scratch_database, table_name
from blotter.sources.scratch import materialize

_MIN_BUCKETS, _MAX_BUCKETS = 8, 65_536
# Spark reports the maximum possible size for a source whose size is unknown.
_UNKNOWN_BYTES = 2**62
# Approximate ratio of in-memory size to compressed file size.
_DECOMPRESSION_RATIO = 8


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count that makes each bucket about the size of one input partition."""
    return max(min(_estimate_tasks_by_size(rows), _MAX_BUCKETS), _MIN_BUCKETS)


def estimate_sort_tasks(rows: DataFrame, buckets: int) -> int:
    """Estimate the task count needed to sort ``rows`` in memory, as a multiple of ``buckets``.

    A sort task holds all its rows uncompressed, so it gets fewer rows than a scan task.
    Hash partitioning on the bucket key with this count gives each task rows from only one bucket.
    """
    return buckets * max(
        math.ceil(_estimate_tasks_by_size(rows, _DECOMPRESSION_RATIO) / buckets), 1
    )


def materialize_for_sizing(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if an unreliable size estimate would exceed the minimum bucket count.

    Spark's estimate for a micro-batch multiplies the sizes of joined tables and ignores
    aggregation, so it can be thousands of times too high. The scratch copy has a known size.
    """
    should_materialize = (
        has_unknown_source_size(rows) and estimate_bucket_count(rows) > _MIN_BUCKETS
    )
    return materialize(rows) if should_materialize else rows


def override_shuffle_partitions(
    rows: DataFrame, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count so operations on one key share a shuffle."""
    return temporary_settings(
        rows.sparkSession, {"spark.sql.shuffle.partitions": num_partitions}
    )


def repartition_by_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Repartition rows by bucket, salting hot keys to spread their writes across multiple tasks."""
    num_tasks = estimate_sort_tasks(rows, buckets)
    num_salts = HotKeys.find(rows, [key]).pieces_sql()
    partition_id = F.expr(
        f"int(pmod(hash({key}) + pmod(xxhash64(*), {num_salts}), {num_tasks}))"
    )
    return (
        rows.withColumn("_task", partition_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def write_bucket_files(
    writer: DataFrameWriter,
    folder: str,
    keys: Sequence[str],
    buckets: int,
    database: str,
) -> None:
    """Write bucketed files to a new directory, then drop the table Spark requires for the write."""
    name = table_name(database, f"writing_{uuid.uuid4().hex}")
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
        name, "parquet", path=folder
    )
    writer._spark.sql(f"DROP TABLE {name}")


class BucketedScratch:
    """A scratch table of wide ``rows``, bucketed by a unique ``key`` to avoid further shuffles."""

    def __init__(self, rows: DataFrame, key: str):
        spark, self._key = rows.sparkSession, key
        self._buckets = min(
            max(estimate_bucket_count(rows), get_shuffle_partitions(spark)),
            _MAX_BUCKETS,
        )
        name = table_name(create_scratch_database(spark, "bucketed"), "rows")
        with override_shuffle_partitions(rows, self._buckets):
            writer = rows.repartition(self._buckets, key).write.bucketBy(
                self._buckets, key
            )
            writer.saveAsTable(name, "parquet", compression="zstd")
        self.rows = spark.table(name)

    def filtered(self, keys: DataFrame, how: str) -> DataFrame:
        """Filter the table with a ``left_semi`` or ``left_anti`` join on a subset of its keys."""
        keys = keys.select(self._key).repartition(self._buckets, self._key)
        return self.rows.join(keys.hint("shuffle_hash"), self._key, how)


def _estimate_tasks_by_size(rows: DataFrame, ratio: int = 1) -> int:
    spark = rows.sparkSession
    size = source_bytes(rows)
    task_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() / ratio
    )
    return (
        math.ceil(size / task_bytes)
        if size < _UNKNOWN_BYTES
        else get_shuffle_partitions(spark)
    )
