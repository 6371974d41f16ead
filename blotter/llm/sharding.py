"""A seeded two-pass shuffle of a corpus into shards with equal row counts.

Assigning rows to random buckets and then shuffling each bucket yields a uniform random permutation
(Rao, 1961; Sandelius, 1962). The buckets are concatenated and split into shards. Rows go through a
single Spark shuffle, and every step is deterministic given the seed, regardless of the input
partitioning, so task retries produce identical output.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.errors import InputError
from blotter.llm.expressions import doubling_steps, let
from blotter.operators.joins import join_lookup
from blotter.operators.skew import get_shuffle_partitions
from blotter.operators.sliced_window import SlicedWindow, running_sum
from blotter.sources.scratch import materialize

PLACEMENT_COLUMNS = ("slot", "shard", "bucket")

# Per-row memory overhead, excluding the text.
_ROW_BYTES = 128
_COPIES_PER_TASK = 10_000


def write_shards(
    documents: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Shuffle the documents, write them to a new ``folder`` and return the written data.

    Each ``shard=<s>/bucket=<b>`` partition holds one file sorted by ``slot``, so a trainer can read
    a shard in order by reading its buckets in ascending order.
    """
    sharded_df = shuffle_into_shards(documents, num_shards, seed, bucket_bytes)
    sorted_df = sharded_df.sortWithinPartitions("shard", "bucket", "slot")
    sorted_df.write.partitionBy("shard", "bucket").parquet(folder, compression="zstd")
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Add each row's ``shard``, ``slot`` within the shard (contiguous from 0) and ``bucket``.

    Shard row counts differ by at most one. All rows are kept, including those with nulls. Rows
    with duplicate ids, even exact duplicates, are shuffled independently. Existing columns with
    the same names as the new ones are replaced. Empty input produces empty output.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise InputError(
            "The number of shards and the size of a bucket must be positive."
        )
    num_rows, text_bytes = documents.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_buckets = max(math.ceil((text_bytes + num_rows * _ROW_BYTES) / bucket_bytes), 1)
    num_partitions = max(num_buckets, get_shuffle_partitions(documents.sparkSession))

    bucketed_df = _with_unique_identity(documents.drop(*PLACEMENT_COLUMNS)).withColumn(
        "bucket",
        F.pmod(F.xxhash64(F.lit(seed), "identity"), F.lit(num_buckets)).cast("int"),
    )
    row_index = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("identity")) - 1
    )
    indexed_df = bucketed_df.repartition(num_partitions, "bucket").withColumn(
        "arrival", row_index
    )

    # A bucket's permutation needs only its row count, so compute it separately from the texts.
    bucket_sizes = materialize(
        bucketed_df.groupBy("bucket").agg(F.expr("count(*) AS size"))
    )
    bucket_ends = SlicedWindow([], "bucket", "bucket div 4096").apply(
        bucket_sizes, end=running_sum("size")
    )
    positions = fisher_yates_positions(
        F.col("size"),
        lambda step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1),
    )
    permutations = bucket_ends.repartition(num_partitions, "bucket").select(
        "bucket", F.expr("end - size AS first"), positions.alias("places")
    )
    return (
        indexed_df.join(permutations.hint("merge"), "bucket")
        .withColumn("position", F.expr("first + places[arrival]"))
        .withColumn("shard", F.expr(f"position * {num_shards} div {max(num_rows, 1)}"))
        .selectExpr(
            "record.*",
            f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards} AS slot",
            "int(shard) AS shard",
            "bucket",
        )
    )


def fisher_yates_positions(
    size: Column, draw_index: Callable[[Column], Column]
) -> Column:
    """Return an array of the final positions of ``size`` records after a Fisher-Yates shuffle.

    Step ``i`` swaps record ``i`` with the record at ``draw_index(i)``, which is at most ``i``.
    Spark arrays are immutable, so this traces each record through the swaps instead of applying
    them. Each step makes two writes: its own record to the drawn position, and the evicted record
    to position ``i``. A record stays until the next write to its position, whose step number
    becomes its new position. The result matches the sequential algorithm and takes O(n log n).
    """

    def build_write(position: Column, step: Column, is_own: bool) -> Column:
        return F.struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            F.lit(is_own).alias("is_own"),
        )

    def with_evictions(writes: Column) -> Column:
        def build_placement(write: Column, i: Column) -> Column:
            next_write = F.get(writes, i + 1)
            evicted_to = F.when(next_write.place == write.place, next_write.step)
            return F.struct(
                write.step, write.place, write.is_own, evicted_to.alias("evicted_to")
            )

        return F.transform(writes, build_placement)

    def resolve_positions(placements: Column) -> Column:
        next_positions = F.transform(
            F.filter(placements, lambda p: ~p.is_own),
            lambda p: F.coalesce(p.evicted_to, p.place),
        )
        final_positions = F.aggregate(
            doubling_steps(size),
            next_positions,
            lambda acc, _: F.transform(acc, lambda i: acc[i]),
        )
        initial_placements = F.sort_array(F.filter(placements, lambda p: p.is_own))
        return let(
            final_positions,
            lambda resolved: F.transform(
                initial_placements,
                lambda p: F.coalesce(F.get(resolved, p.evicted_to), p.place),
            ),
        )

    steps = F.sequence(F.lit(0), size.cast("int") - 1)
    writes = F.transform(
        steps,
        lambda i: F.array(
            build_write(draw_index(i), i, True), build_write(i, i, False)
        ),
    )
    return let(let(F.sort_array(F.flatten(writes)), with_evictions), resolve_positions)


def _with_unique_identity(documents: DataFrame) -> DataFrame:
    """Return each row as a ``record`` struct with a unique ``identity``, based on its id if unique.

    Rows with duplicate ids are keyed by content hash and copy number to avoid bucket skew.
    """
    records = documents.select(
        F.expr("coalesce(concat('id ', doc_id), '') AS identity"),
        F.struct("*").alias("record"),
    )
    duplicate_ids = materialize(
        records.groupBy("identity").count().filter("count > 1").select("identity")
    )
    if duplicate_ids.isEmpty():
        return records
    copy_counts = (
        join_lookup(records, duplicate_ids, ["identity"], "left_semi")
        .groupBy("record")
        .count()
    )
    numbered_copies = (
        copy_counts.withColumn(
            "first", F.expr(f"explode(sequence(1L, count, {_COPIES_PER_TASK}L))")
        )
        .withColumn("content", F.expr("sha2(to_json(record), 256)"))
        .repartition(get_shuffle_partitions(documents.sparkSession), "content", "first")
        .withColumn("last", F.expr(f"least(first + {_COPIES_PER_TASK - 1}, count)"))
        .withColumn("copy", F.expr("explode(sequence(first, last))"))
        .selectExpr("concat_ws(' ', content, copy) AS identity", "record")
    )
    return join_lookup(records, duplicate_ids, ["identity"], "left_anti").unionByName(
        numbered_copies
    )
