"""Row key distribution: measure skew per key design and estimate split points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import global_aggregate
from blotter.operators.sliced_window import SlicedWindow, running_sum
from blotter.sources.scratch import materialize
from blotter.sources.tables import create_literal_df

# SQL expression for a row's bucket under each candidate key design.
KEY_DESIGNS = {
    "city": "city",
    "month": "coalesce(regexp_replace(string(date(start_ts)), '-..$', ''), 'none')",
    "salt": "left(md5(coalesce(incident_id, 'none')), 1)",
}

_SORT_COLUMNS = ["city", "start_ts", "record_no"]


def measure_key_skew(
    incidents: DataFrame, designs: dict[str, str] = KEY_DESIGNS
) -> DataFrame:
    """Return the row count per key design and bucket, and its ratio to the design's mean."""
    stack_args = ", ".join(
        f"'{name}', {bucket_sql}" for name, bucket_sql in designs.items()
    )
    counts = (
        incidents.selectExpr(f"stack({len(designs)}, {stack_args}) AS (design, bucket)")
        .groupBy("design", "bucket")
        .agg(F.expr("count(*) AS row_count"))
    )
    means = counts.groupBy("design").agg(F.expr("avg(row_count) AS mean"))
    means_map = global_aggregate(
        means, "map_from_entries(collect_list(struct(design, mean)))"
    )
    return counts.withColumn("means", means_map).selectExpr(
        "design", "bucket", "row_count", "row_count / means[design] AS ratio_to_mean"
    )


def estimate_split_points(
    incidents: DataFrame, num_ranges: int = 32, rel_error: float = 0.001
) -> DataFrame:
    """Estimate split points for equal-sized ranges ordered by city, start time and ``record_no``.

    Each task sorts its partition and samples every ``stride``-th row. A row's rank in the sample
    gives its global position to within ``rel_error`` of the total row count, for any distribution.
    Only the sample, about ``1 / rel_error`` rows per task, is shuffled.
    """
    keys = incidents.select(*_SORT_COLUMNS)
    partition_sizes = [
        size for _, size in keys.groupBy(F.spark_partition_id()).count().collect()
    ]
    total_rows = sum(partition_sizes)
    stride = max(1, int(rel_error * total_rows / max(len(partition_sizes), 1)))
    sample = materialize(
        keys.sortWithinPartitions(*_SORT_COLUMNS)
        .withColumn(
            "place", F.expr("monotonically_increasing_id() % shiftleft(1L, 33) + 1")
        )
        .filter(f"place % {stride} = 0")
        .orderBy(*_SORT_COLUMNS)
        .selectExpr(
            *_SORT_COLUMNS,
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    max_rank = sum(size // stride for size in partition_sizes)
    ranks = [
        (
            split_no,
            min(max(round(split_no * total_rows / num_ranges / stride), 1), max_rank),
        )
        for split_no in range(1, num_ranges)
    ]
    ranked = SlicedWindow([], "place", slice_by="part").apply(
        sample, rank=running_sum("1")
    )
    target_ranks = create_literal_df(
        incidents.sparkSession, ranks, "split_no INT, rank BIGINT"
    )
    return ranked.join(target_ranks, "rank").select("split_no", *_SORT_COLUMNS)
