"""Gap-based sessionisation: group rows that are close in time into episodes.

Rows are pre-aggregated to one span per time bucket, with buckets too short to contain an episode
boundary. Only the spans are sorted, so the work per key is bounded by the time range rather than
the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div_sql
from blotter.functions.times import epoch_micros_sql


def time_bucket(timestamp_col: str, max_gap: int) -> Column:
    """Return a timestamp's bucket index as ``stretch``; ``max_gap`` is in microseconds."""
    return F.expr(floor_div_sql(epoch_micros_sql(timestamp_col), max_gap + 1)).alias(
        "stretch"
    )


def assign_episode_ids(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add a per-key ``episode`` id, shared by spans at most ``max_gap`` microseconds apart.

    A span runs from ``first_start`` to ``last_start``. Spans may overlap or contain each other.
    """
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY first_start"
    max_previous_end_sql = f"max(last_start) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_episode_sql = f"{epoch_micros_sql('first_start')} - {epoch_micros_sql(max_previous_end_sql)} > {max_gap}"
    return (
        spans.withColumn("_breaks", F.expr(is_new_episode_sql))
        .withColumn("episode", F.expr(f"count_if(_breaks) OVER ({window_sql})"))
        .drop("_breaks")
    )
