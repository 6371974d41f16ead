"""Exact medians that, unlike ``percentile``, do not collect a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.sliced_window import SlicedWindow, group_sum, running_sum


def medians_from_counts(
    counts: DataFrame, window: SlicedWindow, output_col: str, also: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median of each group in a histogram as ``output_col``.

    ``counts`` has one row per group and value, with its ``count``; ``window`` is partitioned by the
    group keys and ordered by the value. For an even total the median is the mean of the two middle
    values. ``also`` lists additional SQL aggregates over the rows of ``counts``.
    """
    cumulative = window.apply(
        counts, _up_to=running_sum("count"), _total=group_sum("count")
    )
    lower = f"min({window.order}) FILTER (WHERE 2 * _up_to >= _total)"
    upper = f"min({window.order}) FILTER (WHERE 2 * _up_to > _total)"
    return cumulative.groupBy(*window.keys).agg(
        *map(F.expr, also), F.expr(f"({lower} + {upper}) / 2").alias(output_col)
    )
