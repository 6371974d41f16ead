"""Split a table into consecutive batches to load a backlog incrementally.

Each batch is a range filter on a non-null column, which Spark pushes down to the scan.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from blotter.functions.text import literal_sql


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into half-open ``[lower, upper)`` ranges of ``column``.

    ``boundaries`` are strings, cast to the column's type. The first and last ranges are unbounded.
    """
    data_type = df.schema[column].dataType.simpleString()
    bounds = [
        f"CAST({literal_sql(boundary)} AS {data_type})" for boundary in boundaries
    ]
    batches = []
    for lower, upper in pairwise([None, *bounds, None]):
        batch = df.filter(f"{column} >= {lower}") if lower else df
        batches.append(batch.filter(f"{column} < {upper}") if upper else batch)
    return batches


def split_by_quantiles(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into similar-sized batches. Equal values share a batch, so some may be empty."""
    if num_batches == 1:
        return [df]
    fractions_sql = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    quantiles_sql = f"CAST(percentile_approx({column}, array({fractions_sql}), 100) AS ARRAY<STRING>)"
    boundaries = df.selectExpr(quantiles_sql).first()[0]
    return (
        [df.limit(0)] * num_batches
        if boundaries is None
        else split_at_boundaries(df, column, boundaries)
    )
