"""Top-N selection and ordered deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import name_sql


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows of each group under an SQL ordering, ranked from 1.

    Spark applies a limit on ``row_number`` of up to 1,000 both before and after the shuffle
    (``WindowGroupLimit``), so each task shuffles at most ``limit`` rows per group.
    Null keys form their own group.
    """
    partition_by = ", ".join(map(name_sql, keys))
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return df.withColumn(rank, row_number).filter(f"{name_sql(rank)} <= {limit}")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate to the first row per key; ``dropDuplicates`` would keep an arbitrary one."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")
