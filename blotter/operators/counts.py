"""Aggregation helpers for row counts and sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_incidents(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the rows in each group, as the column ``incidents``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS incidents"))


def sum_by_group(
    df: DataFrame, keys: Sequence[str | Column], *measures: str
) -> DataFrame:
    """Sum the ``measures`` of each group, keeping their column names."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def global_aggregate(df: DataFrame, aggregate_sql: str) -> Column:
    """Return an SQL aggregate over all of ``df`` as a scalar subquery column."""
    return df.selectExpr(aggregate_sql).scalar()
