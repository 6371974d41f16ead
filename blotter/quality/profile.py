"""Build a table's data dictionary with profiling statistics for each column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import name_sql
from blotter.sources.tables import create_literal_df
from blotter.warehouse.dictionary import COLUMN_DESCRIPTIONS


def profile_columns(
    df: DataFrame, descriptions: Mapping[str, str] = COLUMN_DESCRIPTIONS
) -> DataFrame:
    """Return each column's type, description, max length, and null, distinct and top-value counts.

    All statistics are exact and computed in a single scan.
    """
    dtypes = df.dtypes
    casts_sql = ", ".join(_as_text_sql(name, data_type) for name, data_type in dtypes)
    column_stats = (
        df.selectExpr(f"posexplode(array({casts_sql})) AS (index, value)")
        .groupBy("index", "value")
        .count()
        .groupBy(F.expr("index + 1 AS column_pos"))
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_value_rows"),
            F.expr("max(length(value)) AS longest"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (name, position, data_type, descriptions.get(name, "Not described yet."))
            for position, (name, data_type) in enumerate(dtypes, start=1)
        ],
        "column_name STRING, column_pos INT, data_type STRING, meaning STRING",
    )
    count_columns = ["null_rows", "distinct_values", "top_value_rows"]
    return (
        column_metadata.join(column_stats, "column_pos", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "column_name",
            "column_pos",
            "data_type",
            *count_columns,
            "IF(data_type = 'string', longest, NULL) AS max_length",
            "meaning",
        )
    )


def _as_text_sql(name: str, data_type: str) -> str:
    # Adding zero normalises -0.0 to 0.0 so that both cast to the same string.
    plus_zero = " + 0" if data_type in ("float", "double") else ""
    return f"CAST({name_sql(name)}{plus_zero} AS STRING)"
