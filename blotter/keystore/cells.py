"""Bulk-load files for a wide-column store: one cell per row key and column qualifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cleaning.steps import format_timestamps
from blotter.keystore.keys import KEY_FIELDS, with_row_key
from blotter.sources.tables import replace_parquet

TIME_QUALIFIERS = ("dispatch_ts", "end_ts")
TEXT_QUALIFIERS = ("crime_name1", "state", "place", "block_address", "remarks")
NUMBER_QUALIFIERS = ("latitude", "longitude")


def write_cells(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Write cells sorted by row key and qualifier, and return the written data.

    Each cell keeps the latest non-null value by ``loaded_at``, with ties broken by the highest
    ``record_no``. Output files have non-overlapping key ranges. Rows are exploded into cells only
    after both shuffles.
    """
    qualifiers = sorted(TIME_QUALIFIERS + TEXT_QUALIFIERS + NUMBER_QUALIFIERS)
    latest_puts = (
        format_timestamps(incidents, TIME_QUALIFIERS)
        .groupBy(*KEY_FIELDS)
        .agg(*map(_latest_put, qualifiers))
    )
    cells = (
        with_row_key(latest_puts)
        .repartitionByRange("row_key")
        .selectExpr(
            "row_key",
            *KEY_FIELDS,
            f"inline(array({', '.join(map(_cell_sql, qualifiers))}))",
        )
        .filter("cell_ts IS NOT NULL")
        .sortWithinPartitions("row_key", "qualifier")
    )
    return replace_parquet(cells, output_dir)


def _latest_put(name: str) -> Column:
    put_sql = f"struct(loaded_at, record_no, {name} AS value)"
    return F.expr(f"max({put_sql}) FILTER (WHERE {name} IS NOT NULL) AS {name}")


def _cell_sql(name: str) -> str:
    value_sql = f"{name}.value"
    text_sql, number_sql = (
        ("NULL", value_sql) if name in NUMBER_QUALIFIERS else (value_sql, "NULL")
    )
    return f"""struct('{name}' AS qualifier, string({text_sql}) AS text_value,
        double({number_sql}) AS number_value, {name}.loaded_at AS cell_ts)"""
