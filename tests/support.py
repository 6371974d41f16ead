"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.sources.tables import SCHEMAS, create_literal_df, table_path

HEADER = (
    "Incident ID,Dispatch Date / Time,Start_Date_Time,End_Date_Time,Crime Name1,"
    "City,State,Latitude,Longitude,Place,Block Address,Remarks"
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input table from dicts. The first column defaults to the 1-based row number."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    defaults = {
        "crime_incidents": {
            "city": "Kelm",
            "state": "MD",
            "loaded_at": at("2020-01-01"),
        },
        "incident_export": {"batch_no": 1, "received_at": at("2022-02-01")},
    }.get(name, {})
    records = [
        {columns[0]: row_no, **defaults, **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    assert all(set(row) <= set(columns) for row in records)
    return create_literal_df(
        spark,
        [[row.get(column) for column in columns] for row in records],
        SCHEMAS[name],
    )


def make_incidents(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "crime_incidents", list(rows))


def raw(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "incident_export", list(rows))


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic nulls-first order, optionally selecting columns."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    arrow_table = arrow_table.select(columns) if columns else arrow_table
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = arrow_table.sort_by(
        [(f.name, "ascending") for f in sort_fields], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), pa.table(connect_duckdb(data_dir).sql(sql)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(collect_sorted(actual), collect_sorted(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_shuffled(df: DataFrame, table_name: str) -> bool:
    """Return whether the plan has an Exchange between any scan of the table and the result."""

    def check_scans(node, below_exchange: bool) -> list[bool]:
        if node.nodeName().startswith("Scan") and table_name in node.nodeName():
            return [below_exchange]
        children = [node.children().apply(i) for i in range(node.children().size())]
        below_exchange |= "Exchange" in node.nodeName()
        return [
            flag for child in children for flag in check_scans(child, below_exchange)
        ]

    exchange_flags = check_scans(
        df._jdf.queryExecution().executedPlan().initialPlan(), False
    )
    assert exchange_flags, f"{table_name} is not read"
    return any(exchange_flags)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute the connected components of an edge list with a naive reference algorithm."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        if merged != component_by_node.get(a) or merged != component_by_node.get(b):
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def with_read_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``accumulator`` is incremented each time a job reads a row."""
    increment_udf = F.udf(lambda _: accumulator.add(1) is None, "boolean")
    return df.filter(increment_udf(df.columns[0]))


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Wrap ``df`` so that any job that evaluates ``column`` fails."""
    failing_expr = f"IF(spark_partition_id() >= 0, raise_error('stopped'), {column})"
    return df.withColumn(column, F.expr(failing_expr))
