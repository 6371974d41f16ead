"""Audit metrics for a cleaning run: the number of rows affected by each rule."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleaning.incidents import COORDINATES, TIME_COLUMNS, Rules, standardise
from blotter.functions.numbers import parse_number


def _parse_failure_sql(columns: Iterable[str]) -> str:
    return " OR ".join(
        f"({name} IS NOT NULL AND parsed_{name} IS NULL)" for name in columns
    )


_ROW_RULES = {
    "input": "true",
    "bad_timestamp": _parse_failure_sql(TIME_COLUMNS),
    "bad_coordinate": _parse_failure_sql(COORDINATES),
    "zero_coordinates": "parsed_latitude = 0 AND parsed_longitude = 0",
    "city_filled": "city IS NULL",
    "state_filled": "state IS NULL",
    "invalid_interval": "(parsed_end_date_time >= parsed_start_date_time) IS NOT TRUE",
}


def audit_cleaning(raw_df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one row per ``rule`` with its ``rows_affected``, counted before deduplication.

    A row may match several rules. ``input`` minus ``duplicate`` is the row count after cleaning.
    The input is scanned once.
    """
    parsed_df = standardise(raw_df).withColumns(
        {f"parsed_{name}": rules.parse_time(name) for name in TIME_COLUMNS}
        | {f"parsed_{name}": parse_number(name) for name in COORDINATES}
    )
    count_exprs = {
        rule: f"count_if({condition})" for rule, condition in _ROW_RULES.items()
    }
    count_exprs["duplicate"] = "count(*) - count(DISTINCT coalesce(incident_id, ''))"
    totals_df = parsed_df.agg(
        *(F.expr(expr).alias(rule) for rule, expr in count_exprs.items())
    )
    return totals_df.unpivot([], list(count_exprs), "rule", "rows_affected")
