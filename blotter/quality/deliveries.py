"""Checks on raw exports: batch validation, conflicting duplicates and warehouse reconciliation."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleaning.incidents import Rules, clean_incidents, clean_values
from blotter.functions.severity import severity, severity_rank
from blotter.operators.joins import join_lookup, salted_join
from blotter.operators.skew import HotKeys
from blotter.sources.tables import replace_parquet

# Columns compared to decide whether two records of an incident match.
COMPARED_COLUMNS = (
    "dispatch_ts",
    "start_ts",
    "end_ts",
    "crime_name1",
    "city",
    "state",
    "latitude",
    "longitude",
)


def validate_batches(
    raw: DataFrame, max_bad_share: float = 0.25, rules: Rules = Rules()
) -> DataFrame:
    """Count the rows in each batch that lack a usable id, start time or coordinates.

    A batch has ``passed`` if none of the three counts exceeds ``max_bad_share`` of its rows.
    """
    threshold = Fraction(max_bad_share).limit_denominator(1_000_000)
    max_missing_sql = "greatest(no_id, no_start, no_position)"
    return (
        clean_values(raw, rules)
        .groupBy("batch_no")
        .agg(
            F.expr("count(*) AS input_rows"),
            F.expr("count_if(incident_id IS NULL) AS no_id"),
            F.expr("count_if(start_ts IS NULL) AS no_start"),
            F.expr("count_if(latitude IS NULL OR longitude IS NULL) AS no_position"),
        )
        .withColumn(
            "passed",
            F.expr(
                f"{max_missing_sql} * {threshold.denominator} <= input_rows * {threshold.numerator}"
            ),
        )
    )


def route_batches_by_quality(
    raw: DataFrame, output_dir: str, max_bad_share: float = 0.25, rules: Rules = Rules()
) -> DataFrame:
    """Route whole batches, unchanged, to ``<output_dir>/passed`` or ``<output_dir>/quarantine``.

    Returns the results of ``validate_batches``, which are saved in ``<output_dir>/verdicts``.
    """
    validation_results = replace_parquet(
        validate_batches(raw, max_bad_share, rules), f"{output_dir}/verdicts"
    )
    failed_batches = validation_results.filter("NOT passed").select("batch_no")
    for subdir, how in (("passed", "left_anti"), ("quarantine", "left_semi")):
        routed = join_lookup(raw, failed_batches, ["batch_no"], how).select(
            *raw.columns
        )
        replace_parquet(routed, f"{output_dir}/{subdir}")
    return validation_results


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Summarise what keep-first deduplication discards for each duplicated incident id.

    ``variants`` counts the distinct cleaned records, and ``worst_severity`` may be higher than
    the ``kept_severity`` that reports will show.

    Rows are shuffled once, by id. Only hot keys too large for one task are pre-aggregated by variant.
    """
    rows = clean_values(raw).select("row_no", "incident_id", *COMPARED_COLUMNS)
    is_hot_key = F.expr(f"{HotKeys.find(rows, ['incident_id']).pieces_sql()} > 1")
    window = f"PARTITION BY incident_id ORDER BY {', '.join(COMPARED_COLUMNS)}"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    duplicates = (
        rows.filter(~is_hot_key)
        .withColumns(
            {
                "variant": F.expr(f"dense_rank() OVER ({window})"),
                "id_rows": F.expr(f"count(*) OVER ({unbounded_window})"),
            }
        )
        .filter("id_rows >= 2")
    )
    hot_key_variants = (
        rows.filter(is_hot_key)
        .groupBy("incident_id", *COMPARED_COLUMNS)
        .agg(F.expr("count(*) AS copies"), F.expr("min(row_no) AS row_no"))
    )
    return _summarise_id_conflicts(
        duplicates, input_rows="count(*)", variants="max(variant)"
    ).unionByName(
        _summarise_id_conflicts(
            hot_key_variants, input_rows="sum(copies)", variants="count(*)"
        )
    )


def _summarise_id_conflicts(df: DataFrame, input_rows: str, variants: str) -> DataFrame:
    """Summarise each duplicated id, using the given SQL aggregates to count rows and variants."""
    return (
        df.withColumn("severity", severity())
        .groupBy("incident_id")
        .agg(
            F.expr(f"{input_rows} AS input_rows"),
            F.expr("min(row_no) AS kept_row_no"),
            F.expr(f"bigint({variants}) AS variants"),
            F.expr("min_by(severity, row_no) AS kept_severity"),
            F.min_by("severity", severity_rank()).alias("worst_severity"),
        )
        .filter("input_rows >= 2")
    )


def reconcile(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile the cleaned export with the stored rows by incident id. Null ids never match.

    ``status`` is ``new``, ``stored_only``, ``same`` or ``changed``. For changed rows,
    ``changed_columns`` lists the columns that differ.
    """
    columns_sql = ", ".join(COMPARED_COLUMNS)
    stored_rows = stored.selectExpr(
        "incident_id", "record_no", f"struct({columns_sql}) AS stored"
    )
    export_rows = clean_incidents(raw).selectExpr(
        "incident_id", "row_no", f"struct({columns_sql}) AS sent"
    )
    diff_sql = ", ".join(
        f"IF(stored.{c} <=> sent.{c}, NULL, '{c}')" for c in COMPARED_COLUMNS
    )
    status_sql = """CASE WHEN record_no IS NULL THEN 'new' WHEN row_no IS NULL THEN 'stored_only'
        WHEN differences = '' THEN 'same' ELSE 'changed' END"""
    return (
        salted_join(stored_rows, export_rows, ["incident_id"], "full")
        .withColumn("differences", F.expr(f"concat_ws(',', {diff_sql})"))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "record_no",
            "row_no",
            "incident_id",
            "status",
            "IF(status = 'changed', differences, NULL) AS changed_columns",
        )
    )
