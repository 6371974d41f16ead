"""Reports on dispatch delay, the time from the start of an incident until a unit is dispatched."""

from pyspark.sql import DataFrame

from blotter.functions.severity import severity
from blotter.functions.times import month_start, seconds_between
from blotter.operators.joins import join_lookup
from blotter.operators.medians import medians_from_counts
from blotter.operators.sliced_window import SlicedWindow

# Width of a delay histogram slice in seconds, which also caps the number of rows per slice.
_SLICE_SECONDS = 65_536


def with_delay(incidents: DataFrame) -> DataFrame:
    """Filter to incidents dispatched at or after their start time and add ``delay_seconds``."""
    return incidents.filter("dispatch_ts >= start_ts").withColumn(
        "delay_seconds", seconds_between("start_ts", "dispatch_ts")
    )


def dispatch_delay(incidents: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the mean delay, exact median delay and within-target count per severity."""
    counts = with_delay(incidents).groupBy(severity(), "delay_seconds").count()
    summary = medians_from_counts(
        join_lookup(counts, targets, ["severity"]),
        SlicedWindow(
            ["severity"], "delay_seconds", f"delay_seconds DIV {_SLICE_SECONDS}"
        ),
        "median_seconds",
        also=[
            "sum(count) AS incidents",
            "double(sum(CAST(delay_seconds AS DECIMAL(17)) * count)) / sum(count) AS avg_seconds",
            "sum(IF(delay_seconds <= target_seconds, count, 0)) AS within_target",
        ],
    )
    return summary.select(
        "severity", "incidents", "avg_seconds", "median_seconds", "within_target"
    )


def get_monthly_delays(incidents: DataFrame) -> DataFrame:
    """Return ``city``, ``month`` and ``delay_seconds`` for each incident with a valid delay."""
    return with_delay(incidents).select(
        "city", month_start("start_ts").alias("month"), "delay_seconds"
    )


def compute_monthly_delay_medians(delays: DataFrame) -> DataFrame:
    """Aggregate ``get_monthly_delays`` output into a count and exact median per city and month."""
    keys = ["city", "month"]
    return medians_from_counts(
        delays.groupBy(*keys, "delay_seconds").count(),
        SlicedWindow(keys, "delay_seconds", f"delay_seconds DIV {_SLICE_SECONDS}"),
        "median_seconds",
        also=["sum(count) AS incidents"],
    )
