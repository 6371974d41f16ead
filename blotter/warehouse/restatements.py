"""Point-in-time reports: an analysis version covers rows loaded at or before its ``created_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import severity
from blotter.functions.times import month_start
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup
from blotter.reports.districts import with_district
from blotter.sources.scratch import materialize
from blotter.warehouse.versions import latest_versions


def counts_by_version(
    incidents: DataFrame, versions: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return counts by district and severity as of each version, with the change from the previous.

    Each load is assigned to the first version that includes it and carried forward by a running
    total, so the incidents are read once, not once per version. The windows here run over the
    version log, which has one row per published run.
    """
    timeline = materialize(
        versions.selectExpr(
            "version_id",
            "created_at",
            "row_number() OVER (ORDER BY created_at, version_id) AS step",
            "lag(created_at) OVER (ORDER BY created_at, version_id) AS since",
            "lag(version_id) OVER (ORDER BY version_id) AS predecessor",
        )
    )
    load_counts = with_district(
        count_incidents(incidents, "city", severity(), "loaded_at"), cities
    )
    partition_by = "PARTITION BY district, severity"
    running_totals = (
        sum_by_group(
            _with_first_step(load_counts, timeline),
            ["district", "severity", "step"],
            "incidents",
        )
        .withColumn("steps", global_aggregate(timeline, "max(step)"))
        .selectExpr(
            "district",
            "severity",
            "step",
            f"sum(incidents) OVER ({partition_by} ORDER BY step) AS incidents",
            f"coalesce(lead(step) OVER ({partition_by} ORDER BY step) - 1, steps) AS last_step",
        )
        .withColumn("step", F.expr("explode(sequence(step, last_step))"))
    )
    window = f"OVER ({partition_by} ORDER BY version_id)"
    previous_count = (
        f"IF(lag(version_id) {window} = predecessor, lag(incidents) {window}, 0)"
    )
    return running_totals.join(timeline, "step").selectExpr(
        "version_id",
        "district",
        "severity",
        "incidents",
        f"incidents - {previous_count} AS change",
    )


def _with_first_step(load_counts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Range join each load to its period on the timeline, using the month as the join key."""

    def month_no_sql(ts: str) -> str:
        return f"year({ts}) * 12 + month({ts})"

    months_sql = f"sequence({month_no_sql('coalesce(since, created_at)')}, {month_no_sql('created_at')})"
    periods = timeline.withColumn("month_no", F.expr(f"explode({months_sql})"))
    loads_with_month = load_counts.withColumn(
        "seen_from",
        F.greatest("loaded_at", global_aggregate(timeline, "min(created_at)")),
    ).withColumn("month_no", F.expr(month_no_sql("seen_from")))
    return join_lookup(loads_with_month, periods, ["month_no"]).filter(
        "loaded_at <= created_at AND (since IS NULL OR loaded_at > since)"
    )


def version_diff(
    incidents: DataFrame, versions: DataFrame, num_versions: int = 10
) -> DataFrame:
    """Return monthly counts that differ between the oldest and newest of the last ``num_versions``.

    Past months appear here when late-arriving rows have restated them.
    """
    version_bounds = global_aggregate(
        latest_versions(versions, num_versions),
        """struct(min(version_id) AS old_version, min_by(created_at, version_id) AS old_at,
                  max(version_id) AS new_version, max_by(created_at, version_id) AS new_at)""",
    )
    return (
        incidents.withColumn("ends", version_bounds)
        .groupBy(
            "city",
            month_start("start_ts").alias("month"),
            severity(),
            "ends.old_version",
            "ends.new_version",
        )
        .agg(
            F.expr("count_if(loaded_at <= ends.old_at) AS old_incidents"),
            F.expr("count_if(loaded_at <= ends.new_at) AS new_incidents"),
        )
        .filter("old_incidents <> new_incidents")
    )


def reporting_lag(
    incidents: DataFrame, lag_days: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Return the monthly share of incidents loaded within each of ``lag_days`` of their start time.

    This shows how complete a new version is and how long a grace period should be. Rows whose
    start time is null or later than their load time are excluded.
    """

    def loaded_share_sql(days: int) -> str:
        return (
            f"avg(int(loaded_at <= start_ts + INTERVAL '{days}' DAY)) AS by_day_{days}"
        )

    return (
        incidents.filter("start_ts <= loaded_at")
        .groupBy(month_start("start_ts").alias("month"))
        .agg(
            F.expr("count(*) AS incidents"),
            *(F.expr(loaded_share_sql(days)) for days in lag_days),
        )
    )
