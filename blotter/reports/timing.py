"""Reports on when incidents happen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div_sql
from blotter.functions.severity import severity
from blotter.functions.times import HOUR, epoch_micros_sql, month_start
from blotter.operators.counts import sum_by_group, count_incidents
from blotter.operators.sliced_window import SlicedWindow, running_sum
from blotter.reports.districts import with_district
from blotter.reports.tallies import SharedCounts, by_hour

_HOURS_PER_WEEK = 168
# Offset of the Unix epoch (a Thursday) from Monday 00:00, in hours.
_EPOCH_HOUR_OF_WEEK = 72


def shift_profile(incidents: DataFrame | SharedCounts, shifts: DataFrame) -> DataFrame:
    """Count total and severe incidents per weekday (Monday is 1) and shift.

    An incident is counted in every shift that covers its start hour.
    """
    severe_count = F.expr("IF(severity = 'SEVERE', incidents, 0)")
    hourly_counts = by_hour().of(incidents).withColumn("severe_incidents", severe_count)
    shift_hours = shifts.selectExpr(
        "shift",
        "explode(filter(sequence(0, 23), h -> from_hour <= h AND h < to_hour)) AS hour",
    )
    shift_counts = hourly_counts.join(shift_hours, "hour")
    return sum_by_group(
        shift_counts, ["weekday", "shift"], "incidents", "severe_incidents"
    )


def hour_of_week_risk(incidents: DataFrame) -> DataFrame:
    """Distribute each incident uniformly over its duration and sum by severity and hour of week.

    Each interval is split into a partial first hour, whole weeks, remaining whole hours and a
    partial last hour. Intervals with the same starting hour of week and remaining hours are
    aggregated before the explode, so the cost does not grow with an interval's length in weeks.
    """
    week = _HOURS_PER_WEEK
    intervals = (
        incidents.filter("end_ts >= start_ts")
        .select(
            severity(),
            F.expr(f"{epoch_micros_sql('start_ts')} AS began"),
            F.expr(f"{epoch_micros_sql('end_ts')} AS ended"),
        )
        .selectExpr(
            "*",
            f"{floor_div_sql('began', HOUR)} AS first_hour",
            f"{floor_div_sql('ended', HOUR)} AS last_hour",
        )
        .selectExpr(
            "*",
            "greatest(last_hour - first_hour - 1, 0) AS whole_hours",
            "IF(last_hour > first_hour, 1 / (ended - began), 0) AS rate",
        )
    )
    grouped = intervals.groupBy(
        "severity",
        F.expr(f"pmod(first_hour + {_EPOCH_HOUR_OF_WEEK}, {week}) AS first_slot"),
        F.expr(f"whole_hours % {week} AS extra_hours"),
    ).agg(
        F.expr(
            f"sum(IF(rate = 0, 1, ((first_hour + 1) * {HOUR} - began) * rate)) AS in_first"
        ),
        F.expr(f"sum((ended - last_hour * {HOUR}) * rate) AS in_last"),
        F.expr(f"sum({HOUR} * rate) AS in_extra"),
        F.expr(f"sum((whole_hours DIV {week}) * {HOUR} * rate) AS in_every"),
    )
    last_step = f"greatest(extra_hours + 1, IF(in_every > 0, {week - 1}, 0))"
    weight = f"""IF(step < {week}, in_every, 0) + CASE
        WHEN step = 0 THEN in_first WHEN step <= extra_hours THEN in_extra
        WHEN step = extra_hours + 1 THEN in_last ELSE 0 END"""
    weights = grouped.withColumn(
        "step", F.expr(f"explode(sequence(0, {last_step}))")
    ).selectExpr(
        "severity",
        f"int((first_slot + step) % {week} DIV 24 + 1) AS weekday",
        "int((first_slot + step) % 24) AS hour_of_day",
        f"{weight} AS expected_incidents",
    )
    keys = ["severity", "weekday", "hour_of_day"]
    return sum_by_group(weights, keys, "expected_incidents").filter(
        "expected_incidents > 0"
    )


def rolling_city_counts(incidents: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute daily counts per city with a 7-day rolling sum and trailing baseline statistics.

    Days without incidents count as 0. A ``spike`` is a day with at least 3 incidents and a count
    more than three standard deviations above the baseline mean. Each city's window partition has
    at most one row per calendar day.
    """
    dated_incidents = incidents.filter("start_ts IS NOT NULL")
    daily_counts = count_incidents(
        dated_incidents, "city", F.expr("date(start_ts) AS day")
    )
    window_prefix = "PARTITION BY city ORDER BY unix_date(day) RANGE BETWEEN"
    baseline_window = (
        f"OVER ({window_prefix} {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    decimal_count = "CAST(incidents AS DECIMAL(15))"
    # For n baseline days, excess = n * (incidents - mean) and spread = n^2 * variance.
    return (
        daily_counts.selectExpr(
            "*",
            f"sum(incidents) OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW) AS last_7_days",
            f"coalesce(sum({decimal_count}) {baseline_window}, 0) AS total",
            f"coalesce(sum({decimal_count} * {decimal_count}) {baseline_window}, 0) AS squares",
        )
        .selectExpr(
            "*",
            f"{baseline_days} * {decimal_count} - total AS excess",
            f"{baseline_days} * squares - total * total AS spread",
        )
        .selectExpr(
            "city",
            "day",
            "incidents",
            "last_7_days",
            f"double(total) / {baseline_days} AS base_mean",
            f"sqrt(double(spread)) / {baseline_days} AS base_stddev",
            "incidents >= 3 AND excess > 0 AND excess * excess > 9 * spread AS spike",
        )
    )


def peak_open_incidents(incidents: DataFrame, cities: DataFrame) -> DataFrame:
    """Find peak concurrent incidents per district and month, and when the peak was first reached.

    Each start adds 1 and each end subtracts 1. The running sum is sliced by day so that no task
    sorts an entire district, and is evaluated only at incident start times.
    """
    intervals = incidents.filter("end_ts > start_ts").select(
        "city", "start_ts", "end_ts"
    )
    event_counts = (
        with_district(intervals, cities)
        .selectExpr("district", "stack(2, start_ts, 1, end_ts, -1) AS (moment, step)")
        .groupBy("district", "moment")
        .agg(
            F.expr("count_if(step > 0) AS opened"),
            F.expr("count_if(step < 0) AS closed"),
        )
    )
    window = SlicedWindow(["district"], "moment", slice_by="date(moment)")
    return (
        window.apply(event_counts, open=running_sum("opened - closed"))
        .filter("opened > 0")
        .groupBy("district", month_start("moment").alias("month"))
        .agg(
            F.expr("max(open) AS peak_open"),
            F.expr("min_by(moment, struct(-open, moment)) AS peak_ts"),
        )
    )
