"""Reports on street blocks. An address is a pair of ``city`` and ``block_address``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.times import MINUTE, epoch_micros_sql, seconds_between
from blotter.operators.episodes import assign_episode_ids, time_bucket
from blotter.operators.joins import join_lookup
from blotter.operators.medians import medians_from_counts
from blotter.operators.sliced_window import HotKeyWindow, SlicedWindow, previous
from blotter.sources.scratch import materialize

ADDRESS_KEYS = ["city", "block_address"]


def filter_known_address_and_time(incidents: DataFrame) -> DataFrame:
    """Return incidents that have both a block address and a start time."""
    return incidents.filter("block_address IS NOT NULL AND start_ts IS NOT NULL")


def repeat_addresses(incidents: DataFrame, quick_repeat_days: int = 30) -> DataFrame:
    """Return addresses with multiple incidents and statistics on the gaps between start times.

    ``quick_repeats`` counts gaps of at most ``quick_repeat_days`` between consecutive incidents.
    ``median_gap_seconds`` is the exact median of all gaps. Equal start times give a gap of 0.
    """
    start_times = filter_known_address_and_time(incidents).selectExpr(
        *ADDRESS_KEYS, "start_ts", f"{epoch_micros_sql('start_ts')} AS moment"
    )
    timestamp_counts = start_times.groupBy(*ADDRESS_KEYS, "start_ts", "moment").count()
    intervals = (
        HotKeyWindow.fit(start_times, ADDRESS_KEYS, "moment")
        .apply(timestamp_counts, earlier_ts=previous("start_ts"))
        .selectExpr(
            *ADDRESS_KEYS,
            "start_ts",
            "stack(2, earlier_ts, 1L, start_ts, count - 1) AS (from_ts, gaps)",
        )
        .filter("from_ts IS NOT NULL AND gaps > 0")
    )
    histogram = intervals.groupBy(
        *ADDRESS_KEYS, seconds_between("from_ts", "start_ts").alias("gap")
    ).agg(
        F.expr("sum(gaps) AS count"),
        F.expr("min(from_ts) AS first_start"),
        F.expr("max(start_ts) AS last_start"),
    )
    # k distinct gaps span at least ~k^2/2 seconds, so a century has under 80,000 per address.
    return medians_from_counts(
        histogram,
        SlicedWindow(ADDRESS_KEYS, "gap"),
        "median_gap_seconds",
        also=[
            "sum(count) + 1 AS incidents",
            "min(first_start) AS first_start",
            "max(last_start) AS last_start",
            f"sum(IF(gap <= {quick_repeat_days * 86_400}, count, 0)) AS quick_repeats",
        ],
    )


def double_reports(incidents: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Return the rows of events that were reported under more than one incident id.

    Rows with the same address and offence name (ignoring case and spaces) are sessionised into
    events, with at most ``max_gap_minutes`` between consecutive start times. ``first_record_no``
    identifies the event's earliest row, and ``reports`` is its row count.
    """
    keys = [*ADDRESS_KEYS, "offence"]
    max_gap = max_gap_minutes * MINUTE
    rows = (
        filter_known_address_and_time(incidents)
        .filter("crime_name1 IS NOT NULL")
        .select(
            "record_no",
            "incident_id",
            "start_ts",
            *ADDRESS_KEYS,
            F.expr("replace(lower(crime_name1), ' ', '') AS offence"),
            time_bucket("start_ts", max_gap),
        )
    )
    bucket_stats = rows.groupBy(*keys, "stretch").agg(
        F.expr("min(start_ts) AS first_start"),
        F.expr("max(start_ts) AS last_start"),
        F.expr("min(struct(start_ts, record_no)) AS first_row"),
        F.expr("min(incident_id) AS lowest_id"),
        F.expr("max(incident_id) AS highest_id"),
        F.expr("count(*) AS reports"),
    )
    event_window = f"OVER (PARTITION BY {', '.join(keys)}, episode)"
    duplicate_buckets = (
        assign_episode_ids(bucket_stats, keys, max_gap)
        .selectExpr(
            *keys,
            "stretch",
            f"(min(first_row) {event_window}).record_no AS first_record_no",
            f"sum(reports) {event_window} AS reports",
            f"min(lowest_id) {event_window} < max(highest_id) {event_window} AS has_several_ids",
        )
        .filter("has_several_ids")
    )
    return join_lookup(rows, materialize(duplicate_buckets), [*keys, "stretch"]).select(
        "record_no", "incident_id", "first_record_no", "reports"
    )
