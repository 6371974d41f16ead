"""Near-repeat analysis: incidents that are close in space and time, regardless of city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import has_valid_coordinates
from blotter.functions.severity import severity
from blotter.functions.times import DAY, epoch_micros_sql
from blotter.operators.joins import join_lookup
from blotter.operators.proximity import ProximitySearch
from blotter.sources.scratch import materialize

NEAR_REPEAT = ProximitySearch(metres=200, horizon=7 * DAY)

_POINT_KEYS = ["latitude", "longitude", "time"]


def near_repeat_counts(
    incidents: DataFrame, search: ProximitySearch = NEAR_REPEAT
) -> DataFrame:
    """For each incident, count nearby incidents that start strictly later and identify the first."""
    geocoded = _prepare_geocoded_incidents(incidents)
    follower_counts = materialize(
        search.followers(_aggregate_weighted_points(geocoded, _POINT_KEYS))
    )
    return join_lookup(
        geocoded.select("record_no", *_POINT_KEYS), follower_counts, _POINT_KEYS, "left"
    ).selectExpr("record_no", "coalesce(followers, 0) AS followers", "first_follower")


def near_repeat_chains(
    incidents: DataFrame, search: ProximitySearch = NEAR_REPEAT
) -> DataFrame:
    """Assign incidents to chains: connected components of near repeats with the same severity.

    ``chain_id`` is the lowest ``record_no`` in the chain. Isolated incidents are excluded.
    """
    geocoded = _prepare_geocoded_incidents(incidents)
    keys = ["severity", *_POINT_KEYS]
    points = _aggregate_weighted_points(geocoded, [*keys, "start_ts"])
    clusters = search.clusters(points, within=["severity"]).withColumnRenamed(
        "node", "point"
    )
    members = materialize(
        points.join(clusters, "point", "left")
        .filter("component IS NOT NULL OR weight > 1")
        .withColumn("component", F.coalesce("component", "point"))
    )
    chains = members.groupBy("component").agg(
        F.expr("min(point) AS chain_id"),
        F.expr("sum(weight) AS chain_size"),
        F.expr("min(start_ts) AS chain_start"),
        F.expr("max(start_ts) AS chain_end"),
    )
    chain_lookup = materialize(
        join_lookup(members.select("component", *keys), chains, ["component"])
    )
    return join_lookup(geocoded.select("record_no", *keys), chain_lookup, keys).select(
        "record_no", "severity", "chain_id", "chain_size", "chain_start", "chain_end"
    )


def _prepare_geocoded_incidents(incidents: DataFrame) -> DataFrame:
    return (
        incidents.filter(has_valid_coordinates())
        .filter("start_ts IS NOT NULL")
        .withColumns(
            {"time": F.expr(epoch_micros_sql("start_ts")), "severity": severity()}
        )
    )


def _aggregate_weighted_points(df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate rows with the same location and time into one weighted point, searched only once."""
    return materialize(
        df.groupBy(*keys).agg(
            F.expr("min(record_no) AS point"), F.expr("count(*) AS weight")
        )
    )
