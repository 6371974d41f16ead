"""Materialized median delays. Medians are not additive, so a refresh recomputes affected groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import join_lookup
from blotter.reports.delays import compute_monthly_delay_medians, get_monthly_delays
from blotter.sources.keyed_table import UpsertTable
from blotter.sources.scratch import materialize

_GROUP = ["city", "month"]
_SCHEMA = "city STRING, month DATE, incidents BIGINT, median_seconds DOUBLE, refreshed BOOLEAN"


class DelayMedians:
    """A path-based table of dispatch delay counts and exact medians by city and month."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, f"{folder}/delay_medians", _SCHEMA, _GROUP)

    def build(self, incidents_df: DataFrame) -> None:
        """Compute the initial statistics and write them as batch 0."""
        stats_df = compute_monthly_delay_medians(get_monthly_delays(incidents_df))
        self._table.append(0, stats_df.withColumn("refreshed", F.lit(False)))

    def refresh(
        self, batch_id: int, incidents_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Recompute the groups affected by ``new_df``; ``incidents_df`` must include those rows."""
        affected_groups = materialize(
            get_monthly_delays(new_df).select(*_GROUP).distinct()
        )
        delays_df = join_lookup(
            get_monthly_delays(incidents_df), affected_groups, _GROUP, "left_semi"
        )
        stats_df = compute_monthly_delay_medians(delays_df)
        self._table.append(batch_id, stats_df.withColumn("refreshed", F.lit(True)))

    def read(self) -> DataFrame:
        """Return the current statistics; ``refreshed`` flags groups recomputed by a refresh."""
        return self._table.current()
