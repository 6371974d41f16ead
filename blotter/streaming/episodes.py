"""Streaming sessionization of incidents into episodes per street block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import HOUR
from blotter.operators.episodes import assign_episode_ids, time_bucket
from blotter.reports.addresses import ADDRESS_KEYS, filter_known_address_and_time
from blotter.sources.keyed_table import UpsertTable
from blotter.streaming.job import StreamJob

_SCHEMA = """city STRING, block_address STRING, first_start TIMESTAMP_NTZ, last_start TIMESTAMP_NTZ,
    incidents BIGINT"""


class AddressEpisodes(StreamJob):
    """Maintain episodes per address: sessions of incidents starting less than ``gap_hours`` apart.

    Only episode aggregates are stored, not their rows. A late row may extend an episode or merge
    several. A superseded episode is overwritten with a tombstone that has 0 incidents.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_hours: int = 72, min_rows: int = 3
    ):
        super().__init__(spark, folder)
        self.max_gap = gap_hours * HOUR - 1
        self.min_rows = min_rows
        keys = [*ADDRESS_KEYS, "first_start"]
        self.episodes = UpsertTable(
            spark, f"{folder}/episodes", _SCHEMA, keys, lookup_keys=ADDRESS_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_known_address_and_time(stream).select(*ADDRESS_KEYS, "start_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.groupBy(
            *ADDRESS_KEYS, time_bucket("start_ts", self.max_gap)
        ).agg(
            F.expr("min(start_ts) AS first_start"),
            F.expr("max(start_ts) AS last_start"),
            F.expr("count(*) AS incidents"),
        )
        existing = self.episodes.current_for(batch, before=batch_id).filter(
            "incidents > 0"
        )
        intervals = incoming.unionByName(
            existing.withColumn("stored_as", F.col("first_start")),
            allowMissingColumns=True,
        )
        upserts = (
            assign_episode_ids(intervals, ADDRESS_KEYS, self.max_gap)
            .groupBy(*ADDRESS_KEYS, "episode")
            .agg(
                F.expr("min(first_start) AS began"),
                F.expr("max(last_start) AS last_start"),
                F.expr("sum(incidents) AS incidents"),
                F.expr("collect_list(stored_as) AS replaced"),
                F.expr("any(stored_as IS NULL) AS has_new_rows"),
            )
            .filter("has_new_rows")
            .withColumn(
                "first_start", F.expr("explode(array_union(array(began), replaced))")
            )
            .withColumn("incidents", F.expr("IF(first_start = began, incidents, 0)"))
        )
        self.episodes.append(batch_id, upserts)

    def result(self) -> DataFrame:
        """Return episodes with at least ``min_rows`` incidents, including those still open."""
        return self.episodes.current().filter(f"incidents >= {max(self.min_rows, 1)}")
