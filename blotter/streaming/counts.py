"""Streaming jobs that maintain counts incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.incidents import HAS_ID, clean_values
from blotter.functions.severity import severity
from blotter.functions.times import parse_time
from blotter.operators.counts import sum_by_group
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import keep_first
from blotter.operators.sliced_window import SlicedWindow, earlier_max
from blotter.parallel import run_concurrently
from blotter.reports.districts import with_district
from blotter.sources.batch_table import BatchTable
from blotter.sources.keyed_table import UpsertTable
from blotter.sources.tables import SCHEMAS
from blotter.streaming.job import StreamJob


class CorrectedCounts(StreamJob):
    """Count incidents by city and severity, allowing corrections to move them between groups.

    An incident's current record is its raw row with the highest ``row_no``, regardless of arrival
    order. Each micro-batch upserts the changed records along with their previous group, and the
    counts are updated from those changes alone.
    """

    _GROUP = ["city", "severity"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_schema = "city STRING, severity STRING"
        schema = f"incident_id STRING, row_no BIGINT, {group_schema}, left_group STRUCT<{group_schema}>"
        self.records = UpsertTable(spark, f"{folder}/records", schema, ["incident_id"])
        self.counts = BatchTable(
            spark, f"{folder}/counts", f"{group_schema}, incidents BIGINT"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_values(stream.filter(HAS_ID)).select(
            "incident_id", "row_no", "city", severity()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.records.current_for(batch, before=batch_id).selectExpr(
            "incident_id",
            "row_no AS stored_row_no",
            "struct(city, severity) AS left_group",
        )
        incoming = keep_first(batch, ["incident_id"], "row_no DESC")
        upsert_candidates = incoming.join(existing, "incident_id", "left")
        self.records.append(
            batch_id,
            upsert_candidates.filter("stored_row_no IS NULL OR row_no > stored_row_no"),
        )

        deltas = self.records.read_batch(batch_id).selectExpr(
            """stack(2, city, severity, 1L, left_group.city, left_group.severity, -1L)
                AS (city, severity, incidents)"""
        )
        combined = self.counts.read_last(before=batch_id).unionByName(deltas.dropna())
        self.counts.append(
            batch_id,
            sum_by_group(combined, self._GROUP, "incidents").filter("incidents > 0"),
        )

    def result(self) -> DataFrame:
        """Return the current non-zero ``incidents`` counts by city and severity."""
        return self.counts.read_last()


class DistrictWindowCounts(StreamJob):
    """Count loaded incidents per district in 24-hour windows that slide every six hours.

    Spark keeps the counts as streaming state, which grows with the time range, not the row count.
    Each micro-batch upserts the windows that it changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self.cities = cities
        schema = """district STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ,
            incidents BIGINT, severe_incidents BIGINT"""
        self.windows = UpsertTable(
            spark, f"{folder}/windows", schema, ["district", "window_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        incidents = stream.select("city", "start_ts", severity())
        return (
            with_district(incidents, self.cities)
            .groupBy("district", F.window("start_ts", "24 hours", "6 hours"))
            .agg(
                F.expr("count(*) AS incidents"),
                F.expr("count_if(severity = 'SEVERE') AS severe_incidents"),
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.windows.has(batch_id):
            # Spark commits the state of a replayed micro-batch only if all its rows are consumed.
            batch.write.save(format="noop", mode="append")
        self.windows.append(batch_id, batch)

    def result(self) -> DataFrame:
        """Return the ``incidents`` and ``severe_incidents`` counts per district and window."""
        return self.windows.current()


class WatermarkedDailyCounts(StreamJob):
    """Count raw rows by day, routing those that arrive after the grace period to a side table.

    Deliveries arrive in ascending ``batch_no``. A delivery's watermark (``mark``) is the latest
    start time in earlier deliveries minus ``grace_days``; rows that start before it are late. A row
    whose start time is null or after its arrival is undated and does not advance the watermark.
    """

    _KINDS = ("on_time", "late", "undated")

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 30):
        super().__init__(spark, folder)
        self.grace_days = grace_days
        self.marks = BatchTable(
            spark,
            f"{folder}/marks",
            "batch_no BIGINT, latest TIMESTAMP_NTZ, mark TIMESTAMP_NTZ",
        )
        self.diverted = BatchTable(
            spark, f"{folder}/diverted", f"{SCHEMAS['incident_export']}, kind STRING"
        )
        count_fields = ", ".join(f"{kind}_rows BIGINT" for kind in self._KINDS)
        self.counts = BatchTable(spark, f"{folder}/counts", f"day DATE, {count_fields}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("start_ts", parse_time("start_date_time")).withColumn(
            "start_ts", F.expr("IF(start_ts <= received_at, start_ts, NULL)")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.marks.append(batch_id, self._marks_of(batch, batch_id))
        kind_sql = "CASE WHEN start_ts IS NULL THEN 'undated' WHEN start_ts < mark THEN 'late' END"
        classified = join_lookup(
            batch, self.marks.read_batch(batch_id), ["batch_no"]
        ).withColumn("kind", F.expr(f"coalesce({kind_sql}, 'on_time')"))
        counts = classified.groupBy(F.expr("date(start_ts) AS day")).agg(
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_rows")
                for kind in self._KINDS
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.diverted.append(
                batch_id, classified.filter("kind <> 'on_time'")
            ),
            lambda: self.counts.append(batch_id, counts),
        )

    def result(self) -> DataFrame:
        """Return on-time and late row counts per ``day``, with undated rows under a null day."""
        return sum_by_group(
            self.counts.read(), ["day"], *(f"{kind}_rows" for kind in self._KINDS)
        )

    def _marks_of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        incoming = batch.selectExpr("batch_no", "start_ts AS latest", "true AS is_new")
        existing = self.marks.read(before=batch_id).selectExpr(
            "batch_no", "latest", "false AS is_new"
        )
        deliveries = (
            incoming.unionByName(existing)
            .groupBy("batch_no")
            .agg(F.expr("max(latest) AS latest"), F.expr("any(is_new) AS is_new"))
        )
        delivery_window = SlicedWindow(
            [], "batch_no", slice_by="shiftright(batch_no, 16)"
        )
        return (
            delivery_window.apply(deliveries, reached=earlier_max("latest"))
            .filter("is_new")
            .withColumn("mark", F.expr(f"reached - INTERVAL '{self.grace_days}' DAY"))
        )
