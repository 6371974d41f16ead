"""Streaming jobs that append each incident or alert exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.cleaning.incidents import (
    CLEANED_COLUMNS,
    HAS_ID,
    Rules,
    clean_incidents,
    clean_values,
)
from blotter.functions.severity import severity
from blotter.functions.times import seconds_between
from blotter.operators.counts import sum_by_group
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import keep_first
from blotter.sources.batch_table import BatchTable
from blotter.sources.csv_records import WHOLE_FILE_BYTES, scan_files
from blotter.sources.incident_csv import (
    DELIVERY_ORDER,
    REJECT_SCHEMA,
    parse_delivery,
    list_skipped_files,
)
from blotter.sources.keyed_table import UpsertTable
from blotter.sources.scratch import materialize, short_lived_scratch
from blotter.streaming.job import StreamJob
from blotter.warehouse.load import IncidentTable
from blotter.warehouse.new_columns import DeliveredColumns


class IncidentStreamLoader(StreamJob):
    """Clean raw rows and deduplicate them by incident id, keeping the first row.

    Batches arrive in ascending ``row_no`` and are appended to the incident table in ``database``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str, rules: Rules = Rules()
    ):
        super().__init__(spark, folder)
        self.incidents = IncidentTable(spark, database)
        self.rules = rules

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.incidents.append_unseen(
            clean_incidents(batch, rules=self.rules), f"feed {batch_id}"
        )

    def result(self) -> DataFrame:
        """Return the cleaned incidents."""
        return self.incidents.read().select(*CLEANED_COLUMNS)


class DispatchAlerts(StreamJob):
    """Alert once per incident, on its first raw row whose dispatch delay exceeds the target."""

    def __init__(self, spark: SparkSession, folder: str, targets: DataFrame):
        super().__init__(spark, folder)
        self.targets = targets
        schema = """incident_id STRING, row_no BIGINT, city STRING, severity STRING,
            delay_seconds BIGINT, target_seconds BIGINT"""
        self.alerts = UpsertTable(spark, f"{folder}/alerts", schema, ["incident_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = seconds_between("start_ts", "dispatch_ts").alias("delay_seconds")
        return clean_values(stream.filter(HAS_ID)).select(
            "incident_id", "row_no", "city", severity(), delay
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with_targets = join_lookup(batch, self.targets, ["severity"])
        breaches = with_targets.filter("delay_seconds > target_seconds")
        first_breaches = materialize(keep_first(breaches, ["incident_id"], "row_no"))
        existing_alerts = self.alerts.current_for(first_breaches, before=batch_id)
        self.alerts.append(
            batch_id, first_breaches.join(existing_alerts, "incident_id", "left_anti")
        )

    def result(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self.alerts.current()


class CsvFolderLoader(StreamJob):
    """Load each CSV file that arrives in a folder once, and record its row counts in a ledger.

    Incidents are appended to the incident table in ``database``. ``new_columns`` enables schema
    evolution, adding a column to that table for each unknown header.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str,
        rules: Rules = Rules(),
        new_columns: bool = False,
    ):
        super().__init__(spark, folder)
        self.incidents = IncidentTable(spark, database)
        self.rules = rules
        self.columns = DeliveredColumns(self.incidents) if new_columns else None
        ledger_schema = (
            "file STRING, file_no BIGINT, records BIGINT, new_incidents BIGINT"
        )
        self.ledger = BatchTable(spark, f"{folder}/ledger", ledger_schema)
        self._refused = BatchTable(spark, f"{folder}/set_aside", REJECT_SCHEMA)
        self._skipped = BatchTable(spark, f"{folder}/skipped", REJECT_SCHEMA)
        self._inbox, self._keeps_running = None, False

    def watch(self, inbox: str, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Return a stream of new files. Files must be complete before being moved into ``inbox``."""
        self._inbox = inbox
        return scan_files(self.spark.readStream, inbox, whole_file_bytes)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._keeps_running = every is not None
        self._note_skipped_files()
        return super().start(*streams, every=every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark reads a micro-batch's files more than once if a name contains a bracket or another
        # glob character, so every step below deduplicates its records.
        delivery = parse_delivery(batch)
        raw = delivery.accepted()
        load_id = f"batch {batch_id} of {self.ledger.path}"
        cleaned = clean_incidents(raw, DELIVERY_ORDER, self.rules)
        if self.columns:
            cleaned = self.columns.admit(delivery, cleaned)
        self.incidents.append_unseen(cleaned, load_id)
        self._refused.append(batch_id, delivery.set_aside().distinct())

        file_keys = ["file", "file_no"]
        inserted = self.incidents.read().filter(F.col("load_id") == load_id)
        records = raw.select(*file_keys, "record_pos").distinct()
        entries = records.selectExpr(
            *file_keys, "1 AS records", "0 AS new_incidents"
        ).unionByName(
            inserted.selectExpr(*file_keys, "0 AS records", "1 AS new_incidents")
        )
        self.ledger.append(
            batch_id, sum_by_group(entries, file_keys, "records", "new_incidents")
        )
        if self._keeps_running:
            self._note_skipped_files()

    def result(self) -> DataFrame:
        """Return the ledger: counts of accepted ``records`` and ``new_incidents`` per file."""
        return self.ledger.read().drop("batch_id")

    def set_aside(self) -> DataFrame:
        """Return the rejected or skipped files and records, with the reason for each."""
        return self._refused.read().unionByName(self._skipped.read()).drop("batch_id")

    @short_lived_scratch()
    def _note_skipped_files(self) -> None:
        """Record empty and hidden files in the inbox, which never appear in a micro-batch."""
        skipped = list_skipped_files(self.spark, self._inbox)
        newly_skipped = materialize(
            skipped.join(self._skipped.read(), "file", "left_anti")
        )
        if not newly_skipped.isEmpty():
            self._skipped.append_next(newly_skipped)
