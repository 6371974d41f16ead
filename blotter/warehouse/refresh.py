"""Incremental, idempotent refresh of the incident table from new batches.

A refresh is a sequence of writes, each of which reads only what earlier writes persisted.
Rerunning it after an interruption or on a replayed batch performs only the remaining work.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.incidents import Rules, clean_incidents, standardise
from blotter.functions.severity import severity
from blotter.operators.joins import join_lookup, filter_new_rows
from blotter.session import tune_for_small_files
from blotter.sources.batch_table import BatchTable
from blotter.sources.catalog import create_database, get_database_location
from blotter.sources.scratch import materialize, short_lived_scratch
from blotter.sources.tables import create_literal_df
from blotter.warehouse.load import IncidentTable
from blotter.warehouse.versions import VersionPublisher

WITHDRAWAL = "withdrawal"

log = logging.getLogger(__name__)


class CountedIncidents:
    """A database's incident table, with incrementally maintained counts by city and severity.

    Record numbers increase with each load, so the highest one counted is the high-water mark for
    new rows. Call ``recount`` after a full reload of the table.
    """

    def __init__(self, spark: SparkSession, database: str, rules: Rules = Rules()):
        create_database(spark, database)
        location = get_database_location(spark, database)
        counts_schema = "city STRING, severity STRING, incidents BIGINT, added BIGINT, highest BIGINT"
        self.incidents = IncidentTable(spark, database)
        self._rules = rules
        self._counts = BatchTable(spark, f"{location}/running-counts", counts_schema)
        self._withdrawn = BatchTable(
            spark, f"{location}/withdrawn-batches", "batch_no BIGINT"
        )

    def start_from(self, existing_df: DataFrame) -> None:
        """Initialise the table and its counts from all rows of an existing incident table."""
        self.incidents.start_from(existing_df)
        self.recount()

    def refresh(self, raw_df: DataFrame) -> None:
        """Clean a batch, append its new incidents and update the counts incrementally."""
        if self._withdrawn.batch_ids():
            raw_df = raw_df.filter(~self._is_withdrawn())
        counts_df = self._counts.read_last()
        max_record_no = counts_df.selectExpr("max(highest)").first()[0]
        self.incidents.append_unseen(
            clean_incidents(raw_df, rules=self._rules), "refresh", max_record_no
        )
        if max_record_no is None:
            self.recount()
        else:
            new_df = self.incidents.read().filter(f"record_no > {max_record_no}")
            self._store_counts(counts_df.unionByName(_to_count_rows(new_df)))

    def withdraw(self, batch_nos: Iterable[int], history_df: DataFrame) -> None:
        """Roll back the given batches from the table and counts, as if they were never loaded.

        ``history_df`` holds the raw rows of all batches loaded so far. Rows that were dropped as
        duplicates of withdrawn rows are restored from it, with ``load_id`` set to ``withdrawal``.
        Later calls to ``refresh`` also skip the withdrawn batches.
        """
        batch_rows = [[batch_no] for batch_no in batch_nos]
        self._withdrawn.append_next(
            create_literal_df(history_df.sparkSession, batch_rows, "batch_no BIGINT")
        )
        existing_df = self.incidents.read()
        is_withdrawn = self._is_withdrawn()
        keyed_df = standardise(history_df).withColumn(
            "_id", F.expr("xxhash64(incident_id)")
        )
        with short_lived_scratch():
            affected_ids_df = materialize(
                keyed_df.filter(is_withdrawn).select("_id").distinct()
            )
            remaining_df = join_lookup(
                keyed_df.filter(~is_withdrawn), affected_ids_df, ["_id"], "left_semi"
            )
            deduplicated_df = clean_incidents(remaining_df, rules=self._rules)
            restored_df = filter_new_rows(
                deduplicated_df, existing_df.filter(~is_withdrawn), "incident_id"
            )
            counts_df = _count_by_withdrawal_and_year(existing_df, is_withdrawn)
            max_record_no = counts_df.selectExpr("max(highest)").first()[0]
            withdrawn_df = counts_df.filter("withdrawn")
            retained_df = counts_df.filter("NOT withdrawn")
            added_df = self.incidents.revise(
                withdrawn_df, restored_df, WITHDRAWAL, is_withdrawn, max_record_no
            )
            self._store_counts(
                retained_df.unionByName(
                    _to_count_rows(added_df), allowMissingColumns=True
                )
            )

    def recount(self) -> None:
        """Recompute the counts from the full table."""
        self._store_counts(_to_count_rows(self.incidents.read()))

    def counts(self) -> DataFrame:
        """Return total ``incidents`` and those ``added`` since the initial load, by city and severity."""
        return self._counts.read_last().drop("highest")

    def _store_counts(self, counts_df: DataFrame) -> None:
        self._counts.append_next(_aggregate_counts(counts_df))

    def _is_withdrawn(self) -> Column:
        batch_nos = [row.batch_no for row in self._withdrawn.read().collect()]
        return F.col("batch_no").isin(batch_nos).eqNullSafe(True)


class VersionedRefresh:
    """Numbered runs that each append a batch and publish the counts by severity as a version.

    All state lives in the database, so a new instance resumes where the previous one stopped.
    """

    RESULT = "severity_counts"

    def __init__(self, spark: SparkSession, database: str, rules: Rules = Rules()):
        self.publisher = VersionPublisher(spark, database)
        self.incidents = IncidentTable(spark, database)
        self._rules = rules

    def run(self, run_no: int, raw_df: DataFrame) -> None:
        """Execute or resume a run. Repeating a completed run is a no-op."""
        if self.publisher.has_run(run_no):
            log.info("Run %d is already published", run_no)
            return
        self.append(run_no, raw_df)
        self._publish(run_no)

    def append(self, run_no: int, raw_df: DataFrame) -> None:
        """Clean the batch and append its new incidents. This is the first step of a run."""
        self.incidents.append_unseen(
            clean_incidents(raw_df, rules=self._rules), f"run {run_no}"
        )

    def counts(self) -> DataFrame:
        """Return each published version's ``incidents`` and those its run ``added``, by severity."""
        return self.publisher.read(self.RESULT).drop("input_rows")

    @short_lived_scratch()
    def _publish(self, run_no: int) -> None:
        added_count = F.count_if(F.col("load_id") == f"run {run_no}").alias("added")
        by_severity = self.incidents.read().groupBy(severity())
        counts_df = materialize(
            by_severity.agg(F.expr("count(*) AS incidents"), added_count)
        )
        row_count = counts_df.selectExpr("coalesce(sum(incidents), 0)").first()[0]
        self.publisher.publish(
            {self.RESULT: counts_df}, row_count, "incremental", run_no=run_no
        )


def _count_by_withdrawal_and_year(
    incidents_df: DataFrame, is_withdrawn: Column
) -> DataFrame:
    """Compute the table's counts, grouping ``withdrawn`` rows separately and by ``start_year``.

    A single scan yields the retained counts, the years to rewrite and the highest record number.
    """
    keys = {
        "withdrawn": is_withdrawn,
        "start_year": F.when(is_withdrawn, F.col("start_year")),
    }
    with tune_for_small_files(incidents_df.sparkSession):
        return materialize(
            _aggregate_counts(
                _to_count_rows(incidents_df.withColumns(keys), *keys), *keys
            )
        )


def _aggregate_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        "sum(incidents) AS incidents",
        "sum(added) AS added",
        "max(highest) AS highest",
    )
    return counts_df.groupBy("city", "severity", *keys).agg(*map(F.expr, agg_exprs))


def _to_count_rows(incidents_df: DataFrame, *keys: str) -> DataFrame:
    return incidents_df.withColumn("severity", severity()).selectExpr(
        "city",
        "severity",
        *keys,
        "1L AS incidents",
        "bigint(load_id IS NOT NULL) AS added",
        "record_no AS highest",
    )
