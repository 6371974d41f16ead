"""Load batches through the quality gate and reprocess quarantined batches with different rules."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleaning.audit import audit_cleaning
from blotter.cleaning.incidents import Rules, clean_incidents
from blotter.operators.joins import join_lookup, filter_new_rows
from blotter.quality.deliveries import validate_batches
from blotter.sources.batch_table import BatchTable
from blotter.sources.catalog import (
    create_database,
    get_database_location,
    replace_table,
)
from blotter.sources.scratch import materialize, short_lived_scratch
from blotter.sources.tables import SCHEMAS
from blotter.warehouse.load import IncidentTable

RELEASE = "release"

log = logging.getLogger(__name__)


class QualityGatedLoader:
    """Loader for a database's incident table that quarantines batches failing validation."""

    def __init__(self, spark: SparkSession, database: str, max_bad_share: float = 0.25):
        create_database(spark, database)
        state_dir = f"{get_database_location(spark, database)}/quality-gate"
        self.incidents = IncidentTable(spark, database)
        self._max_bad_share = max_bad_share
        self._quarantine = BatchTable(
            spark, f"{state_dir}/quarantine", SCHEMAS["incident_export"]
        )
        self._released = BatchTable(spark, f"{state_dir}/released", "batch_no BIGINT")

    @short_lived_scratch()
    def load(self, raw: DataFrame, rules: Rules = Rules()) -> None:
        """Append valid batches and quarantine the rest unchanged, unless already quarantined."""
        validation_results = materialize(
            validate_batches(raw, self._max_bad_share, rules)
        )
        quarantined_batches = self._quarantine.read().select("batch_no").distinct()
        new_failures = validation_results.filter("NOT passed").join(
            quarantined_batches, "batch_no", "left_anti"
        )
        self._quarantine.append_next(_filter_by_batches(raw, materialize(new_failures)))
        passed_rows = _filter_by_batches(raw, validation_results.filter("passed"))
        self.incidents.append_unseen(
            clean_incidents(passed_rows, rules=rules), "gated load"
        )

    def held(self) -> DataFrame:
        """Return the raw rows that are still in quarantine."""
        rows = self._quarantine.read().drop("batch_id")
        return _filter_by_batches(rows, self._released.read(), "left_anti")

    @short_lived_scratch()
    def release(self, rules: Rules) -> DataFrame:
        """Revalidate quarantined batches with ``rules`` and merge those that now pass.

        Released rows get the ``load_id`` ``release`` and replace matching stored rows that were
        delivered later. The cleaning audit of the released batches is written to ``release_audit``.
        Returns the validation results of the remaining batches, also saved in ``held_batches``.
        """
        database = self.incidents.database
        quarantined = self.held()
        validation_results = materialize(
            validate_batches(quarantined, self._max_bad_share, rules)
        )
        if not (passed_batches := validation_results.filter("passed")).isEmpty():
            raw = _filter_by_batches(quarantined, passed_batches)
            replace_table(audit_cleaning(raw, rules), database, "release_audit")
            self._merge(materialize(clean_incidents(raw, rules=rules)))
            self._released.append_next(passed_batches)
        failed_batches = replace_table(
            validation_results.filter("NOT passed"), database, "held_batches"
        )
        log.info(
            "%d batches stay held; see %s.held_batches",
            failed_batches.count(),
            database,
        )
        return failed_batches

    def _merge(self, released: DataFrame) -> None:
        join_key_sql = "coalesce('=' || incident_id, '') AS _id"
        stored = self.incidents.read()
        released_keys = released.selectExpr(join_key_sql, "row_no AS released_no")
        matches = stored.selectExpr(
            join_key_sql, "incident_id", "row_no", "record_no", "start_ts"
        )
        matches = materialize(join_lookup(matches, released_keys, ["_id"]))
        is_superseded = F.expr("(row_no > released_no) IS TRUE")
        rows_to_insert = filter_new_rows(
            released, matches.filter(~is_superseded), "incident_id"
        )
        self.incidents.revise(matches.filter(is_superseded), rows_to_insert, RELEASE)


def _filter_by_batches(
    raw: DataFrame, batches: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_lookup(raw, batches.select("batch_no"), ["batch_no"], how).select(
        *raw.columns
    )
