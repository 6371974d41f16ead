"""Recurring job that loads new deliveries, reruns the analyses and publishes the results."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from blotter.cleaning.incidents import Rules, clean_incidents
from blotter.plans.analysis_batch import run_analysis_batch
from blotter.plans.run_log import RunLog
from blotter.sources import filesystem
from blotter.sources.catalog import create_database, get_database_location
from blotter.streaming.ingest import CsvFolderLoader
from blotter.warehouse.load import IncidentTable
from blotter.warehouse.versions import VersionPublisher

log = logging.getLogger(__name__)


def run_and_publish(
    spark: SparkSession,
    database: str,
    run_no: int,
    export: DataFrame | None = None,
    inbox: str | None = None,
    rules: Rules = Rules(),
) -> None:
    """Append a raw ``export`` and any new files in ``inbox``, then publish the six analyses.

    The version is registered last, so a failed stage raises ``StageFailed`` and publishes nothing.
    Retrying the same ``run_no`` completes the run, or is a no-op if it is already published.
    """
    if VersionPublisher(spark, database).has_run(run_no):
        log.info("Run %d is already published", run_no)
        return
    with RunLog(spark, database, f"loads of run {run_no}") as run_log:
        if export is not None:
            with run_log.stage("loading the export"):
                cleaned = clean_incidents(export, rules=rules)
                IncidentTable(spark, database).append_unseen(cleaned, f"run {run_no}")
        if inbox is not None:
            with run_log.stage("loading the inbox"):
                loader = create_inbox_loader(spark, database, inbox, rules)
                loader.catch_up(loader.watch(inbox))
    run_analysis_batch(spark, database, publish=True, run_no=run_no)


def create_inbox_loader(
    spark: SparkSession,
    database: str,
    inbox: str,
    rules: Rules = Rules(),
    new_columns: bool = False,
) -> CsvFolderLoader:
    """Create a loader that ingests ``inbox`` and stores its state under the database location."""
    create_database(spark, database)
    inbox_hash = hashlib.sha256(
        filesystem.qualify_path(spark, inbox).encode()
    ).hexdigest()[:16]
    state_dir = f"{get_database_location(spark, database)}/inbox-{inbox_hash}"
    return CsvFolderLoader(spark, state_dir, database, rules, new_columns)
