"""Timestamped log of a batch run, stored in the same database as its results."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from blotter.errors import StageFailed
from blotter.sources.catalog import create_database, table_name
from blotter.sources.tables import create_literal_df

RUN_LOG_TABLE = "run_log"

_SCHEMA = """
    run_id STRING, job STRING, logged_at TIMESTAMP_NTZ, stage STRING, status STRING, error STRING"""

log = logging.getLogger(__name__)


class RunLog:
    """Context manager that appends a run's entries to the ``run_log`` table, even on failure."""

    def __init__(self, spark: SparkSession, database: str, job: str):
        self._spark = spark
        self._database = database
        self._job = job
        self._run_id = uuid.uuid4().hex
        self._entries = []

    def __enter__(self) -> "RunLog":
        create_database(self._spark, self._database)
        self._note("run", "started")
        return self

    def __exit__(self, kind, error, traceback) -> None:
        self._note("run", "failed" if error else "succeeded", error)
        entries = create_literal_df(self._spark, self._entries, _SCHEMA).coalesce(1)
        entries.write.saveAsTable(
            table_name(self._database, RUN_LOG_TABLE), "parquet", "append"
        )

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Log a stage's start and end, and wrap any exception it raises in ``StageFailed``."""
        self._note(name, "started")
        try:
            yield
        except Exception as error:
            self._note(name, "failed", error)
            raise StageFailed(name, error) from error
        self._note(name, "succeeded")

    def _note(
        self, stage: str, status: str, error: BaseException | None = None
    ) -> None:
        log.log(
            logging.ERROR if error else logging.INFO,
            "%s: %s %s",
            self._job,
            stage,
            status,
        )
        error_message = str(error) if error else None
        self._entries.append(
            (self._run_id, self._job, datetime.now(), stage, status, error_message)
        )
