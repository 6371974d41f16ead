"""Versioned publishing of result tables.

Each result is a table partitioned by ``version_id``. Publishing writes the partitions first and
commits by appending a row to the version log; readers see only logged versions. A failed run thus
publishes nothing, and older versions are immutable. A database supports one publisher at a time.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import require_columns
from blotter.functions.text import literal_sql
from blotter.operators.joins import join_lookup
from blotter.parallel import run_concurrently
from blotter.sources.catalog import create_database, scan_table, table_name
from blotter.sources.tables import SCHEMAS, create_literal_df

LOG_TABLE = "analysis_version"
LOG_SCHEMA = (
    f"{SCHEMAS[LOG_TABLE]}, input_rows BIGINT, run_no BIGINT, results ARRAY<STRING>"
)

log = logging.getLogger(__name__)


def latest_versions(versions: DataFrame, num_versions: int = 10) -> DataFrame:
    """Return the rows with the highest ``version_id``, newest first and ranked by ``list_pos``."""
    latest_df = versions.orderBy(F.desc("version_id")).limit(num_versions)
    position_sql = "row_number() OVER (ORDER BY version_id DESC) AS list_pos"
    return latest_df.selectExpr("version_id", position_sql, "* EXCEPT (version_id)")


class VersionPublisher:
    """Manages a database's version log and result tables, creating them if they do not exist."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self._log_name = table_name(database, LOG_TABLE)
        create_database(spark, database)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._log_name} ({LOG_SCHEMA}) USING parquet"
        )
        require_columns(self.versions(), ["results"], f"the version log of {database}")

    def versions(self) -> DataFrame:
        """Return the version log."""
        return self.spark.table(self._log_name)

    def has_run(self, run_no: int) -> bool:
        """Return whether the given run has published its version."""
        return not self.versions().filter(f"run_no = {run_no:d}").isEmpty()

    def import_history(self, history: DataFrame) -> None:
        """Backfill missing versions from an earlier log so that numbering continues from it."""
        missing_df = history.join(self.versions(), "version_id", "left_anti")
        aligned_df = (
            self.versions().limit(0).unionByName(missing_df, allowMissingColumns=True)
        )
        aligned_df.write.insertInto(self._log_name)

    def publish(
        self,
        results: Mapping[str, DataFrame],
        input_rows: int,
        run_kind: str = "full",
        note: str | None = None,
        run_no: int | None = None,
    ) -> int:
        """Write named results as the next version, commit it to the log and return its number."""
        version = (
            self.versions().selectExpr("coalesce(max(version_id), 0) + 1").first()[0]
        )
        writes = (
            partial(self._store, name, df, version) for name, df in results.items()
        )
        run_concurrently(self.spark, *writes)
        entry = (
            version,
            datetime.now(),
            run_kind,
            note,
            input_rows,
            run_no,
            list(results),
        )
        create_literal_df(self.spark, [entry], LOG_SCHEMA).write.insertInto(
            self._log_name
        )
        log.info("Published version %d of %s", version, ", ".join(results))
        self._report_latest()
        return version

    def read(self, result_name: str) -> DataFrame:
        """Read every published version of a result, with its ``version_id`` and ``input_rows``."""
        published_df = self.versions().filter(
            f"array_contains(results, {literal_sql(result_name)})"
        )
        result_df = scan_table(self.spark, self.database, result_name)
        return join_lookup(
            result_df, published_df.select("version_id", "input_rows"), ["version_id"]
        )

    def _store(self, result_name: str, rows: DataFrame, version: int) -> None:
        table = table_name(self.database, result_name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({rows.schema.toNullable().toDDL()}, "
            "version_id BIGINT) USING parquet PARTITIONED BY (version_id)"
        )
        # A static partition overwrite also clears any data a failed run left under this version.
        self.spark.sql(
            f"INSERT OVERWRITE {table} PARTITION (version_id = {version}) BY NAME TABLE {{rows}}",
            rows=rows,
        )

    def _report_latest(self) -> None:
        try:
            for entry in latest_versions(self.versions()).collect():
                log.info(
                    "Version %d: %s run at %s",
                    entry.version_id,
                    entry.run_kind,
                    entry.created_at,
                )
        except Exception:
            log.warning(
                "The version is published, but listing the versions failed",
                exc_info=True,
            )
