"""Batch job that runs a set of named analyses on one snapshot of the incident table."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.errors import InputError
from blotter.functions.text import name_sql
from blotter.offences.labels import register_severity_function
from blotter.parallel import run_concurrently
from blotter.plans.run_log import RUN_LOG_TABLE, RunLog
from blotter.reports import delays, districts, tallies, timing
from blotter.sources.catalog import replace_table, snapshot
from blotter.sources.scratch import materialize, short_lived_scratch
from blotter.sources.tables import SCHEMAS, create_literal_df
from blotter.spatial import hotspots
from blotter.warehouse.load import INCIDENT_TABLE
from blotter.warehouse.versions import VersionPublisher


@dataclass(frozen=True)
class Analysis:
    """A DataFrame transformation and the names of its input tables.

    An analysis with a count spec (``tally``) can receive shared, pre-aggregated counts instead of
    the incident table.
    """

    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    tally: Callable[[], tallies.CountSpec] | None = None

    @classmethod
    def from_sql(
        cls, query: str, inputs: Sequence[str] = (INCIDENT_TABLE,)
    ) -> "Analysis":
        """Create an analysis from an SQL query over ``inputs``. It may call ``crime_severity``."""
        ctes = ", ".join(
            f"{name_sql(table)} AS (TABLE {{t{i}}})" for i, table in enumerate(inputs)
        )
        body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")

        def compute(*tables: DataFrame) -> DataFrame:
            table_args = {f"t{i}": table for i, table in enumerate(tables)}
            return tables[0].sparkSession.sql(f"WITH {ctes} (\n{body}\n)", **table_args)

        return cls(compute, inputs)


ANALYSES = {
    "severity_by_district": Analysis(
        districts.severity_by_district, [INCIDENT_TABLE, "cities"], tallies.by_severity
    ),
    "monthly_trend": Analysis(
        districts.monthly_trend, [INCIDENT_TABLE, "cities"], tallies.by_month
    ),
    "shift_profile": Analysis(
        timing.shift_profile, [INCIDENT_TABLE, "shifts"], tallies.by_hour
    ),
    # Delays are grouped per second; that cardinality is too high for the shared counts' wide key.
    "dispatch_delay": Analysis(delays.dispatch_delay, [INCIDENT_TABLE, "targets"]),
    "high_rate_cities": Analysis(
        districts.high_rate_cities, [INCIDENT_TABLE, "cities"], tallies.by_city
    ),
    "geo_hotspots": Analysis(
        hotspots.geo_hotspots, [INCIDENT_TABLE, "cities"], tallies.by_cell
    ),
}


def read_sql_analyses(
    spark: SparkSession, database: str, folder: str
) -> dict[str, Analysis]:
    """Load each ``<name>.sql`` in a local folder as an analysis over the tables it references."""
    files = sorted(Path(folder).glob("*.sql"))
    if not files:
        raise InputError(f"There are no .sql files in {folder}.")
    tables = {
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    }
    analyses = {}
    for file in files:
        query = file.read_text(encoding="utf-8")
        referenced = tables.intersection(re.findall(r"\w+", query.lower())) - {
            f.stem for f in files
        }
        analyses[file.stem] = Analysis.from_sql(
            query, sorted({INCIDENT_TABLE, *referenced})
        )
    return analyses


@short_lived_scratch()
def run_analysis_batch(
    spark: SparkSession,
    database: str,
    names: Sequence[str] | None = None,
    registry: Mapping[str, Analysis] = ANALYSES,
    publish: bool = False,
    run_no: int | None = None,
) -> DataFrame:
    """Run analyses on a database and write each result to a table named after the analysis.

    All names and inputs are validated up front, and all results are computed before any table is
    replaced, so a failed analysis leaves the previous results unchanged. A failure raises
    ``StageFailed`` with the analysis's name. Returns one row per ``analysis`` with the row count
    (``result_rows``) of its output table.

    With ``publish``, the results are also saved as a new version in ``<name>_versions`` tables.
    A ``run_no`` marks that version as the output of an incremental run.
    """
    names = list(dict.fromkeys(registry if names is None else names))
    with RunLog(spark, database, "analysis batch") as run:
        with run.stage("input check"):
            inputs = _load_validated_inputs(spark, database, names, registry)
            register_severity_function(spark)
        with run.stage("shared counts"):
            counts = _build_shared_counts(
                inputs[INCIDENT_TABLE], [registry[name] for name in names]
            )

        def compute(name: str) -> DataFrame:
            with run.stage(name):
                analysis = registry[name]
                tables = (
                    inputs | {INCIDENT_TABLE: counts}
                    if counts and analysis.tally
                    else inputs
                )
                return materialize(
                    analysis.compute(*(tables[table] for table in analysis.inputs))
                )

        def write(name: str, result: DataFrame) -> tuple[str, int]:
            with run.stage(f"storing {name}"):
                return name, replace_table(result, database, name).count()

        results = run_concurrently(spark, *(partial(compute, name) for name in names))
        row_counts = run_concurrently(
            spark, *(partial(write, *pair) for pair in zip(names, results))
        )
        if publish:
            with run.stage("publishing"):
                versioned = {
                    f"{name}_versions": result for name, result in zip(names, results)
                }
                run_type = "full" if run_no is None else "incremental"
                input_rows = (
                    counts.total() if counts else inputs[INCIDENT_TABLE].count()
                )
                VersionPublisher(spark, database).publish(
                    versioned, input_rows, run_type, run_no=run_no
                )
    return create_literal_df(spark, row_counts, "analysis STRING, result_rows BIGINT")


def _build_shared_counts(
    incidents: DataFrame, analyses: Sequence[Analysis]
) -> tallies.SharedCounts | None:
    """Build shared counts if several ``analyses`` can reuse one scan; otherwise return None."""
    count_specs = [analysis.tally() for analysis in analyses if analysis.tally]
    return (
        tallies.SharedCounts(incidents, count_specs) if len(count_specs) > 1 else None
    )


def _load_validated_inputs(
    spark: SparkSession,
    database: str,
    names: Sequence[str],
    registry: Mapping[str, Analysis],
) -> dict[str, DataFrame]:
    if unknown := [name for name in names if name not in registry]:
        raise InputError(
            f"Unknown analyses: {', '.join(unknown)}. Known: {', '.join(registry)}."
        )
    tables = sorted({INCIDENT_TABLE}.union(*(registry[name].inputs for name in names)))
    reserved = {*map(str.lower, tables), *SCHEMAS, RUN_LOG_TABLE}
    if conflicts := [name for name in names if name.lower() in reserved]:
        raise InputError(f"Results must not replace the tables {', '.join(conflicts)}.")
    return {table: snapshot(spark, database, table) for table in tables}
