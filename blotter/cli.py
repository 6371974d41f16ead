"""The command line. Every command logs with timestamps and ends with status 0, or 1 on failure."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.cleaning.audit import audit_cleaning
from blotter.cleaning.incidents import Rules
from blotter.errors import BlotterError
from blotter.jobs import discover_jobs
from blotter.plans.analysis_batch import ANALYSES, read_sql_analyses, run_analysis_batch
from blotter.plans.city_report import publish_city_report
from blotter.plans.clean_files import clean_each_file, clean_files
from blotter.plans.held_batches import QualityGatedLoader
from blotter.plans.recurring_run import create_inbox_loader, run_and_publish
from blotter.session import build_session
from blotter.sources import jdbc
from blotter.sources.bucketed import estimate_bucket_count
from blotter.sources.catalog import attach_tables, create_database, scan_table, snapshot
from blotter.sources.incident_csv import read_delivery
from blotter.sources.tables import SCHEMAS, list_input_tables
from blotter.warehouse.compaction import TARGET_FILE_BYTES, compact
from blotter.warehouse.load import INCIDENT_TABLE, IncidentTable
from blotter.warehouse.refresh import CountedIncidents, VersionedRefresh
from blotter.warehouse.versions import LOG_TABLE, latest_versions

PASSWORD_ENV_VAR = "BLOTTER_JDBC_PASSWORD"

log = logging.getLogger("blotter")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(spark or _create_session(options), options)
    except BlotterError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def _create_session(options: argparse.Namespace) -> SparkSession:
    # Spark's default catalog forgets its databases when the command ends.
    lasting = (
        {"spark.sql.catalogImplementation": "hive"} if "database" in options else {}
    )
    return build_session(options.master, lasting | dict(options.conf))


def _rules(options: argparse.Namespace) -> Rules:
    return Rules(time_formats=options.time_format)


def _register_input_tables(
    spark: SparkSession, options: argparse.Namespace, *own_tables: str
) -> None:
    """Name the tables of the data folder in the database, but for those that will be written to."""
    create_database(spark, options.database)
    if options.data_dir:
        inputs = set(list_input_tables(spark, options.data_dir)) - {
            LOG_TABLE,
            *own_tables,
        }
        attach_tables(spark, options.data_dir, options.database, *inputs)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the records of CSV files that each cleaning rule would affect."""
    audit_cleaning(
        read_delivery(spark, options.source).accepted(), _rules(options)
    ).show()


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean CSV files into a CSV folder."""
    clean = clean_each_file if options.each_file else clean_files
    clean(spark, options.source, options.output, _rules(options))
    log.info("The cleaned incidents are in %s/cleaned", options.output)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean and load CSV files, and publish their counts by city and severity."""
    cities = spark.read.schema(SCHEMAS["cities"]).parquet(options.cities)
    publish_city_report(
        spark, options.source, cities, options.database, _rules(options)
    ).show()


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run analyses over a database and store their results in it."""
    database = options.database
    _register_input_tables(spark, options)
    analyses = (
        read_sql_analyses(spark, database, options.sql) if options.sql else ANALYSES
    )
    sizes = run_analysis_batch(spark, database, options.only, analyses, options.publish)
    sizes.show(truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the unseen incidents of a raw Parquet export and publish a new version."""
    refresh = VersionedRefresh(spark, options.database, _rules(options))
    refresh.run(options.run_no, spark.read.parquet(options.export))


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start the incident table of a database as a copy of an existing Parquet table."""
    IncidentTable(spark, options.database).start_from(spark.read.parquet(options.table))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load an export and the new files of an inbox, then publish all analyses as one version."""
    _register_input_tables(spark, options, INCIDENT_TABLE)
    export = spark.read.parquet(options.export) if options.export else None
    run_and_publish(
        spark, options.database, options.run_no, export, options.inbox, _rules(options)
    )


def _gate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the good batches of a raw Parquet export, and hold the bad ones in quarantine."""
    QualityGatedLoader(spark, options.database).load(
        spark.read.parquet(options.export), _rules(options)
    )


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the held batches that pass with more time formats, and list those that stay held."""
    QualityGatedLoader(spark, options.database).release(_rules(options)).show(200)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take deliveries back out of the incident table, restoring the rows that they shut out."""
    history = spark.read.parquet(options.history)
    CountedIncidents(spark, options.database, _rules(options)).withdraw(
        options.batch_no, history
    )


def _rebucket(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the incident table with as many buckets as its present size calls for."""
    buckets = estimate_bucket_count(snapshot(spark, options.database, INCIDENT_TABLE))
    IncidentTable(spark, options.database).rebucket(buckets)


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the ten newest published versions."""
    latest_versions(scan_table(spark, options.database, LOG_TABLE)).show(truncate=False)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace a table of a relational database with a result table."""
    connection = jdbc.Connection(
        options.url, options.user, os.environ.get(PASSWORD_ENV_VAR)
    )
    jdbc.export_table(
        scan_table(spark, options.database, options.table), connection, options.table
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of a table that is partitioned by start year."""
    compact(spark, options.database, options.table, options.target_bytes).show(
        200, truncate=False
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each CSV file that arrives in a folder into the incident table, once."""
    rules = _rules(options)
    job = create_inbox_loader(
        spark, options.database, options.inbox, rules, options.new_columns
    )
    log.info("The ledger, and what is set aside, are kept in %s", job.folder)
    if options.every:
        job.start(job.watch(options.inbox), every=options.every).awaitTermination()
    else:
        job.catch_up(job.watch(options.inbox))


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a folder of Parquet tables."""
    result = discover_jobs()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Police incident analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command, uses_database: bool = True, **positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        sub = commands.add_parser(
            command.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(command=command)
        for name, meaning in positionals.items():
            sub.add_argument(name, help=meaning)
        if uses_database:
            sub.add_argument(
                "--database", default="crime_analysis", help="default: %(default)s"
            )
        return sub

    def add_cleaning(command, uses_database: bool = True, **positionals: str):
        sub = add(command, uses_database, **positionals)
        sub.add_argument(
            "--time-format", action="append", default=[], help="as in d.M.yyyy H:mm"
        )
        return sub

    source = "a CSV file or a folder of them"
    raw_rows = "Parquet table of raw rows"
    data_dir = "folder with the input tables that the database lacks"
    run_no = "new for each run; repeat it to resume a stopped run"
    add_cleaning(_audit, False, source=source)
    clean = add_cleaning(
        _clean, False, source=source, output="folder for cleaned/ and set_aside/"
    )
    clean.add_argument(
        "--each-file", action="store_true", help="clean each alone, in its layout"
    )
    add_cleaning(
        _report, source=source, cities="Parquet table of cities and their districts"
    )
    add(_adopt, table="Parquet table of stored incidents")

    analyse = add(_analyse)
    analyse.add_argument("--data-dir", help=data_dir)
    analyse.add_argument(
        "--sql", help="folder of <name>.sql queries to run, not the standard ones"
    )
    analyse.add_argument("--only", nargs="+", metavar="NAME", help="default: all")
    analyse.add_argument(
        "--publish", action="store_true", help="keep the results as a new version"
    )

    add_cleaning(_refresh, export=raw_rows).add_argument(
        "run_no", type=int, help=run_no
    )
    run = add_cleaning(_run)
    run.add_argument("run_no", type=int, help=run_no)
    run.add_argument("--export", help=raw_rows)
    run.add_argument("--inbox", help="folder into which CSV files are delivered")
    run.add_argument("--data-dir", help=data_dir)

    add_cleaning(_gate, export=raw_rows)
    add_cleaning(_release)
    withdraw = add_cleaning(
        _withdraw, history="Parquet table of all raw rows loaded so far"
    )
    withdraw.add_argument(
        "batch_no", type=int, nargs="+", help="deliveries to withdraw"
    )
    add(_versions)

    export = add(_export, table="name on both sides", url="JDBC address")
    export.add_argument(
        "--user", help=f"the password is taken from ${PASSWORD_ENV_VAR}"
    )

    compaction = add(_compact, table="table to compact")
    compaction.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    add(_rebucket)

    watch = add_cleaning(_watch, inbox="folder to watch")
    watch.add_argument(
        "--new-columns", action="store_true", help="keep unknown columns as well"
    )
    watch.add_argument(
        "--every", help="keep running, as in '1 minute'; default: stop when done"
    )

    job = add(_job, False)
    names = job.add_subparsers(dest="name", required=True, metavar="name")
    for name, function in discover_jobs().items():
        named = names.add_parser(name, help=inspect.getdoc(function).splitlines()[0])
        named.add_argument("data_dir", help="folder with the input tables")
        named.add_argument(
            "--output", help="new folder for the result; default: show it"
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
